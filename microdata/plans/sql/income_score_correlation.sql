-- uses: clean
SELECT CAST(y.ANO AS INTEGER) AS ANO,
       covar_samp(c.Q006_VALOR, c.NU_NOTA_MT)
         / nullif(stddev_samp(c.Q006_VALOR) * stddev_samp(c.NU_NOTA_MT), 0) AS CORR_Q006_MT
FROM (SELECT DISTINCT ANO FROM exam_records) y LEFT JOIN clean c ON c.ANO = y.ANO
GROUP BY y.ANO
