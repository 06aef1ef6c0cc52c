-- uses: clean
SELECT CAST(y.ANO AS INTEGER) AS ANO, CAST(count(c.ANO) AS BIGINT) AS ROWS,
       stddev_samp(c.Q006_VALOR) AS STD_Q006, stddev_samp(c.NU_NOTA_MT) AS STD_MT
FROM (SELECT DISTINCT ANO FROM exam_records) y LEFT JOIN clean c ON c.ANO = y.ANO
GROUP BY y.ANO
