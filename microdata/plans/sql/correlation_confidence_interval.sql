-- uses: clean
WITH r AS (
  SELECT y.ANO, covar_samp(c.Q006_VALOR, c.NU_NOTA_MT) / nullif(stddev_samp(c.Q006_VALOR) * stddev_samp(c.NU_NOTA_MT), 0) AS R,
         count(c.ANO) AS N
  FROM (SELECT DISTINCT ANO FROM exam_records) y LEFT JOIN clean c ON c.ANO = y.ANO GROUP BY y.ANO
)
SELECT CAST(ANO AS INTEGER) AS ANO, R, CAST(N AS BIGINT) AS N,
       CASE WHEN R IS NOT NULL AND N > 3 AND abs(R) < 1 THEN tanh(atanh(R) - 1.959963984540054 / sqrt(N - 3)) END AS LO,
       CASE WHEN R IS NOT NULL AND N > 3 AND abs(R) < 1 THEN tanh(atanh(R) + 1.959963984540054 / sqrt(N - 3)) END AS HI
FROM r
