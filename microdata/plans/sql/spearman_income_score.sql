-- uses: clean
WITH r AS (
  SELECT ANO,
         (rank() OVER (PARTITION BY ANO ORDER BY Q006_VALOR) + count(*) OVER (PARTITION BY ANO, Q006_VALOR) - 1 + rank() OVER (PARTITION BY ANO ORDER BY Q006_VALOR)) / 2.0 AS rx,
         (rank() OVER (PARTITION BY ANO ORDER BY NU_NOTA_MT) + count(*) OVER (PARTITION BY ANO, NU_NOTA_MT) - 1 + rank() OVER (PARTITION BY ANO ORDER BY NU_NOTA_MT)) / 2.0 AS ry
  FROM clean
)
SELECT CAST(ANO AS INTEGER) AS ANO,
       covar_samp(rx, ry) / nullif(stddev_samp(rx) * stddev_samp(ry), 0) AS RHO
FROM r GROUP BY ANO
