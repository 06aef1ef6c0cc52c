-- uses: clean
WITH s AS (
  SELECT ANO, NU_NOTA_MT AS x, row_number() OVER (PARTITION BY ANO ORDER BY NU_NOTA_MT) AS i,
         count(*) OVER (PARTITION BY ANO) AS n, avg(NU_NOTA_MT) OVER (PARTITION BY ANO) AS mu
  FROM clean
)
SELECT CAST(ANO AS INTEGER) AS ANO,
       CASE WHEN any_value(mu) <> 0 THEN sum((2 * i - n - 1) * x) / (any_value(n) * any_value(n) * any_value(mu)) END AS GINI,
       CAST(count(*) AS BIGINT) AS NUM_ESTUDANTES
FROM s GROUP BY ANO
