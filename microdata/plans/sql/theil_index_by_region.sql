-- uses: clean
WITH y AS (SELECT ANO, avg(NU_NOTA_MT) AS mu, count(*) AS n FROM clean GROUP BY ANO),
g AS (SELECT ANO, REGIAO, avg(NU_NOTA_MT) AS mu_g, count(*) AS n_g FROM clean GROUP BY ANO, REGIAO),
tg AS (
  SELECT c.ANO, c.REGIAO,
         CASE WHEN any_value(g.mu_g) <> 0 THEN sum(CASE WHEN c.NU_NOTA_MT > 0 THEN (c.NU_NOTA_MT / g.mu_g) * ln(c.NU_NOTA_MT / g.mu_g) ELSE 0 END) / any_value(g.n_g) END AS T_g,
         any_value(g.mu_g) AS mu_g, any_value(g.n_g) AS n_g
  FROM clean c JOIN g ON g.ANO = c.ANO AND g.REGIAO = c.REGIAO GROUP BY c.ANO, c.REGIAO
),
t AS (
  SELECT c.ANO, sum(CASE WHEN c.NU_NOTA_MT > 0 THEN (c.NU_NOTA_MT / y.mu) * ln(c.NU_NOTA_MT / y.mu) ELSE 0 END) / any_value(y.n) AS T,
         any_value(y.mu) AS mu, any_value(y.n) AS n
  FROM clean c JOIN y ON y.ANO = c.ANO GROUP BY c.ANO
),
w AS (
  SELECT t.ANO, sum(CASE WHEN tg.mu_g <> 0 THEN tg.n_g * tg.mu_g / (t.n * t.mu) * tg.T_g ELSE 0 END) AS W
  FROM t JOIN tg ON tg.ANO = t.ANO GROUP BY t.ANO
)
SELECT CAST(t.ANO AS INTEGER) AS ANO,
       CASE WHEN t.mu <> 0 THEN t.T END AS THEIL,
       CASE WHEN t.mu <> 0 THEN w.W END AS WITHIN,
       CASE WHEN t.mu <> 0 THEN t.T - w.W END AS BETWEEN
FROM t JOIN w ON w.ANO = t.ANO
