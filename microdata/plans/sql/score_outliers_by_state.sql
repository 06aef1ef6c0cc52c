-- uses: clean
WITH q AS (
  SELECT ANO, SG_UF_PROVA, quantile_cont(NU_NOTA_MT, 0.25) AS Q1, quantile_cont(NU_NOTA_MT, 0.75) AS Q3
  FROM clean GROUP BY ANO, SG_UF_PROVA
)
SELECT CAST(c.ANO AS INTEGER) AS ANO, c.NU_INSCRICAO, c.NU_ANO, c.SG_UF_PROVA, c.NU_NOTA_MT, q.Q1, q.Q3
FROM clean c JOIN q ON q.ANO = c.ANO AND q.SG_UF_PROVA = c.SG_UF_PROVA
WHERE c.NU_NOTA_MT < q.Q1 - 1.5 * (q.Q3 - q.Q1) OR c.NU_NOTA_MT > q.Q3 + 1.5 * (q.Q3 - q.Q1)
