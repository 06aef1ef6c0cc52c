-- uses: clean
WITH m AS (
  SELECT ANO, SG_UF_PROVA, avg((NU_NOTA_CN + NU_NOTA_CH + NU_NOTA_LC + NU_NOTA_MT) / 4) AS M
  FROM clean GROUP BY ANO, SG_UF_PROVA
)
SELECT CAST(c.ANO AS INTEGER) AS ANO, c.SG_UF_PROVA, c.M AS MEDIA, p.M AS MEDIA_ANTERIOR,
       c.M - p.M AS DIFERENCA
FROM m c JOIN m p ON p.ANO = c.ANO - 1 AND p.SG_UF_PROVA = c.SG_UF_PROVA
