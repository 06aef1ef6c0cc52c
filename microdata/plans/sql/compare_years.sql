-- uses: clean
WITH m AS (
  SELECT ANO, SG_UF_PROVA, avg((NU_NOTA_CN + NU_NOTA_CH + NU_NOTA_LC + NU_NOTA_MT) / 4) AS M
  FROM clean GROUP BY ANO, SG_UF_PROVA
), a AS (SELECT SG_UF_PROVA, M FROM m WHERE ANO = 2019),
   b AS (SELECT SG_UF_PROVA, M FROM m WHERE ANO = 2023)
SELECT coalesce(a.SG_UF_PROVA, b.SG_UF_PROVA) AS SG_UF_PROVA, a.M AS MEDIA_A, b.M AS MEDIA_B,
       b.M - a.M AS DIFERENCA
FROM a FULL OUTER JOIN b ON a.SG_UF_PROVA = b.SG_UF_PROVA
