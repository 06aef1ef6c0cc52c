-- uses: clean
WITH m AS (
  SELECT ANO, SG_UF_PROVA, avg((NU_NOTA_CN + NU_NOTA_CH + NU_NOTA_LC + NU_NOTA_MT) / 4) AS M
  FROM clean GROUP BY ANO, SG_UF_PROVA
), ok AS (
  SELECT * FROM m WHERE SG_UF_PROVA IN (SELECT SG_UF FROM state_regions)
    AND M IS NOT NULL AND NOT isnan(M)
)
SELECT CAST(ANO AS INTEGER) AS ANO, SG_UF_PROVA, M AS MEDIA_GERAL_UF,
       CAST(rank() OVER (PARTITION BY ANO ORDER BY M DESC) AS INTEGER) AS RANK
FROM ok
