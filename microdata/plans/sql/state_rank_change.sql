-- uses: clean
WITH m AS (
  SELECT ANO, SG_UF_PROVA, avg((NU_NOTA_CN + NU_NOTA_CH + NU_NOTA_LC + NU_NOTA_MT) / 4) AS M
  FROM clean GROUP BY ANO, SG_UF_PROVA
), ok AS (
  SELECT * FROM m WHERE SG_UF_PROVA IN (SELECT SG_UF FROM state_regions)
    AND M IS NOT NULL AND NOT isnan(M)
), r AS (
  SELECT ANO, SG_UF_PROVA, CAST(rank() OVER (PARTITION BY ANO ORDER BY M DESC) AS INTEGER) AS RANK FROM ok
)
SELECT CAST(c.ANO AS INTEGER) AS ANO, c.SG_UF_PROVA, c.RANK, p.RANK AS RANK_ANTERIOR,
       CAST(p.RANK - c.RANK AS INTEGER) AS MUDANCA
FROM r c JOIN r p ON p.ANO = c.ANO - 1 AND p.SG_UF_PROVA = c.SG_UF_PROVA
