-- uses: clean
WITH m AS (
  SELECT ANO, SG_UF_PROVA, avg((NU_NOTA_CN + NU_NOTA_CH + NU_NOTA_LC + NU_NOTA_MT) / 4) AS M
  FROM clean GROUP BY ANO, SG_UF_PROVA
), ok AS (SELECT * FROM m WHERE M IS NOT NULL AND NOT isnan(M)),
hi AS (SELECT ANO, SG_UF_PROVA, M, row_number() OVER (PARTITION BY ANO ORDER BY M DESC, SG_UF_PROVA) r FROM ok),
lo AS (SELECT ANO, SG_UF_PROVA, M, row_number() OVER (PARTITION BY ANO ORDER BY M ASC, SG_UF_PROVA) r FROM ok)
SELECT CAST(hi.ANO AS INTEGER) AS ANO, hi.SG_UF_PROVA AS UF_MAX, hi.M AS MEDIA_MAX,
       lo.SG_UF_PROVA AS UF_MIN, lo.M AS MEDIA_MIN, hi.M - lo.M AS GAP
FROM hi JOIN lo ON hi.ANO = lo.ANO AND hi.r = 1 AND lo.r = 1
