-- uses: clean
-- carry: CO_MUNICIPIO_PROVA
WITH g AS (
  SELECT ANO, SG_UF_PROVA, CO_MUNICIPIO_PROVA, avg(NU_NOTA_MT) AS MEDIA_MT, count(*) AS N
  FROM clean_full
  WHERE CO_MUNICIPIO_PROVA IS NOT NULL AND SG_UF_PROVA IN (SELECT SG_UF FROM state_regions)
  GROUP BY ANO, SG_UF_PROVA, CO_MUNICIPIO_PROVA HAVING count(*) >= 30
), r AS (
  SELECT *, row_number() OVER (PARTITION BY ANO, SG_UF_PROVA ORDER BY MEDIA_MT DESC, CO_MUNICIPIO_PROVA) AS P FROM g
)
SELECT CAST(ANO AS INTEGER) AS ANO, SG_UF_PROVA, CAST(P AS INTEGER) AS POSICAO, CO_MUNICIPIO_PROVA,
       MEDIA_MT, CAST(N AS BIGINT) AS NUM_ESTUDANTES
FROM r WHERE P <= 5
