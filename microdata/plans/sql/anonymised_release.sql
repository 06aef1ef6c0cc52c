-- uses: clean
-- carry: TP_FAIXA_ETARIA, TP_SEXO, TP_COR_RACA, CO_MUNICIPIO_PROVA
WITH r0 AS (
  SELECT *, count(*) OVER (PARTITION BY ANO, TP_FAIXA_ETARIA, TP_SEXO, TP_COR_RACA, TP_ESCOLA, CO_MUNICIPIO_PROVA, SG_UF_PROVA, REGIAO) AS n0 FROM clean_full
), r1 AS (
  SELECT *, CASE WHEN n0 < 5 THEN count(*) OVER (PARTITION BY n0 < 5, ANO, TP_FAIXA_ETARIA, TP_SEXO, TP_COR_RACA, TP_ESCOLA, SG_UF_PROVA, REGIAO) END AS n1 FROM r0
), r2 AS (
  SELECT *, CASE WHEN n1 < 5 THEN count(*) OVER (PARTITION BY n1 < 5, ANO, TP_FAIXA_ETARIA, TP_SEXO, TP_COR_RACA, TP_ESCOLA, REGIAO) END AS n2 FROM r1
), r3 AS (
  SELECT *, CASE WHEN n2 < 5 THEN count(*) OVER (PARTITION BY n2 < 5, ANO, TP_FAIXA_ETARIA, TP_SEXO, TP_COR_RACA, TP_ESCOLA) END AS n3 FROM r2
), levelled AS (
  SELECT *, CASE WHEN n0 >= 5 THEN 0 WHEN n1 >= 5 THEN 1 WHEN n2 >= 5 THEN 2 WHEN n3 >= 5 THEN 3 END AS NIVEL FROM r3
), final AS (
  SELECT CAST(ANO AS INTEGER) AS ANO, NIVEL, TP_FAIXA_ETARIA, TP_SEXO, TP_COR_RACA, TP_ESCOLA,
         CASE WHEN NIVEL < 1 THEN CO_MUNICIPIO_PROVA END AS CO_MUNICIPIO_PROVA, CASE WHEN NIVEL < 2 THEN SG_UF_PROVA END AS SG_UF_PROVA,
         CASE WHEN NIVEL < 3 THEN REGIAO END AS REGIAO, Q006, NU_NOTA_CN, NU_NOTA_CH, NU_NOTA_LC, NU_NOTA_MT
  FROM levelled WHERE NIVEL IS NOT NULL
)
SELECT * FROM final
