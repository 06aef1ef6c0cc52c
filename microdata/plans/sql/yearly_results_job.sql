-- uses: clean
WITH counts AS (
  SELECT 'media_por_uf' AS RESULT, count(*) AS ROWS FROM (SELECT DISTINCT ANO, SG_UF_PROVA FROM clean)
  UNION ALL SELECT 'correlacao_renda', count(DISTINCT ANO) FROM exam_records
  UNION ALL SELECT 'media_por_escola', count(*) FROM (SELECT DISTINCT ANO, TP_ESCOLA FROM clean)
  UNION ALL SELECT 'desigualdade_regiao', count(DISTINCT REGIAO) FROM clean
  UNION ALL SELECT 'media_por_faixa_renda', count(*) FROM (SELECT DISTINCT ANO, FAIXA_RENDA FROM banded)
)
SELECT RESULT, CAST(ROWS AS BIGINT) AS ROWS FROM counts
