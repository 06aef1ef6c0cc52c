-- uses: clean
WITH months AS (
  SELECT DISTINCT CAST(date_trunc('month', timezone('UTC', LANDED_AT)) AS DATE) AS MES FROM exam_records
),
versions AS (
  SELECT m.MES, v.*, row_number() OVER (
    PARTITION BY m.MES, ANO, NU_INSCRICAO, NU_ANO
    ORDER BY LANDED_AT DESC, FILE_ID DESC, MT DESC, SG_UF_PROVA DESC NULLS LAST, TP_ESCOLA DESC NULLS LAST,
             Q006_CLEAN DESC NULLS LAST, CAST(CN AS VARCHAR) DESC NULLS LAST,
             CAST(CH AS VARCHAR) DESC NULLS LAST, CAST(LC AS VARCHAR) DESC NULLS LAST) AS place
  FROM months m JOIN valid v ON timezone('UTC', v.LANDED_AT) < m.MES + INTERVAL 1 MONTH
),
known AS (
  SELECT r.MES, r.ANO, r.SG_UF_PROVA, r.TP_ESCOLA, r.MT, (r.CN + r.CH + r.LC + r.MT) / 4 AS overall,
         coalesce(i.Q006_VALOR, 0) AS income, coalesce(s.REGIAO, 'Indefinido') AS REGIAO
  FROM versions r
  LEFT JOIN income_codes i ON i.Q006 = r.Q006_CLEAN
  LEFT JOIN state_regions s ON s.SG_UF = r.SG_UF_PROVA
  WHERE r.place = 1
),
by_year AS (
  SELECT MES, ANO, covar_samp(income, MT) / nullif(stddev_samp(income) * stddev_samp(MT), 0) AS r
  FROM known GROUP BY MES, ANO
),
listed AS (
  SELECT DISTINCT m.MES, e.ANO FROM months m JOIN exam_records e ON timezone('UTC', e.LANDED_AT) < m.MES + INTERVAL 1 MONTH
),
regions AS (
  SELECT MES, REGIAO, avg(MT) AS mean, stddev_samp(MT) AS deviation, count(*) AS n FROM known GROUP BY MES, REGIAO
),
revisions AS (
  SELECT MES, 'media_por_uf' AS RESULT, ANO, SG_UF_PROVA AS GRUPO, 'MEDIA_GERAL_UF' AS MEDIDA, avg(overall) AS VALOR
  FROM known GROUP BY MES, ANO, SG_UF_PROVA
  UNION ALL
  SELECT l.MES, 'correlacao_renda', l.ANO, NULL, 'CORR_Q006_MT', y.r
  FROM listed l LEFT JOIN by_year y ON y.MES = l.MES AND y.ANO = l.ANO
  UNION ALL
  SELECT MES, 'media_por_escola', ANO, TP_ESCOLA, 'MEDIA_MT', avg(MT) FROM known GROUP BY MES, ANO, TP_ESCOLA
  UNION ALL SELECT MES, 'desigualdade_regiao', NULL, REGIAO, 'MEDIA_MT', mean FROM regions
  UNION ALL SELECT MES, 'desigualdade_regiao', NULL, REGIAO, 'STD_MT', deviation FROM regions
  UNION ALL SELECT MES, 'desigualdade_regiao', NULL, REGIAO, 'NUM_ESTUDANTES', CAST(n AS DOUBLE) FROM regions
  UNION ALL
  SELECT MES, 'media_por_faixa_renda', ANO,
         CASE WHEN income <= 1000 THEN 'Até 1k' WHEN income <= 3000 THEN '1k–3k'
              WHEN income <= 6000 THEN '3k–6k' ELSE 'Acima de 6k' END AS band, 'MEDIA_MT', avg(MT)
  FROM known GROUP BY MES, ANO, band
)
SELECT MES, RESULT, CAST(ANO AS INTEGER) AS ANO, GRUPO, MEDIDA, VALOR FROM revisions
