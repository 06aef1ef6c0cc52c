-- uses: clean
WITH reasons AS (
  SELECT ANO, CASE WHEN NU_INSCRICAO IS NULL THEN 'missing_id' WHEN SG_UF_PROVA IS NULL THEN 'missing_state'
                   WHEN MT IS NULL OR isnan(MT) THEN 'missing_maths' WHEN MT < 0 OR MT > 1000 THEN 'maths_out_of_range' END AS REASON
  FROM scored
), v AS (SELECT ANO, count(*) AS n FROM valid GROUP BY ANO),
k AS (SELECT ANO, count(*) AS n FROM clean GROUP BY ANO),
all_rows AS (
  SELECT ANO, REASON, count(*) AS ROWS FROM reasons WHERE REASON IS NOT NULL GROUP BY ANO, REASON
  UNION ALL SELECT ANO, 'kept', n FROM k
  UNION ALL SELECT v.ANO, 'duplicate', v.n - coalesce(k.n, 0) FROM v LEFT JOIN k ON k.ANO = v.ANO
)
SELECT CAST(ANO AS INTEGER) AS ANO, REASON, CAST(ROWS AS BIGINT) AS ROWS FROM all_rows WHERE ROWS > 0
