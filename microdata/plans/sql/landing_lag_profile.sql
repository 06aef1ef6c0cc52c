-- Per exam year: files landed, landing span, raw rows, and rows from correction files.
WITH f AS (
  SELECT ANO, count(*) AS FILES, min(LANDED_AT) AS FIRST_LANDED, max(LANDED_AT) AS LAST_LANDED
  FROM landed_files GROUP BY ANO
), r AS (
  SELECT e.ANO, count(*) AS ROWS,
         count(*) FILTER (WHERE regexp_extract(l.SOURCE_PATH, '([^/]*)$', 1) LIKE 'RETIFICACAO\_%' ESCAPE '\') AS LATE_ROWS
  FROM exam_records e LEFT JOIN landed_files l ON l.FILE_ID = e.FILE_ID GROUP BY e.ANO
)
SELECT CAST(f.ANO AS INTEGER) AS ANO, CAST(FILES AS BIGINT) AS FILES, FIRST_LANDED, LAST_LANDED,
       CAST(coalesce(ROWS, 0) AS BIGINT) AS ROWS, CAST(coalesce(LATE_ROWS, 0) AS BIGINT) AS LATE_ROWS
FROM f LEFT JOIN r ON r.ANO = f.ANO
