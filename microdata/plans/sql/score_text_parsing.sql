-- Every distinct score text, its parsed value and how many score places hold it.
WITH t AS (
  SELECT unnest([NU_NOTA_CN, NU_NOTA_CH, NU_NOTA_LC, NU_NOTA_MT]) AS RAW_TEXT FROM exam_records
)
SELECT RAW_TEXT,
  CASE WHEN regexp_full_match(replace(replace(RAW_TEXT, '"', ''), ',', '.'), '\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|[+-]?inf|[+-]?infinity))\s*')
       THEN TRY_CAST(regexp_replace(replace(replace(RAW_TEXT, '"', ''), ',', '.'), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS VALUE,
  CAST(count(*) AS BIGINT) AS ROWS
FROM t WHERE RAW_TEXT IS NOT NULL GROUP BY RAW_TEXT
