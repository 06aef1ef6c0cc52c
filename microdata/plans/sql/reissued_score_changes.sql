-- Maths score kept from correction files against the one kept from the other files.
WITH tagged AS (
  SELECT e.*, coalesce(regexp_extract(l.SOURCE_PATH, '([^/]*)$', 1) LIKE 'RETIFICACAO\_%' ESCAPE '\', false) AS IS_CORR
  FROM exam_records e LEFT JOIN landed_files l ON l.FILE_ID = e.FILE_ID
), p AS (
  SELECT ANO, NU_INSCRICAO, NU_ANO, SG_UF_PROVA, TP_ESCOLA, LANDED_AT, FILE_ID, IS_CORR,
    CASE WHEN Q006 IN ('99999', '.') OR regexp_full_match(Q006, '\s*') THEN NULL ELSE Q006 END AS Q6,
    CASE WHEN regexp_full_match(replace(replace(NU_NOTA_CN, '"', ''), ',', '.'), '\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|[+-]?inf|[+-]?infinity))\s*')
         THEN TRY_CAST(regexp_replace(replace(replace(NU_NOTA_CN, '"', ''), ',', '.'), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS CN,
    CASE WHEN regexp_full_match(replace(replace(NU_NOTA_CH, '"', ''), ',', '.'), '\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|[+-]?inf|[+-]?infinity))\s*')
         THEN TRY_CAST(regexp_replace(replace(replace(NU_NOTA_CH, '"', ''), ',', '.'), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS CH,
    CASE WHEN regexp_full_match(replace(replace(NU_NOTA_LC, '"', ''), ',', '.'), '\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|[+-]?inf|[+-]?infinity))\s*')
         THEN TRY_CAST(regexp_replace(replace(replace(NU_NOTA_LC, '"', ''), ',', '.'), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS LC,
    CASE WHEN regexp_full_match(replace(replace(NU_NOTA_MT, '"', ''), ',', '.'), '\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|[+-]?inf|[+-]?infinity))\s*')
         THEN TRY_CAST(regexp_replace(replace(replace(NU_NOTA_MT, '"', ''), ',', '.'), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS MT
  FROM tagged
), r AS (
  SELECT *, row_number() OVER (
    PARTITION BY IS_CORR, ANO, NU_INSCRICAO, NU_ANO
    ORDER BY LANDED_AT DESC NULLS LAST, FILE_ID DESC NULLS LAST, MT DESC, SG_UF_PROVA DESC NULLS LAST,
             TP_ESCOLA DESC NULLS LAST, Q6 DESC NULLS LAST, CAST(CN AS VARCHAR) DESC NULLS LAST,
             CAST(CH AS VARCHAR) DESC NULLS LAST, CAST(LC AS VARCHAR) DESC NULLS LAST) AS rn
  FROM p
  WHERE NU_INSCRICAO IS NOT NULL AND SG_UF_PROVA IS NOT NULL AND MT IS NOT NULL AND NOT isnan(MT) AND MT BETWEEN 0 AND 1000
), k AS (SELECT * FROM r WHERE rn = 1)
SELECT CAST(o.ANO AS INTEGER) AS ANO, o.NU_INSCRICAO, o.NU_ANO, o.MT AS MT_ORIGINAL, c.MT AS MT_CORRIGIDA,
       c.MT - o.MT AS DELTA
FROM k o JOIN k c ON NOT o.IS_CORR AND c.IS_CORR AND o.ANO = c.ANO AND o.NU_INSCRICAO = c.NU_INSCRICAO
  AND o.NU_ANO IS NOT DISTINCT FROM c.NU_ANO
