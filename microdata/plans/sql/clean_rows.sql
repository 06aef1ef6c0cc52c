-- Clean yearly rows. Scores: quotes deleted, commas to points, trimmed,
-- read as a decimal float (or nan / inf); income sentinels cleared;
-- rows without id, state or a maths score in [0, 1000] dropped; one
-- survivor per (ANO, NU_INSCRICAO, NU_ANO) by landing order, maths score,
-- then the remaining output values as text, then the carried raw columns
-- (those a statement names after "-- carry:") in file order, nulls lowest.
scored AS (
  SELECT *,
    CASE WHEN regexp_full_match(replace(replace(NU_NOTA_CN, '"', ''), ',', '.'), '\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|[+-]?inf|[+-]?infinity))\s*')
         THEN TRY_CAST(regexp_replace(replace(replace(NU_NOTA_CN, '"', ''), ',', '.'), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS CN,
    CASE WHEN regexp_full_match(replace(replace(NU_NOTA_CH, '"', ''), ',', '.'), '\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|[+-]?inf|[+-]?infinity))\s*')
         THEN TRY_CAST(regexp_replace(replace(replace(NU_NOTA_CH, '"', ''), ',', '.'), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS CH,
    CASE WHEN regexp_full_match(replace(replace(NU_NOTA_LC, '"', ''), ',', '.'), '\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|[+-]?inf|[+-]?infinity))\s*')
         THEN TRY_CAST(regexp_replace(replace(replace(NU_NOTA_LC, '"', ''), ',', '.'), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS LC,
    CASE WHEN regexp_full_match(replace(replace(NU_NOTA_MT, '"', ''), ',', '.'), '\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|[+-]?inf|[+-]?infinity))\s*')
         THEN TRY_CAST(regexp_replace(replace(replace(NU_NOTA_MT, '"', ''), ',', '.'), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS MT,
    CASE WHEN NU_NOTA_REDACAO IS NOT NULL AND regexp_full_match(replace(replace(NU_NOTA_REDACAO, '"', ''), ',', '.'), '\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|[+-]?inf|[+-]?infinity))\s*')
         THEN TRY_CAST(regexp_replace(replace(replace(NU_NOTA_REDACAO, '"', ''), ',', '.'), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS REDACAO,
    CASE WHEN Q006 IN ('99999', '.') OR regexp_full_match(Q006, '\s*') THEN NULL ELSE Q006 END AS Q006_CLEAN
  FROM exam_records
),
valid AS (
  SELECT * FROM scored
  WHERE NU_INSCRICAO IS NOT NULL AND SG_UF_PROVA IS NOT NULL
    AND MT IS NOT NULL AND NOT isnan(MT) AND MT BETWEEN 0 AND 1000
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY ANO, NU_INSCRICAO, NU_ANO
    ORDER BY LANDED_AT DESC NULLS LAST, FILE_ID DESC NULLS LAST, MT DESC,
             SG_UF_PROVA DESC NULLS LAST, TP_ESCOLA DESC NULLS LAST, Q006_CLEAN DESC NULLS LAST,
             CAST(CN AS VARCHAR) DESC NULLS LAST, CAST(CH AS VARCHAR) DESC NULLS LAST,
             CAST(LC AS VARCHAR) DESC NULLS LAST /*carried*/) AS rn
  FROM valid
),
clean_full AS (
  SELECT r.ANO, r.NU_INSCRICAO, r.NU_ANO, r.SG_UF_PROVA, r.TP_ESCOLA, r.Q006_CLEAN AS Q006,
         r.CN AS NU_NOTA_CN, r.CH AS NU_NOTA_CH, r.LC AS NU_NOTA_LC, r.MT AS NU_NOTA_MT,
         CAST(coalesce(i.Q006_VALOR, 0) AS INTEGER) AS Q006_VALOR,
         coalesce(s.REGIAO, 'Indefinido') AS REGIAO,
         r.REDACAO, r.Q001, r.Q002, r.Q025, r.TP_FAIXA_ETARIA, r.TP_SEXO, r.TP_COR_RACA, r.CO_MUNICIPIO_PROVA
  FROM ranked r
  LEFT JOIN income_codes i ON i.Q006 = r.Q006_CLEAN
  LEFT JOIN state_regions s ON s.SG_UF = r.SG_UF_PROVA
  WHERE r.rn = 1
),
clean AS (
  SELECT ANO, NU_INSCRICAO, NU_ANO, SG_UF_PROVA, TP_ESCOLA, Q006, NU_NOTA_CN, NU_NOTA_CH,
         NU_NOTA_LC, NU_NOTA_MT, Q006_VALOR, REGIAO
  FROM clean_full
),
banded AS (
  SELECT *, CASE WHEN Q006_VALOR <= 1000 THEN 'Até 1k' WHEN Q006_VALOR <= 3000 THEN '1k–3k'
                 WHEN Q006_VALOR <= 6000 THEN '3k–6k' ELSE 'Acima de 6k' END AS FAIXA_RENDA
  FROM clean
)
