-- Every distinct raw income code: cleaned, valued, banded, counted.
WITH c AS (
  SELECT Q006, CASE WHEN Q006 IN ('99999', '.') OR regexp_full_match(Q006, '\s*') THEN NULL ELSE Q006 END AS Q006_LIMPO,
         count(*) AS ROWS
  FROM exam_records GROUP BY Q006
), v AS (
  SELECT c.*, CAST(coalesce(i.Q006_VALOR, 0) AS INTEGER) AS Q006_VALOR FROM c LEFT JOIN income_codes i ON i.Q006 = c.Q006_LIMPO
)
SELECT Q006, Q006_LIMPO, Q006_VALOR,
       CASE WHEN Q006_VALOR <= 1000 THEN 'Até 1k' WHEN Q006_VALOR <= 3000 THEN '1k–3k'
            WHEN Q006_VALOR <= 6000 THEN '3k–6k' ELSE 'Acima de 6k' END AS FAIXA_RENDA,
       CAST(ROWS AS BIGINT) AS ROWS
FROM v
