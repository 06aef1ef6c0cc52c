-- Every distinct raw state text, its region by exact text, and its frequency.
SELECT e.SG_UF_PROVA, coalesce(any_value(s.REGIAO), 'Indefinido') AS REGIAO, CAST(count(*) AS BIGINT) AS ROWS
FROM exam_records e LEFT JOIN state_regions s ON s.SG_UF = e.SG_UF_PROVA
GROUP BY e.SG_UF_PROVA
