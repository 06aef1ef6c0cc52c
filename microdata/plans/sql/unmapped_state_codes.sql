-- Raw state texts per year that are not state codes, and whether trim + upper fixes them.
SELECT CAST(ANO AS INTEGER) AS ANO, SG_UF_PROVA, CAST(count(*) AS BIGINT) AS ROWS,
       coalesce(upper(regexp_replace(SG_UF_PROVA, '^\s+|\s+$', '', 'g')) IN (SELECT SG_UF FROM state_regions), false) AS FIXABLE
FROM exam_records
WHERE SG_UF_PROVA IS NULL OR SG_UF_PROVA NOT IN (SELECT SG_UF FROM state_regions)
GROUP BY ANO, SG_UF_PROVA
