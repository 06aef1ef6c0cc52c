-- Maths answer strings per year: missing, well formed (45 marks of A-E . *) or malformed.
SELECT CAST(ANO AS INTEGER) AS ANO,
       CASE WHEN TX_RESPOSTAS_MT IS NULL THEN 'ausente'
            WHEN regexp_full_match(TX_RESPOSTAS_MT, '[ABCDE.*]{45}') THEN 'valida' ELSE 'invalida' END AS ESTADO,
       CAST(count(*) AS BIGINT) AS ROWS
FROM exam_records GROUP BY 1, 2
