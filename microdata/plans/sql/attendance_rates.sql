-- Rows, distinct candidates and share of the year per maths attendance code.
SELECT CAST(ANO AS INTEGER) AS ANO, TP_PRESENCA_MT, CAST(count(*) AS BIGINT) AS ROWS,
       CAST(count(DISTINCT NU_INSCRICAO) AS BIGINT) AS CANDIDATOS,
       count(*) / sum(count(*)) OVER (PARTITION BY ANO) AS SHARE
FROM exam_records GROUP BY ANO, TP_PRESENCA_MT
