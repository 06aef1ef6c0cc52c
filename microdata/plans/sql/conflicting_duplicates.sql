-- Keys delivered more than once with different score, state, school or income texts.
SELECT CAST(ANO AS INTEGER) AS ANO, NU_INSCRICAO, NU_ANO, CAST(count(*) AS BIGINT) AS ROWS,
       CAST(count(DISTINCT (NU_NOTA_CN, NU_NOTA_CH, NU_NOTA_LC, NU_NOTA_MT, SG_UF_PROVA, TP_ESCOLA, Q006)) AS BIGINT) AS VERSIONS,
       min(LANDED_AT) AS FIRST_LANDED, max(LANDED_AT) AS LAST_LANDED
FROM exam_records WHERE NU_INSCRICAO IS NOT NULL
GROUP BY ANO, NU_INSCRICAO, NU_ANO
HAVING count(DISTINCT (NU_NOTA_CN, NU_NOTA_CH, NU_NOTA_LC, NU_NOTA_MT, SG_UF_PROVA, TP_ESCOLA, Q006)) > 1
