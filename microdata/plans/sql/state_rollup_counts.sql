-- uses: clean
SELECT REGIAO, SG_UF_PROVA, CAST(count(*) AS BIGINT) AS NUM_ESTUDANTES
FROM clean GROUP BY ROLLUP (REGIAO, SG_UF_PROVA)
