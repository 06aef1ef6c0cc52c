-- uses: clean
SELECT CAST(ANO AS INTEGER) AS ANO, SG_UF_PROVA, median(NU_NOTA_MT) AS MEDIANA_MT,
       CAST(count(*) AS BIGINT) AS NUM_ESTUDANTES
FROM clean GROUP BY ANO, SG_UF_PROVA
