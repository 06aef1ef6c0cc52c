-- uses: clean
-- carry: CO_MUNICIPIO_PROVA
SELECT CAST(ANO AS INTEGER) AS ANO, CO_MUNICIPIO_PROVA, avg(NU_NOTA_MT) AS MEDIA_MT,
       CAST(count(*) AS BIGINT) AS NUM_ESTUDANTES
FROM clean_full GROUP BY ANO, CO_MUNICIPIO_PROVA
