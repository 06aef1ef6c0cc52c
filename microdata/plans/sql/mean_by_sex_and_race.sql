-- uses: clean
-- carry: TP_SEXO, TP_COR_RACA
SELECT CAST(ANO AS INTEGER) AS ANO, TP_SEXO, TP_COR_RACA, avg(NU_NOTA_MT) AS MEDIA_MT,
       CAST(count(*) AS BIGINT) AS NUM_ESTUDANTES
FROM clean_full GROUP BY ANO, TP_SEXO, TP_COR_RACA
