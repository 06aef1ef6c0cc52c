-- uses: clean
SELECT CAST(ANO AS INTEGER) AS ANO, SG_UF_PROVA, avg(NU_NOTA_CN) AS MEDIA_CN, avg(NU_NOTA_CH) AS MEDIA_CH,
       avg(NU_NOTA_LC) AS MEDIA_LC, avg(NU_NOTA_MT) AS MEDIA_MT, CAST(count(*) AS BIGINT) AS NUM_ESTUDANTES
FROM clean GROUP BY ANO, SG_UF_PROVA
