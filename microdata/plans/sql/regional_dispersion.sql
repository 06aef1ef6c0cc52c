-- uses: clean
SELECT REGIAO, avg(NU_NOTA_MT) AS MEDIA_MT, stddev_samp(NU_NOTA_MT) AS STD_MT,
       CAST(count(*) AS BIGINT) AS NUM_ESTUDANTES
FROM clean GROUP BY REGIAO
