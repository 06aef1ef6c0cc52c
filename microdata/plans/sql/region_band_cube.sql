-- uses: clean
SELECT CAST(ANO AS INTEGER) AS ANO, REGIAO, FAIXA_RENDA, CAST(count(*) AS BIGINT) AS NUM_ESTUDANTES,
       avg(NU_NOTA_MT) AS MEDIA_MT
FROM banded GROUP BY CUBE (ANO, REGIAO, FAIXA_RENDA)
