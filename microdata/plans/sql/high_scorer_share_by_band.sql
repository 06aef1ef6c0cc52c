-- uses: clean
SELECT CAST(ANO AS INTEGER) AS ANO, FAIXA_RENDA, CAST(count(*) AS BIGINT) AS NUM_ESTUDANTES,
       CAST(count(*) FILTER (WHERE NU_NOTA_MT >= 700) AS BIGINT) AS NUM_ALTOS,
       count(*) FILTER (WHERE NU_NOTA_MT >= 700) / count(*) AS SHARE_ALTOS
FROM banded GROUP BY ANO, FAIXA_RENDA
