-- uses: clean
SELECT CAST(ANO AS INTEGER) AS ANO, FAIXA_RENDA, avg(NU_NOTA_MT) AS MEDIA_MT
FROM banded GROUP BY ANO, FAIXA_RENDA
