-- uses: clean
SELECT CAST(ANO AS INTEGER) AS ANO, TP_ESCOLA, FAIXA_RENDA, avg(NU_NOTA_MT) AS MEDIA_MT,
       CAST(count(*) AS BIGINT) AS NUM_ESTUDANTES
FROM banded GROUP BY ANO, TP_ESCOLA, FAIXA_RENDA
