-- uses: clean
SELECT CAST(ANO AS INTEGER) AS ANO, FAIXA_RENDA, CAST(count(*) AS BIGINT) AS NUM_ESTUDANTES,
       count(*) / sum(count(*)) OVER (PARTITION BY ANO) AS SHARE
FROM banded GROUP BY ANO, FAIXA_RENDA
