-- uses: clean
-- carry: NU_NOTA_REDACAO
SELECT CAST(ANO AS INTEGER) AS ANO, REDACAO AS NOTA_REDACAO, CAST(count(*) AS BIGINT) AS ROWS
FROM clean_full GROUP BY ANO, REDACAO
