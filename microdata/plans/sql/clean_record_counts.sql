-- uses: clean
SELECT CAST(ANO AS INTEGER) AS ANO, CAST(count(*) AS BIGINT) AS ROWS FROM clean GROUP BY ROLLUP (ANO)
