-- uses: clean
SELECT CAST(ANO AS INTEGER) AS ANO, CAST(least(floor(NU_NOTA_MT / 50) * 50, 950) AS INTEGER) AS BIN_START,
       CAST(count(*) AS BIGINT) AS ROWS
FROM clean GROUP BY 1, 2
