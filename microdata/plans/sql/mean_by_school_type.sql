-- uses: clean
SELECT CAST(ANO AS INTEGER) AS ANO, TP_ESCOLA, avg(NU_NOTA_MT) AS MEDIA_MT
FROM clean GROUP BY ANO, TP_ESCOLA
