-- uses: clean
-- carry: Q025
SELECT CAST(ANO AS INTEGER) AS ANO,
       avg(NU_NOTA_MT) FILTER (WHERE Q025 = 'A') AS MEDIA_SEM,
       avg(NU_NOTA_MT) FILTER (WHERE Q025 = 'B') AS MEDIA_COM,
       avg(NU_NOTA_MT) FILTER (WHERE Q025 = 'B') - avg(NU_NOTA_MT) FILTER (WHERE Q025 = 'A') AS GAP
FROM clean_full GROUP BY ANO
