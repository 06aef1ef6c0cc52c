-- uses: clean
SELECT CAST(ANO AS INTEGER) AS ANO, SG_UF_PROVA,
       avg(NU_NOTA_MT) FILTER (WHERE TP_ESCOLA = '2') AS MEDIA_PUBLICA,
       avg(NU_NOTA_MT) FILTER (WHERE TP_ESCOLA = '3') AS MEDIA_PRIVADA,
       avg(NU_NOTA_MT) FILTER (WHERE TP_ESCOLA = '3') - avg(NU_NOTA_MT) FILTER (WHERE TP_ESCOLA = '2') AS GAP
FROM clean WHERE TP_ESCOLA IN ('2', '3') GROUP BY ANO, SG_UF_PROVA
