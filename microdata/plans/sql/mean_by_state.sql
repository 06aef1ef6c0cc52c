-- uses: clean
SELECT CAST(ANO AS INTEGER) AS ANO, SG_UF_PROVA,
       avg((NU_NOTA_CN + NU_NOTA_CH + NU_NOTA_LC + NU_NOTA_MT) / 4) AS MEDIA_GERAL_UF
FROM clean GROUP BY ANO, SG_UF_PROVA
