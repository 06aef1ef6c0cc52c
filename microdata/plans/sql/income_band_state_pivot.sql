-- uses: clean
SELECT CAST(ANO AS INTEGER) AS ANO, SG_UF_PROVA,
       avg(NU_NOTA_MT) FILTER (WHERE FAIXA_RENDA = 'Até 1k') AS ATE_1K,
       avg(NU_NOTA_MT) FILTER (WHERE FAIXA_RENDA = '1k–3k') AS DE_1K_A_3K,
       avg(NU_NOTA_MT) FILTER (WHERE FAIXA_RENDA = '3k–6k') AS DE_3K_A_6K,
       avg(NU_NOTA_MT) FILTER (WHERE FAIXA_RENDA = 'Acima de 6k') AS ACIMA_6K
FROM banded GROUP BY ANO, SG_UF_PROVA
