-- uses: clean
SELECT CAST(ANO AS INTEGER) AS ANO, NU_INSCRICAO, NU_ANO, NU_NOTA_MT,
       CAST(rank() OVER (PARTITION BY ANO ORDER BY NU_NOTA_MT) AS BIGINT) AS RANK,
       CASE WHEN count(*) OVER (PARTITION BY ANO) > 1
            THEN (rank() OVER (PARTITION BY ANO ORDER BY NU_NOTA_MT) - 1) / (count(*) OVER (PARTITION BY ANO) - 1)
            ELSE 0.0 END AS PERCENTIL
FROM clean
