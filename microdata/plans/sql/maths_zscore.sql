-- uses: clean
SELECT CAST(ANO AS INTEGER) AS ANO, NU_INSCRICAO, NU_ANO, NU_NOTA_MT,
       CASE WHEN stddev_samp(NU_NOTA_MT) OVER (PARTITION BY ANO) <> 0
            THEN (NU_NOTA_MT - avg(NU_NOTA_MT) OVER (PARTITION BY ANO)) / stddev_samp(NU_NOTA_MT) OVER (PARTITION BY ANO) END AS Z_MT
FROM clean
