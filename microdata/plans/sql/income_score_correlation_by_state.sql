-- uses: clean
SELECT CAST(ANO AS INTEGER) AS ANO, SG_UF_PROVA,
       covar_samp(Q006_VALOR, NU_NOTA_MT) / nullif(stddev_samp(Q006_VALOR) * stddev_samp(NU_NOTA_MT), 0) AS CORR_Q006_MT,
       CAST(count(*) AS BIGINT) AS N
FROM clean GROUP BY ANO, SG_UF_PROVA
