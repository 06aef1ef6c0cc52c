-- uses: clean
SELECT CAST(ANO AS INTEGER) AS ANO,
       covar_samp(Q006_VALOR, NU_NOTA_MT) / nullif(var_samp(Q006_VALOR), 0) AS SLOPE,
       avg(NU_NOTA_MT) - covar_samp(Q006_VALOR, NU_NOTA_MT) / nullif(var_samp(Q006_VALOR), 0) * avg(Q006_VALOR) AS INTERCEPT,
       CAST(count(*) AS BIGINT) AS N
FROM clean GROUP BY ANO
