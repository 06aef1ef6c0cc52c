-- uses: clean
SELECT NU_INSCRICAO, CAST(count(DISTINCT ANO) AS BIGINT) AS ANOS, CAST(min(ANO) AS INTEGER) AS PRIMEIRO_ANO,
       CAST(max(ANO) AS INTEGER) AS ULTIMO_ANO, CAST(count(*) AS BIGINT) AS LINHAS
FROM clean GROUP BY NU_INSCRICAO HAVING count(DISTINCT ANO) >= 2
