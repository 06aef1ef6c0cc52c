-- Common odds ratio of being right at each maths question between two groups of equal total results.
WITH chosen AS (
  SELECT *, 'sexo' AS COMPARACAO, TP_SEXO = 'M' AS one FROM exam_records WHERE TP_SEXO IN ('M', 'F')
  UNION ALL
  SELECT *, 'escola', TP_ESCOLA = '3' FROM exam_records WHERE TP_ESCOLA IN ('3', '2')
), sheets AS (
  SELECT DISTINCT COMPARACAO, one, ANO, CO_PROVA_MT, NU_INSCRICAO, TX_RESPOSTAS_MT AS a, TX_GABARITO_MT AS k FROM chosen
  WHERE CO_PROVA_MT IS NOT NULL AND NU_INSCRICAO IS NOT NULL
    AND regexp_full_match(TX_RESPOSTAS_MT, '[ABCDE.*]{45}') AND regexp_full_match(TX_GABARITO_MT, '[ABCDE]{45}')
), marks AS (
  SELECT *, a[i] = k[i] AS ok, list_sum(list_transform(range(1, 46), lambda j: CAST(a[j] = k[j] AS INTEGER))) AS total
  FROM sheets, (SELECT unnest(range(1, 46)) AS i)
), strata AS (
  SELECT COMPARACAO, ANO, CO_PROVA_MT, i, total, CAST(count(*) AS DOUBLE) AS n,
         CAST(count_if(one) AS DOUBLE) AS n1, CAST(count_if(NOT one) AS DOUBLE) AS n2,
         CAST(count_if(one AND ok) AS DOUBLE) AS r1, CAST(count_if(one AND NOT ok) AS DOUBLE) AS w1,
         CAST(count_if(NOT one AND ok) AS DOUBLE) AS r2, CAST(count_if(NOT one AND NOT ok) AS DOUBLE) AS w2
  FROM marks GROUP BY ALL
)
SELECT CAST(ANO AS INTEGER) AS ANO, CO_PROVA_MT, COMPARACAO, CAST(i AS INTEGER) AS ITEM,
       sum(r1 * w2 / n) / nullif(sum(w1 * r2 / n), 0) AS RAZAO, CAST(sum(r1) AS BIGINT) AS ACERTOS,
       sum(n1 * (r1 + r2) / n) AS ESPERADO,
       sum(CASE WHEN n > 1 THEN n1 * n2 * (r1 + r2) * (w1 + w2) / (n * n * (n - 1)) ELSE 0 END) AS VARIANCIA
FROM strata GROUP BY ALL HAVING sum(n1) > 0 AND sum(n2) > 0
