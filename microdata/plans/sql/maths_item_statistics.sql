-- Difficulty of each maths question and its correlation with the rest of the test, over distinct sheets.
WITH sheets AS (
  SELECT DISTINCT ANO, CO_PROVA_MT, NU_INSCRICAO, TX_RESPOSTAS_MT AS a, TX_GABARITO_MT AS k FROM exam_records
  WHERE CO_PROVA_MT IS NOT NULL AND NU_INSCRICAO IS NOT NULL
    AND regexp_full_match(TX_RESPOSTAS_MT, '[ABCDE.*]{45}') AND regexp_full_match(TX_GABARITO_MT, '[ABCDE]{45}')
), marks AS (
  SELECT *, a[i] AS mark, CAST(a[i] = k[i] AS INTEGER) AS ok,
         list_sum(list_transform(range(1, 46), lambda j: CAST(a[j] = k[j] AS INTEGER))) AS total
  FROM sheets, (SELECT unnest(range(1, 46)) AS i)
)
SELECT CAST(ANO AS INTEGER) AS ANO, CO_PROVA_MT, CAST(i AS INTEGER) AS ITEM, CAST(count(*) AS BIGINT) AS FOLHAS,
       avg(ok) AS ACERTO, avg(CAST(mark = '.' AS INTEGER)) AS BRANCO, avg(CAST(mark = '*' AS INTEGER)) AS DUPLA,
       CASE WHEN min(ok) < max(ok) AND min(total - ok) < max(total - ok) THEN corr(ok, total - ok) END AS DISCRIMINACAO
FROM marks GROUP BY ALL
