-- uses: clean
-- carry: Q001, Q002
WITH pairs AS (
  SELECT ANO, 'Q001' AS QUESTAO, Q001 AS RESPOSTA, NU_NOTA_MT FROM clean_full
  UNION ALL
  SELECT ANO, 'Q002' AS QUESTAO, Q002 AS RESPOSTA, NU_NOTA_MT FROM clean_full
)
SELECT CAST(ANO AS INTEGER) AS ANO, QUESTAO, RESPOSTA, avg(NU_NOTA_MT) AS MEDIA_MT,
       CAST(count(*) AS BIGINT) AS NUM_ESTUDANTES
FROM pairs GROUP BY ANO, QUESTAO, RESPOSTA
