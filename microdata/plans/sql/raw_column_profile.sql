-- Per file year and raw text column: rows, nulls, blanks and distinct values.
WITH p AS (
  SELECT ANO, 'NU_INSCRICAO' AS COLUNA, count(*) AS ROWS, count(*) FILTER (WHERE NU_INSCRICAO IS NULL) AS NULOS,
         count(*) FILTER (WHERE regexp_full_match(NU_INSCRICAO, '\s*')) AS VAZIOS, count(DISTINCT NU_INSCRICAO) AS DISTINTOS
  FROM exam_records GROUP BY ANO
  UNION ALL
  SELECT ANO, 'NU_ANO' AS COLUNA, count(*) AS ROWS, count(*) FILTER (WHERE NU_ANO IS NULL) AS NULOS,
         count(*) FILTER (WHERE regexp_full_match(NU_ANO, '\s*')) AS VAZIOS, count(DISTINCT NU_ANO) AS DISTINTOS
  FROM exam_records GROUP BY ANO
  UNION ALL
  SELECT ANO, 'TP_FAIXA_ETARIA' AS COLUNA, count(*) AS ROWS, count(*) FILTER (WHERE TP_FAIXA_ETARIA IS NULL) AS NULOS,
         count(*) FILTER (WHERE regexp_full_match(TP_FAIXA_ETARIA, '\s*')) AS VAZIOS, count(DISTINCT TP_FAIXA_ETARIA) AS DISTINTOS
  FROM exam_records GROUP BY ANO
  UNION ALL
  SELECT ANO, 'TP_SEXO' AS COLUNA, count(*) AS ROWS, count(*) FILTER (WHERE TP_SEXO IS NULL) AS NULOS,
         count(*) FILTER (WHERE regexp_full_match(TP_SEXO, '\s*')) AS VAZIOS, count(DISTINCT TP_SEXO) AS DISTINTOS
  FROM exam_records GROUP BY ANO
  UNION ALL
  SELECT ANO, 'TP_COR_RACA' AS COLUNA, count(*) AS ROWS, count(*) FILTER (WHERE TP_COR_RACA IS NULL) AS NULOS,
         count(*) FILTER (WHERE regexp_full_match(TP_COR_RACA, '\s*')) AS VAZIOS, count(DISTINCT TP_COR_RACA) AS DISTINTOS
  FROM exam_records GROUP BY ANO
  UNION ALL
  SELECT ANO, 'TP_ESCOLA' AS COLUNA, count(*) AS ROWS, count(*) FILTER (WHERE TP_ESCOLA IS NULL) AS NULOS,
         count(*) FILTER (WHERE regexp_full_match(TP_ESCOLA, '\s*')) AS VAZIOS, count(DISTINCT TP_ESCOLA) AS DISTINTOS
  FROM exam_records GROUP BY ANO
  UNION ALL
  SELECT ANO, 'CO_MUNICIPIO_PROVA' AS COLUNA, count(*) AS ROWS, count(*) FILTER (WHERE CO_MUNICIPIO_PROVA IS NULL) AS NULOS,
         count(*) FILTER (WHERE regexp_full_match(CO_MUNICIPIO_PROVA, '\s*')) AS VAZIOS, count(DISTINCT CO_MUNICIPIO_PROVA) AS DISTINTOS
  FROM exam_records GROUP BY ANO
  UNION ALL
  SELECT ANO, 'NO_MUNICIPIO_PROVA' AS COLUNA, count(*) AS ROWS, count(*) FILTER (WHERE NO_MUNICIPIO_PROVA IS NULL) AS NULOS,
         count(*) FILTER (WHERE regexp_full_match(NO_MUNICIPIO_PROVA, '\s*')) AS VAZIOS, count(DISTINCT NO_MUNICIPIO_PROVA) AS DISTINTOS
  FROM exam_records GROUP BY ANO
  UNION ALL
  SELECT ANO, 'SG_UF_PROVA' AS COLUNA, count(*) AS ROWS, count(*) FILTER (WHERE SG_UF_PROVA IS NULL) AS NULOS,
         count(*) FILTER (WHERE regexp_full_match(SG_UF_PROVA, '\s*')) AS VAZIOS, count(DISTINCT SG_UF_PROVA) AS DISTINTOS
  FROM exam_records GROUP BY ANO
  UNION ALL
  SELECT ANO, 'TP_PRESENCA_MT' AS COLUNA, count(*) AS ROWS, count(*) FILTER (WHERE TP_PRESENCA_MT IS NULL) AS NULOS,
         count(*) FILTER (WHERE regexp_full_match(TP_PRESENCA_MT, '\s*')) AS VAZIOS, count(DISTINCT TP_PRESENCA_MT) AS DISTINTOS
  FROM exam_records GROUP BY ANO
  UNION ALL
  SELECT ANO, 'CO_PROVA_MT' AS COLUNA, count(*) AS ROWS, count(*) FILTER (WHERE CO_PROVA_MT IS NULL) AS NULOS,
         count(*) FILTER (WHERE regexp_full_match(CO_PROVA_MT, '\s*')) AS VAZIOS, count(DISTINCT CO_PROVA_MT) AS DISTINTOS
  FROM exam_records GROUP BY ANO
  UNION ALL
  SELECT ANO, 'NU_NOTA_CN' AS COLUNA, count(*) AS ROWS, count(*) FILTER (WHERE NU_NOTA_CN IS NULL) AS NULOS,
         count(*) FILTER (WHERE regexp_full_match(NU_NOTA_CN, '\s*')) AS VAZIOS, count(DISTINCT NU_NOTA_CN) AS DISTINTOS
  FROM exam_records GROUP BY ANO
  UNION ALL
  SELECT ANO, 'NU_NOTA_CH' AS COLUNA, count(*) AS ROWS, count(*) FILTER (WHERE NU_NOTA_CH IS NULL) AS NULOS,
         count(*) FILTER (WHERE regexp_full_match(NU_NOTA_CH, '\s*')) AS VAZIOS, count(DISTINCT NU_NOTA_CH) AS DISTINTOS
  FROM exam_records GROUP BY ANO
  UNION ALL
  SELECT ANO, 'NU_NOTA_LC' AS COLUNA, count(*) AS ROWS, count(*) FILTER (WHERE NU_NOTA_LC IS NULL) AS NULOS,
         count(*) FILTER (WHERE regexp_full_match(NU_NOTA_LC, '\s*')) AS VAZIOS, count(DISTINCT NU_NOTA_LC) AS DISTINTOS
  FROM exam_records GROUP BY ANO
  UNION ALL
  SELECT ANO, 'NU_NOTA_MT' AS COLUNA, count(*) AS ROWS, count(*) FILTER (WHERE NU_NOTA_MT IS NULL) AS NULOS,
         count(*) FILTER (WHERE regexp_full_match(NU_NOTA_MT, '\s*')) AS VAZIOS, count(DISTINCT NU_NOTA_MT) AS DISTINTOS
  FROM exam_records GROUP BY ANO
  UNION ALL
  SELECT ANO, 'NU_NOTA_REDACAO' AS COLUNA, count(*) AS ROWS, count(*) FILTER (WHERE NU_NOTA_REDACAO IS NULL) AS NULOS,
         count(*) FILTER (WHERE regexp_full_match(NU_NOTA_REDACAO, '\s*')) AS VAZIOS, count(DISTINCT NU_NOTA_REDACAO) AS DISTINTOS
  FROM exam_records GROUP BY ANO
  UNION ALL
  SELECT ANO, 'TX_RESPOSTAS_MT' AS COLUNA, count(*) AS ROWS, count(*) FILTER (WHERE TX_RESPOSTAS_MT IS NULL) AS NULOS,
         count(*) FILTER (WHERE regexp_full_match(TX_RESPOSTAS_MT, '\s*')) AS VAZIOS, count(DISTINCT TX_RESPOSTAS_MT) AS DISTINTOS
  FROM exam_records GROUP BY ANO
  UNION ALL
  SELECT ANO, 'TX_GABARITO_MT' AS COLUNA, count(*) AS ROWS, count(*) FILTER (WHERE TX_GABARITO_MT IS NULL) AS NULOS,
         count(*) FILTER (WHERE regexp_full_match(TX_GABARITO_MT, '\s*')) AS VAZIOS, count(DISTINCT TX_GABARITO_MT) AS DISTINTOS
  FROM exam_records GROUP BY ANO
  UNION ALL
  SELECT ANO, 'Q001' AS COLUNA, count(*) AS ROWS, count(*) FILTER (WHERE Q001 IS NULL) AS NULOS,
         count(*) FILTER (WHERE regexp_full_match(Q001, '\s*')) AS VAZIOS, count(DISTINCT Q001) AS DISTINTOS
  FROM exam_records GROUP BY ANO
  UNION ALL
  SELECT ANO, 'Q002' AS COLUNA, count(*) AS ROWS, count(*) FILTER (WHERE Q002 IS NULL) AS NULOS,
         count(*) FILTER (WHERE regexp_full_match(Q002, '\s*')) AS VAZIOS, count(DISTINCT Q002) AS DISTINTOS
  FROM exam_records GROUP BY ANO
  UNION ALL
  SELECT ANO, 'Q006' AS COLUNA, count(*) AS ROWS, count(*) FILTER (WHERE Q006 IS NULL) AS NULOS,
         count(*) FILTER (WHERE regexp_full_match(Q006, '\s*')) AS VAZIOS, count(DISTINCT Q006) AS DISTINTOS
  FROM exam_records GROUP BY ANO
  UNION ALL
  SELECT ANO, 'Q025' AS COLUNA, count(*) AS ROWS, count(*) FILTER (WHERE Q025 IS NULL) AS NULOS,
         count(*) FILTER (WHERE regexp_full_match(Q025, '\s*')) AS VAZIOS, count(DISTINCT Q025) AS DISTINTOS
  FROM exam_records GROUP BY ANO
)
SELECT CAST(ANO AS INTEGER) AS ANO, COLUNA, CAST(ROWS AS BIGINT) AS ROWS, CAST(NULOS AS BIGINT) AS NULOS,
       CAST(VAZIOS AS BIGINT) AS VAZIOS, CAST(DISTINTOS AS BIGINT) AS DISTINTOS
FROM p
