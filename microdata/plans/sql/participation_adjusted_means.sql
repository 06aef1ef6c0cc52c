-- uses: clean
WITH listed AS (
  SELECT *, row_number() OVER (
    PARTITION BY ANO, NU_INSCRICAO, NU_ANO
    ORDER BY coalesce(MT BETWEEN 0 AND 1000 AND NOT isnan(MT), FALSE) DESC, LANDED_AT DESC NULLS LAST, FILE_ID DESC NULLS LAST, MT DESC NULLS LAST,
             SG_UF_PROVA DESC NULLS LAST, TP_ESCOLA DESC NULLS LAST, Q006_CLEAN DESC NULLS LAST) AS rn
  FROM scored WHERE NU_INSCRICAO IS NOT NULL AND SG_UF_PROVA IS NOT NULL
), persons AS (
  SELECT l.ANO, coalesce(s.REGIAO, 'Indefinido') AS REGIAO, l.TP_ESCOLA, coalesce(i.Q006_VALOR, 0) AS valor,
         CASE WHEN MT BETWEEN 0 AND 1000 AND NOT isnan(MT) THEN MT END AS score
  FROM listed l LEFT JOIN income_codes i ON i.Q006 = l.Q006_CLEAN LEFT JOIN state_regions s ON s.SG_UF = l.SG_UF_PROVA WHERE rn = 1
), alike AS (
  SELECT ANO, REGIAO, count(*) AS p, count(score) AS q, sum(score) AS t FROM persons GROUP BY ANO, REGIAO, TP_ESCOLA, valor
), final AS (
  SELECT CAST(ANO AS INTEGER) AS ANO, REGIAO, CAST(sum(p) AS BIGINT) AS PESSOAS, CAST(sum(q) AS BIGINT) AS PARTICIPANTES,
         CAST(sum(CASE WHEN q = 0 THEN p ELSE 0 END) AS BIGINT) AS SEM_PAR, sum(t) / nullif(sum(q), 0) AS MEDIA_MT,
         sum(t * p / nullif(q, 0)) / sum(CASE WHEN q > 0 THEN p END) AS MEDIA_AJUSTADA
  FROM alike GROUP BY ANO, REGIAO
)
SELECT * FROM final
