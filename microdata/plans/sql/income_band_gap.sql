-- uses: clean
WITH g AS (
  SELECT ANO,
         avg(NU_NOTA_MT) FILTER (WHERE FAIXA_RENDA = 'Até 1k') AS MEDIA_BAIXA,
         avg(NU_NOTA_MT) FILTER (WHERE FAIXA_RENDA = 'Acima de 6k') AS MEDIA_ALTA
  FROM banded WHERE FAIXA_RENDA IN ('Até 1k', 'Acima de 6k') GROUP BY ANO
)
SELECT CAST(ANO AS INTEGER) AS ANO, MEDIA_BAIXA, MEDIA_ALTA, MEDIA_ALTA - MEDIA_BAIXA AS GAP,
       CASE WHEN MEDIA_BAIXA <> 0 THEN MEDIA_ALTA / MEDIA_BAIXA END AS RAZAO
FROM g
