-- Codes with more than one exact name; names after trim, space collapse and lower-casing.
SELECT CO_MUNICIPIO_PROVA, CAST(count(DISTINCT NO_MUNICIPIO_PROVA) AS BIGINT) AS NOMES,
       CAST(count(DISTINCT lower(regexp_replace(regexp_replace(NO_MUNICIPIO_PROVA, '\s+', ' ', 'g'), '^ | $', '', 'g'))) AS BIGINT) AS NOMES_NORMALIZADOS,
       CAST(count(*) AS BIGINT) AS ROWS
FROM exam_records WHERE CO_MUNICIPIO_PROVA IS NOT NULL AND NO_MUNICIPIO_PROVA IS NOT NULL
GROUP BY CO_MUNICIPIO_PROVA HAVING count(DISTINCT NO_MUNICIPIO_PROVA) > 1
