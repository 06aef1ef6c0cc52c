-- Rows whose stated year is null or differs from the file year; late ones landed from 1 Aug of ANO + 1.
SELECT CAST(ANO AS INTEGER) AS ANO, NU_ANO, CAST(count(*) AS BIGINT) AS ROWS,
       CAST(count(*) FILTER (WHERE LANDED_AT >= make_timestamptz(ANO + 1, 8, 1, 0, 0, 0, 'UTC')) AS BIGINT) AS LATE_ROWS
FROM exam_records
WHERE NU_ANO IS NULL OR NU_ANO <> lpad(CAST(ANO AS VARCHAR), 4, '0')
GROUP BY ANO, NU_ANO
