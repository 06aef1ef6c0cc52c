-- uses: clean
WITH m AS (SELECT REGIAO, avg(NU_NOTA_MT) AS M FROM clean GROUP BY REGIAO),
hi AS (SELECT REGIAO, M FROM m ORDER BY M DESC, REGIAO LIMIT 1),
lo AS (SELECT REGIAO, M FROM m ORDER BY M ASC, REGIAO LIMIT 1)
SELECT hi.REGIAO AS REGIAO_MAX, hi.M AS MEDIA_MAX, lo.REGIAO AS REGIAO_MIN, lo.M AS MEDIA_MIN,
       hi.M - lo.M AS GAP
FROM hi, lo
