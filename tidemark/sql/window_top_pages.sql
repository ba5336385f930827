-- The three most viewed pages of each hour.
WITH {clicks},
views AS (
  SELECT ts - ((ts % 3600000) + 3600000) % 3600000 AS window_start,
         CASE WHEN strpos(url, '?') > 0 THEN substr(url, 1, strpos(url, '?') - 1) ELSE url END AS page,
         count(*) AS views
  FROM clicks GROUP BY 1, 2
)
SELECT window_start, rn, page, views FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_start ORDER BY views DESC, page) AS INTEGER) AS rn FROM views
) WHERE rn <= 3
