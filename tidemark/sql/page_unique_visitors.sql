-- Views and distinct users per hour and page.
WITH {clicks}
SELECT ts - ((ts % 3600000) + 3600000) % 3600000 AS window_start,
       CASE WHEN strpos(url, '?') > 0 THEN substr(url, 1, strpos(url, '?') - 1) ELSE url END AS page,
       count(*) AS views, count(DISTINCT id) AS users
FROM clicks GROUP BY 1, 2
