-- Views per 10-second record-time window and page.
WITH {clicks}
SELECT t - ((t % 10000) + 10000) % 10000 AS window_start, t - ((t % 10000) + 10000) % 10000 + 10000 AS window_end,
       CASE WHEN strpos(url, '?') > 0 THEN substr(url, 1, strpos(url, '?') - 1) ELSE url END AS page, count(*) AS cnt
FROM clicks GROUP BY 1, 2, 3
