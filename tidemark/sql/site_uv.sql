-- Exact site unique visitors per 10-second record-time window.
WITH {clicks}
SELECT t - ((t % 10000) + 10000) % 10000 AS window_start, t - ((t % 10000) + 10000) % 10000 + 10000 AS window_end,
       'uv' AS metric, count(DISTINCT id) AS cnt
FROM clicks GROUP BY 1, 2
