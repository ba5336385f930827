-- Site page views per 10-second record-time window.
WITH {clicks}
SELECT t - ((t % 10000) + 10000) % 10000 AS window_start, t - ((t % 10000) + 10000) % 10000 + 10000 AS window_end,
       'pv' AS metric, count(*) AS cnt
FROM clicks GROUP BY 1, 2
