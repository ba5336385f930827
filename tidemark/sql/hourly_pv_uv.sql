-- Page views and exact unique visitors per hour of event time.
WITH {clicks}
SELECT ts - ((ts % 3600000) + 3600000) % 3600000 AS window_start,
       ts - ((ts % 3600000) + 3600000) % 3600000 + 3600000 AS window_end,
       count(*) AS pv, count(DISTINCT id) AS uv
FROM clicks GROUP BY 1, 2
