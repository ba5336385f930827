-- Page views and exact unique visitors per UTC day.
WITH {clicks}
SELECT strftime(make_timestamp(ts * 1000), '%Y%m%d') AS day, count(*) AS pv, count(DISTINCT id) AS uv
FROM clicks GROUP BY 1
