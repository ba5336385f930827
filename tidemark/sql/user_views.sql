-- Views per 10-second record-time window and user.
WITH {clicks}
SELECT t - ((t % 10000) + 10000) % 10000 AS window_start, t - ((t % 10000) + 10000) % 10000 + 10000 AS window_end, id, count(*) AS cnt
FROM clicks GROUP BY 1, 2, 3
