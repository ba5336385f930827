-- Hourly traffic of people and of robots, users with some ten clicks within a minute.
WITH {clicks},
c AS (SELECT id, ts, ts - ((ts % 3600000) + 3600000) % 3600000 AS window_start FROM clicks),
gaps AS (SELECT window_start, id, ts - lag(ts, 9) OVER (PARTITION BY window_start, id ORDER BY ts) AS span FROM c),
users AS (SELECT window_start, id, count(*) AS views, coalesce(min(span) <= 60000, false) AS robot FROM gaps GROUP BY 1, 2)
SELECT window_start, coalesce(sum(views) FILTER (WHERE NOT robot), 0)::BIGINT AS pv, count(*) FILTER (WHERE NOT robot) AS uv,
       coalesce(sum(views) FILTER (WHERE robot), 0)::BIGINT AS robot_pv, count(*) FILTER (WHERE robot) AS robots
FROM users GROUP BY 1
