-- Distinct users of the last hour, day and week at every hour with a click, over archive and topic.
WITH {clicks},
{archived},
seen AS (
  SELECT id, ts - ts % 3600000 AS hour FROM clicks WHERE ts BETWEEN 0 AND 253402300799999
  UNION SELECT id, ts - ts % 3600000 FROM archived WHERE ts BETWEEN 0 AND 253402300799999
),
hours AS (SELECT DISTINCT hour AS window_start FROM seen)
SELECT window_start, count(DISTINCT id) FILTER (WHERE hour = window_start) AS users_1h,
       count(DISTINCT id) FILTER (WHERE hour > window_start - 86400000) AS users_24h, count(DISTINCT id) AS users_168h
FROM hours JOIN seen ON hour <= window_start AND hour > window_start - 604800000 GROUP BY 1
