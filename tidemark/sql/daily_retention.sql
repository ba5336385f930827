-- Users by the UTC day they were first seen, and how many return on each later day, over archive and topic.
WITH {clicks},
{archived},
seen AS (
  SELECT id, ts // 86400000 AS day FROM clicks WHERE ts BETWEEN 0 AND 253402300799999
  UNION
  SELECT id, ts // 86400000 FROM archived WHERE ts BETWEEN 0 AND 253402300799999
),
days AS (SELECT day, min(day) OVER (PARTITION BY id) AS first_day FROM seen),
counts AS (SELECT first_day, day - first_day AS day_number, count(*) AS users FROM days GROUP BY 1, 2)
SELECT strftime(DATE '1970-01-01' + CAST(first_day AS INT), '%Y%m%d') AS cohort, day_number, users,
       users / max(users) FILTER (WHERE day_number = 0) OVER (PARTITION BY first_day) AS retention
FROM counts
