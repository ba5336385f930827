-- The top three of every 10-second window after each minute that brought it clicks, against those after the minute before.
WITH {clicks},
added AS (
  SELECT t - ((t % 60000) + 60000) % 60000 AS minute, ts - ((ts % 10000) + 10000) % 10000 AS window_start, id, count(*) AS n
  FROM clicks GROUP BY 1, 2, 3
),
minutes AS (SELECT minute, window_start, row_number() OVER (PARTITION BY window_start ORDER BY minute) AS nth FROM added GROUP BY 1, 2),
so_far AS (
  SELECT m.minute, m.nth, window_start, a.id, sum(a.n) AS cnt
  FROM minutes m JOIN added a USING (window_start) WHERE a.minute <= m.minute GROUP BY 1, 2, 3, 4
),
top AS (
  SELECT * FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY window_start, nth ORDER BY cnt DESC, id) AS INTEGER) AS rn FROM so_far
  ) WHERE rn <= 3
),
changed AS (
  SELECT now.*, was.id AS old_id, was.cnt AS old_cnt
  FROM top now LEFT JOIN top was ON was.window_start = now.window_start AND was.rn = now.rn AND was.nth = now.nth - 1
  WHERE was.id IS NULL OR was.id <> now.id OR was.cnt <> now.cnt
)
SELECT minute, CASE WHEN old_id IS NULL THEN '+I' ELSE '+U' END AS op, window_start, rn, id, CAST(cnt AS BIGINT) AS cnt FROM changed
UNION ALL SELECT minute, '-U', window_start, rn, old_id, CAST(old_cnt AS BIGINT) FROM changed WHERE old_id IS NOT NULL
