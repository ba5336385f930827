-- Firings of each hour, 18 minutes after it ends and at each of its clicks up to 12 minutes later, and the clicks later still.
WITH {clicks},
seen AS (
  SELECT c.*, c.ts - c.ts % 3600000 AS window_start, row_number() OVER w AS pos,
         max(ts) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - (c.ts - c.ts % 3600000 + 3600000) AS past_end
  FROM clicks c JOIN (SELECT topic, "partition", "offset", "timestamp" FROM rec) r USING (topic, "partition", "offset")
  WINDOW w AS (ORDER BY "timestamp", "partition", "offset")
),
classed AS (
  SELECT *, CASE WHEN past_end IS NULL OR past_end < 1080000 THEN 0 WHEN past_end < 1800000 THEN 1 ELSE 2 END AS class FROM seen
),
fired AS (
  SELECT window_start, max(pos) AS upto FROM classed WHERE class = 0 GROUP BY 1
  UNION ALL SELECT window_start, pos FROM classed WHERE class = 1
)
SELECT 'result' AS output, f.window_start, row_number() OVER (PARTITION BY f.window_start ORDER BY f.upto) AS firing,
       count(*) AS pv, count(DISTINCT c.id) AS uv, NULL AS "partition", NULL AS "offset", NULL AS id, NULL AS ts
FROM fired f JOIN classed c ON c.window_start = f.window_start AND c.class < 2 AND c.pos <= f.upto GROUP BY f.window_start, f.upto
UNION ALL
SELECT 'late', window_start, NULL, NULL, NULL, "partition", "offset", id, ts FROM classed WHERE class = 2
