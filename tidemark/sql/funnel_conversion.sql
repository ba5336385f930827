-- Users per hour who reach product page, cart and checkout steps 1 to 3 in that order.
WITH {clicks},
parts AS (
  SELECT ts - ts % 3600000 AS window_start, id, ts, string_split(url, '?')[1] AS page,
         CASE WHEN strpos(url, '?') > 0 THEN string_split(substr(url, strpos(url, '?') + 1), '&') ELSE [] END AS params
  FROM clicks
),
s1 AS (SELECT window_start, id, min(ts) AS ts FROM parts WHERE page IN ('/prod', 'prod') GROUP BY ALL),
s2 AS (SELECT p.window_start, p.id, min(p.ts) AS ts FROM parts p JOIN s1 s USING (window_start, id)
       WHERE p.ts > s.ts AND page = '/cart' GROUP BY ALL),
s3 AS (SELECT p.window_start, p.id, min(p.ts) AS ts FROM parts p JOIN s2 s USING (window_start, id)
       WHERE p.ts > s.ts AND page = '/checkout' AND list_contains(params, 'step=1') GROUP BY ALL),
s4 AS (SELECT p.window_start, p.id, min(p.ts) AS ts FROM parts p JOIN s3 s USING (window_start, id)
       WHERE p.ts > s.ts AND page = '/checkout' AND list_contains(params, 'step=2') GROUP BY ALL),
s5 AS (SELECT p.window_start, p.id, min(p.ts) AS ts FROM parts p JOIN s4 s USING (window_start, id)
       WHERE p.ts > s.ts AND page = '/checkout' AND list_contains(params, 'step=3') GROUP BY ALL),
reached AS (
  SELECT window_start, 1 AS stage FROM s1 UNION ALL SELECT window_start, 2 FROM s2 UNION ALL SELECT window_start, 3 FROM s3
  UNION ALL SELECT window_start, 4 FROM s4 UNION ALL SELECT window_start, 5 FROM s5
),
cells AS (SELECT * FROM (SELECT window_start, count(*) AS entered FROM s1 GROUP BY 1), range(1, 6) r(stage))
SELECT c.window_start, c.stage, count(r.stage) AS users, count(r.stage) / any_value(c.entered) AS conversion
FROM cells c LEFT JOIN reached r ON r.window_start = c.window_start AND r.stage = c.stage GROUP BY 1, 2
