-- Firings, too-late rows and user wu's rows at each firing, labelled.
WITH {classes},
per_key AS (
  SELECT window_start, window_end, id, count(*) FILTER (WHERE class = 'on_time') AS on_cnt,
         count(*) FILTER (WHERE class = 'allowed_late') AS late_cnt
  FROM classes WHERE class <> 'too_late' GROUP BY 1, 2, 3
),
late AS (
  SELECT window_start, window_end, id, seq, row_number() OVER (PARTITION BY window_start, id ORDER BY seq) AS k
  FROM classes WHERE class = 'allowed_late'
),
firings AS (
  SELECT window_start, window_end, id, on_cnt AS cnt, 1 AS firing FROM per_key WHERE on_cnt > 0
  UNION ALL
  SELECT l.window_start, l.window_end, l.id, p.on_cnt + l.k, (CASE WHEN p.on_cnt > 0 THEN 1 ELSE 0 END) + l.k
  FROM late l JOIN per_key p USING (window_start, window_end, id)
),
watched AS (
  SELECT c.seq, c.window_start, c.window_end, c.id,
         CASE WHEN c.class = 'on_time' THEN 1 ELSE (CASE WHEN p.on_cnt > 0 THEN 1 ELSE 0 END) + l.k END AS first_firing,
         (CASE WHEN p.on_cnt > 0 THEN 1 ELSE 0 END) + p.late_cnt AS last_firing
  FROM classes c JOIN per_key p USING (window_start, window_end, id)
  LEFT JOIN late l ON l.seq = c.seq
  WHERE c.class <> 'too_late' AND c.id = 'wu'
)
SELECT 'result' AS output, NULL::BIGINT AS seq, window_start, window_end, id, cnt, CAST(firing AS INTEGER) AS firing FROM firings
UNION ALL
SELECT 'late', seq, window_start, window_end, id, NULL, NULL FROM classes WHERE class = 'too_late'
UNION ALL
SELECT 'warn', seq, window_start, window_end, id, NULL, CAST(f AS INTEGER)
FROM watched, generate_series(CAST(first_firing AS BIGINT), CAST(last_firing AS BIGINT)) g(f)
