-- Window firings per user: the on-time firing, then one per allowed-late row.
WITH {classes},
per_key AS (
  SELECT window_start, window_end, id, count(*) FILTER (WHERE class = 'on_time') AS on_cnt
  FROM classes WHERE class <> 'too_late' GROUP BY 1, 2, 3
),
late AS (
  SELECT window_start, window_end, id, row_number() OVER (PARTITION BY window_start, id ORDER BY seq) AS k
  FROM classes WHERE class = 'allowed_late'
)
SELECT window_start, window_end, id, on_cnt AS cnt, 1 AS firing FROM per_key WHERE on_cnt > 0
UNION ALL
SELECT l.window_start, l.window_end, l.id, p.on_cnt + l.k AS cnt,
       CAST((CASE WHEN p.on_cnt > 0 THEN 1 ELSE 0 END) + l.k AS INTEGER) AS firing
FROM late l JOIN per_key p USING (window_start, window_end, id)
