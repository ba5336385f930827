{lines},
seen AS (
  SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m,
         ts - ((ts % 10000) + 10000) % 10000 AS window_start
  FROM good
),
classes AS (
  SELECT *, window_start + 10000 AS window_end,
    CASE WHEN m IS NULL OR m < window_start + 10000 + 3000 THEN 'on_time'
         WHEN m < window_start + 10000 + 3000 + 2000 THEN 'allowed_late'
         ELSE 'too_late' END AS class
  FROM seen
)
