{clicks},
click_table AS (
  SELECT *, max(ts) OVER (ORDER BY t, "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m,
         ts - ((ts % 10000) + 10000) % 10000 AS ws
  FROM clicks
),
counted AS (
  SELECT * FROM click_table WHERE m IS NULL OR m < ws + 10000 + 10000
)
