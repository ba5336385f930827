-- The three most active users of each 10-second window; late clicks dropped.
WITH {table},
per_user AS (SELECT ws AS window_start, id, count(*) AS cnt FROM counted GROUP BY 1, 2)
SELECT window_start, id, cnt, rn FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, id) AS INTEGER) AS rn FROM per_user
) WHERE rn <= 3
