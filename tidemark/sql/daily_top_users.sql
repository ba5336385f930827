-- The ten most active users of each UTC day.
WITH {clicks},
per_user AS (
  SELECT strftime(make_timestamp(ts * 1000), '%Y%m%d') AS day, id, count(*) AS cnt FROM clicks GROUP BY 1, 2
)
SELECT day, rn, id, cnt FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY cnt DESC, id) AS INTEGER) AS rn FROM per_user
) WHERE rn <= 10
