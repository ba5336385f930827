-- The ten products most users viewed directly after each product, at most 30 minutes later.
WITH {clicks},
params AS (
  SELECT id, ts, "partition", "offset",
         list_filter(string_split(substr(url, strpos(url, '?') + 1), '&'), lambda p: starts_with(p, 'id='))[1] AS param
  FROM clicks WHERE strpos(url, '?') > 0 AND string_split(url, '?')[1] IN ('/prod', 'prod')
),
views AS (
  SELECT *, CAST(substr(param, 4) AS BIGINT) AS product FROM params WHERE regexp_full_match(param, 'id=[0-9]{1,18}')
),
steps AS (
  SELECT id, product AS next_product_id, ts - lag(ts) OVER w AS pause, lag(product) OVER w AS product_id
  FROM views WINDOW w AS (PARTITION BY id ORDER BY ts, "partition", "offset")
),
users AS (
  SELECT product_id, next_product_id, count(DISTINCT id) AS users FROM steps
  WHERE pause <= 1800000 AND product_id <> next_product_id GROUP BY 1, 2
)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY users DESC, next_product_id) AS rn, next_product_id, users
FROM users QUALIFY rn <= 10
