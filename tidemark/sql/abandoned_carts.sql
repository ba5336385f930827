-- Cart clicks without a later cart or checkout click of the user within half an hour, once the topic has moved on.
WITH {clicks},
c AS (
  SELECT id, t, "partition" AS p, "offset" AS o, string_split(url, '?')[1] AS page,
         list_filter(string_split(substr(url, nullif(strpos(url, '?'), 0) + 1), '&'), lambda x: starts_with(x, 'id='))[1] AS part
  FROM clicks
),
views AS (
  SELECT id, t, p, o, CAST(substr(part, 4) AS BIGINT) AS product_id FROM c
  WHERE page IN ('/prod', 'prod') AND regexp_full_match(part, 'id=[0-9]{1,18}')
)
SELECT id, t AS cart_time,
       (SELECT arg_max(v.product_id, (v.t, v.p, v.o)) FROM views v
        WHERE v.id = c.id AND (v.t, v.p, v.o) < (c.t, c.p, c.o) AND v.t >= c.t - 1800000) AS product_id
FROM c
WHERE page = '/cart' AND t + 1800000 < (SELECT max(t) FROM msg) AND NOT EXISTS (
  SELECT 1 FROM c n WHERE n.id = c.id AND n.page IN ('/cart', '/checkout') AND (n.t, n.p, n.o) > (c.t, c.p, c.o) AND n.t <= c.t + 1800000
)
