-- Views and distinct viewers per product id of product-page URLs.
WITH {clicks},
prod AS (
  SELECT id, CASE WHEN strpos(url, '?') > 0 THEN substr(url, strpos(url, '?') + 1) END AS query,
         CASE WHEN strpos(url, '?') > 0 THEN substr(url, 1, strpos(url, '?') - 1) ELSE url END AS page
  FROM clicks
),
params AS (
  SELECT id, list_filter(string_split(query, '&'), lambda p: regexp_full_match(p, 'id=[0-9]{1,18}')) AS ids
  FROM prod WHERE page IN ('/prod', 'prod') AND query IS NOT NULL
)
SELECT CAST(substr(ids[1], 4) AS BIGINT) AS product_id, count(*) AS views, count(DISTINCT id) AS users
FROM params WHERE len(ids) > 0 GROUP BY 1
