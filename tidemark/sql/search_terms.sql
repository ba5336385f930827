-- Searches and users per term, and searches followed by a product view of that user within 30 minutes.
WITH {clicks},
parts AS (
  SELECT id, ts, string_split(url, '?')[1] AS page,
         CASE WHEN strpos(url, '?') > 0 THEN string_split(substr(url, strpos(url, '?') + 1), '&') ELSE [] END AS params
  FROM clicks
),
searches AS (
  SELECT id, ts, substr(list_filter(params, lambda p: starts_with(p, 'q='))[1], 3) AS value FROM parts WHERE page = '/search'
),
terms AS (
  SELECT id, ts,
    CASE WHEN regexp_matches(regexp_replace(value, '%[0-9A-Fa-f]{2}', '', 'g'), '%') THEN value
         ELSE coalesce(try(decode(unhex(list_aggregate(list_transform(string_split(replace(value, '+', ' '), '%'),
                lambda p, i: CASE WHEN i = 1 THEN hex(p) ELSE substr(p, 1, 2) || hex(substr(p, 3)) END), 'string_agg', '')))), value)
    END AS term
  FROM searches WHERE value IS NOT NULL
)
SELECT term, count(*) AS searches, count(DISTINCT id) AS users,
       count(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM parts v WHERE v.id = t.id AND v.page IN ('/prod', 'prod') AND v.ts BETWEEN t.ts + 1 AND t.ts + 1800000
       )) AS followed
FROM terms t GROUP BY term
