-- Exact visitors of any two sections per UTC day, of both, and of either.
WITH {clicks},
seen AS (
  SELECT DISTINCT strftime(make_timestamp(ts * 1000), '%Y%m%d') AS day, id,
         string_split(regexp_replace(string_split(string_split(url, '?')[1], '#')[1], '^/', ''), '/')[1] AS section
  FROM clicks
),
sizes AS (SELECT day, section, count(*) AS users FROM seen GROUP BY 1, 2),
both_seen AS (
  SELECT day, a.section AS section_a, b.section AS section_b, count(*) AS shared
  FROM seen a JOIN seen b USING (day, id) WHERE a.section < b.section GROUP BY 1, 2, 3
)
SELECT a.day, a.section, b.section, a.users, b.users, coalesce(shared, 0), a.users + b.users - coalesce(shared, 0)
FROM sizes a JOIN sizes b ON a.day = b.day AND a.section < b.section
LEFT JOIN both_seen s ON s.day = a.day AND s.section_a = a.section AND s.section_b = b.section
