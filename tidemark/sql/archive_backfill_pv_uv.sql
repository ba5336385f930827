-- Hourly page views and unique visitors from archived clicks.
WITH a AS (
  SELECT CASE WHEN json_valid(value) THEN value END AS j FROM click_archive
),
d AS (
  SELECT CASE WHEN json_type(j, '$.id') IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN json_extract_string(j, '$.id') END AS id,
    json_type(j, '$.url') = 'VARCHAR' AS url_ok,
    CASE WHEN json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(j, '$.ts') AS BIGINT)
         WHEN json_type(j, '$.ts') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.ts'), '[0-9]+')
           THEN try_cast(json_extract_string(j, '$.ts') AS BIGINT) END AS ts
  FROM a
)
SELECT ts - ((ts % 3600000) + 3600000) % 3600000 AS window_start, ts - ((ts % 3600000) + 3600000) % 3600000 + 3600000 AS window_end,
       count(*) AS pv, count(DISTINCT id) AS uv
FROM d WHERE id IS NOT NULL AND url_ok AND ts IS NOT NULL GROUP BY 1, 2
