-- Lines, valid clicks, users and misfiled lines per archive day folder.
WITH a AS (
  SELECT dt, CASE WHEN json_valid(value) THEN value END AS j FROM click_archive
),
d AS (
  SELECT dt,
    CASE WHEN json_type(j, '$.id') IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN json_extract_string(j, '$.id') END AS id,
    json_type(j, '$.url') = 'VARCHAR' AS url_ok,
    CASE WHEN json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(j, '$.ts') AS BIGINT)
         WHEN json_type(j, '$.ts') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.ts'), '[0-9]+')
           THEN try_cast(json_extract_string(j, '$.ts') AS BIGINT) END AS ts
  FROM a
)
SELECT dt, count(*) AS lines,
       count(*) FILTER (WHERE id IS NOT NULL AND url_ok AND ts IS NOT NULL) AS clicks,
       count(DISTINCT id) FILTER (WHERE id IS NOT NULL AND url_ok AND ts IS NOT NULL) AS users,
       count(*) FILTER (WHERE ts IS NOT NULL AND strftime(make_timestamp(ts * 1000), '%Y%m%d') <> dt) AS misfiled
FROM d GROUP BY 1
