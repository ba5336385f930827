split_lines AS (
  SELECT seq, line, string_split(line, ',') AS parts FROM click_lines
),
parsed AS (
  SELECT seq, line, len(parts) AS n, parts[1] AS f1, parts[2] AS f2, parts[3] AS f3,
         CASE WHEN len(parts) >= 3 AND regexp_full_match(parts[3], '-?[0-9]+') THEN try_cast(parts[3] AS BIGINT) END AS f3_ts
  FROM split_lines
),
good AS (
  SELECT seq, f1 AS id, f2 AS url, f3_ts AS ts FROM parsed WHERE f3_ts IS NOT NULL
)
