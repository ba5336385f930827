-- Every line split into id, url and ts; bad when it does not parse.
WITH {lines}
SELECT seq, CASE WHEN f3_ts IS NOT NULL THEN f1 END AS id, CASE WHEN f3_ts IS NOT NULL THEN f2 END AS url,
       f3_ts AS ts, f3_ts IS NULL AS bad
FROM parsed
