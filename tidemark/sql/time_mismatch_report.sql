-- Valid clicks whose time text disagrees with ts.
WITH {clicks},
e AS (
  SELECT "partition", "offset", ts, time,
         regexp_replace(strftime(make_timestamp(ts * 1000), '%Y-%m-%d %H:%M:%S.%g'), '0{1,2}$', '') AS expected
  FROM clicks
)
SELECT * FROM e WHERE time IS NOT NULL AND time <> expected
