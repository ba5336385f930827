-- Distinct clicks of archive and topic together, with page, UTC time text and UTC day.
WITH {clicks},
{archived},
merged AS (SELECT id, url, ts FROM clicks UNION SELECT id, url, ts FROM archived)
SELECT id, url, string_split(url, '?')[1] AS page, ts,
       regexp_replace(strftime(make_timestamp(ts * 1000), '%Y-%m-%d %H:%M:%S.%g'), '0{1,2}$', '') AS time,
       strftime(make_timestamp(ts * 1000), '%Y%m%d') AS dt
FROM merged WHERE ts BETWEEN 0 AND 253402300799999
