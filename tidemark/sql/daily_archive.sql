-- Every message with a readable ts, unchanged, with the UTC day of its ts.
WITH {records}
SELECT s AS value, strftime(make_timestamp(ts * 1000), '%Y%m%d') AS dt FROM dec WHERE ts IS NOT NULL
