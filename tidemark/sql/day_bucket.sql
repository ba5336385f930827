-- UTC day folder of each record holding a readable ts.
WITH {records}
SELECT "partition", "offset", strftime(make_timestamp(ts * 1000), '%Y%m%d') AS dt FROM dec WHERE ts IS NOT NULL
