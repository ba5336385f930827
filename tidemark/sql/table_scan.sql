-- Every click of the click table.
WITH {clicks}
SELECT id, url, time, ts, make_timestamp(ts * 1000) AS time_ltz FROM clicks
