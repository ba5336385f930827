-- The click table with topic positions.
WITH {clicks}
SELECT "partition", "offset", id, url, time, ts, make_timestamp(ts * 1000) AS time_ltz FROM clicks
