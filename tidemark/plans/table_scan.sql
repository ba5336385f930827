-- Every click of the click table, computed event-time column included.
SELECT id, url, time, ts, time_ltz FROM {clicks}
