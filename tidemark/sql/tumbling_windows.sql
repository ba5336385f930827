-- Valid clicks with 10-second event-time window bounds.
WITH {clicks}
SELECT id, url, ts, ts - ((ts % 10000) + 10000) % 10000 AS window_start,
       ts - ((ts % 10000) + 10000) % 10000 + 10000 AS window_end,
       ts - ((ts % 10000) + 10000) % 10000 + 9999 AS window_time
FROM clicks
