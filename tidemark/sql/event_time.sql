-- Each good line's ts as an instant.
WITH {lines}
SELECT seq, ts, make_timestamp(ts * 1000) AS event_time FROM good
