-- Insert-only changelog of clicks per 10-second window and user; late clicks dropped.
WITH {table}
SELECT '+I' AS op, ws AS window_start, ws + 10000 AS window_end, id, count(*) AS cnt FROM counted GROUP BY 2, 3, 4
