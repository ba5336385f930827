-- Clicks per 10-second event-time window and user; late clicks (10 s watermark) dropped.
WITH {table}
SELECT ws AS window_start, ws + 10000 AS window_end, id, count(*) AS cnt FROM counted GROUP BY 1, 2, 3
