-- Clicks per user and 10-second window, window start only; late clicks dropped.
WITH {table}
SELECT ws AS window_start, id, count(*) AS cnt FROM counted GROUP BY 1, 2
