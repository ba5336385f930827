-- Per user and window, rows kept when the window closes (3 s delay, no lateness).
WITH {classes}
SELECT window_start, window_end, id, count(*) AS cnt FROM classes WHERE class = 'on_time' GROUP BY 1, 2, 3
