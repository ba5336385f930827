-- Clicks per 10-second event-time window and user on a streaming view; the view's
-- watermark decides when a window is final and drops clicks that arrive after that.
SELECT unix_millis(window(time_ltz, '10 seconds').start) AS window_start,
       unix_millis(window(time_ltz, '10 seconds').end)   AS window_end,
       id,
       count(1) AS cnt
FROM {clicks}
GROUP BY window(time_ltz, '10 seconds'), id
