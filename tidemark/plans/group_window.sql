-- The grouped-window form: clicks per user and 10-second window, reporting the window start only.
SELECT unix_millis(window(time_ltz, '10 seconds').start) AS window_start,
       id,
       count(1) AS cnt
FROM {clicks}
WHERE watermark_ms IS NULL
   OR watermark_ms < unix_millis(window(time_ltz, '10 seconds').end) - 1
GROUP BY window(time_ltz, '10 seconds'), id
