-- Clicks per 10-second event-time window and user; clicks whose window had closed
-- when they arrived (watermark at or past the window's last millisecond) are late.
SELECT unix_millis(w.start) AS window_start,
       unix_millis(w.end)   AS window_end,
       id,
       count(1)             AS cnt
FROM (
  SELECT window(time_ltz, '10 seconds') AS w, id, watermark_ms
  FROM {clicks}
) c
WHERE watermark_ms IS NULL OR watermark_ms < unix_millis(w.end) - 1
GROUP BY w, id
