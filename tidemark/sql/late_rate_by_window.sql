-- Per window, on-time, allowed-late and too-late counts.
WITH {classes}
SELECT window_start, count(*) AS rows, count(*) FILTER (WHERE class = 'on_time') AS on_time,
       count(*) FILTER (WHERE class = 'allowed_late') AS allowed_late,
       count(*) FILTER (WHERE class = 'too_late') AS too_late
FROM classes GROUP BY 1
