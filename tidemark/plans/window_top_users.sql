-- The n most active users of each 10-second window; ties by id ascending.
SELECT window_start, id, cnt, rn
FROM (
  SELECT window_start, id, cnt,
         row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, id ASC) AS rn
  FROM (
    SELECT unix_millis(window(time_ltz, '10 seconds').start) AS window_start, id, count(1) AS cnt
    FROM {clicks}
    WHERE watermark_ms IS NULL
       OR watermark_ms < unix_millis(window(time_ltz, '10 seconds').end) - 1
    GROUP BY window(time_ltz, '10 seconds'), id
  ) counts
) ranked
WHERE rn <= {n}
