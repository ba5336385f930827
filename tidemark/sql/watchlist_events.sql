-- Counted rows of user wu's windows, repeated at every firing.
WITH {classes},
counted AS (SELECT * FROM classes WHERE class <> 'too_late' AND id = 'wu'),
ranked AS (
  SELECT *, sum(CASE WHEN class = 'allowed_late' THEN 1 ELSE 0 END)
              OVER (PARTITION BY window_start, id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS k,
         max(CASE WHEN class = 'on_time' THEN 1 ELSE 0 END) OVER (PARTITION BY window_start, id) AS has_on,
         sum(CASE WHEN class = 'allowed_late' THEN 1 ELSE 0 END) OVER (PARTITION BY window_start, id) AS n_late
  FROM counted
),
spans AS (
  SELECT window_start, id, seq, url, ts,
         CASE WHEN class = 'on_time' THEN 1 ELSE has_on + k END AS first_firing, has_on + n_late AS last_firing
  FROM ranked
)
SELECT window_start, id, CAST(f AS INTEGER) AS firing, seq, url, ts
FROM spans, generate_series(CAST(first_firing AS BIGINT), CAST(last_firing AS BIGINT)) g(f)
