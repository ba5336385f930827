-- Sessions of each user, split at more than 30 minutes without a click.
WITH {clicks},
steps AS (
  SELECT *, coalesce(ts - lag(ts) OVER w > 1800000, true) AS begins FROM clicks
  WINDOW w AS (PARTITION BY id ORDER BY ts, "partition", "offset")
),
numbered AS (
  SELECT *, sum(CAST(begins AS INT)) OVER (PARTITION BY id ORDER BY ts, "partition", "offset" ROWS UNBOUNDED PRECEDING) AS session
  FROM steps
)
SELECT id, min(ts) AS session_start, max(ts) AS session_end, max(ts) - min(ts) AS duration_ms, count(*) AS clicks,
       string_split(first(url ORDER BY ts, "partition", "offset"), '?')[1] AS entry_page,
       string_split(last(url ORDER BY ts, "partition", "offset"), '?')[1] AS exit_page
FROM numbered GROUP BY id, session
