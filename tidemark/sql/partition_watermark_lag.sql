-- How far each partition's latest record time trails the topic's latest.
WITH per AS (
  SELECT topic, "partition", max(epoch_us("timestamp") // 1000) AS max_t, count(DISTINCT "offset") AS records
  FROM click_records GROUP BY 1, 2
)
SELECT topic, "partition", max_t, max(max_t) OVER (PARTITION BY topic) - max_t AS lag_ms, records FROM per
