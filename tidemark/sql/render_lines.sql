-- Report lines of per-user 10-second window counts of all good lines.
WITH {lines},
c AS (
  SELECT ts - ((ts % 10000) + 10000) % 10000 AS window_start, id, count(*) AS cnt FROM good GROUP BY 1, 2
)
SELECT window_start, id,
       'window_start:' || window_start || ' window_end: ' || (window_start + 10000) || ' data key: ' || id || ' data value: ' || cnt AS text
FROM c
