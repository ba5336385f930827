{records},
clicks AS (
  SELECT topic, "partition", "offset", t, key_text, id, url, time, ts FROM dec
  WHERE id IS NOT NULL AND url IS NOT NULL AND ts IS NOT NULL
)
