-- Decoded clicks and raw archive lines, labelled.
WITH {records}
SELECT 'decoded' AS output, "partition", "offset", id, url, ts, NULL AS raw FROM dec
WHERE id IS NOT NULL AND url IS NOT NULL AND ts IS NOT NULL
UNION ALL
SELECT 'raw', "partition", "offset", NULL, NULL, NULL, s FROM dec WHERE ts IS NOT NULL
