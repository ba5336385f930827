-- Records that are not valid clicks, with the first failing check.
WITH {records}
SELECT "partition", "offset", s AS value,
  CASE WHEN no_value THEN 'null'
       WHEN j IS NULL OR top_t <> 'OBJECT' THEN 'not_json'
       WHEN id IS NULL THEN 'id'
       WHEN url IS NULL THEN 'url'
       WHEN ts IS NULL THEN 'ts' END AS reason
FROM dec
WHERE no_value OR j IS NULL OR top_t <> 'OBJECT' OR id IS NULL OR url IS NULL OR ts IS NULL
