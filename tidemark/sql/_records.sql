rec AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", key, value, "timestamp"
  FROM click_records
),
msg AS (
  SELECT topic, "partition", "offset", epoch_us("timestamp") // 1000 AS t, "timestamp",
         try(decode(key)) AS key_text, try(decode(value)) AS s, value IS NULL AS no_value
  FROM rec
),
js AS (
  SELECT *, CASE WHEN json_valid(s) THEN s END AS j FROM msg
),
typed AS (
  SELECT *, json_type(j) AS top_t, json_type(j, '$.id') AS id_t, json_type(j, '$.url') AS url_t,
         json_type(j, '$.ts') AS ts_t, json_type(j, '$.time') AS time_t
  FROM js
),
dec AS (
  SELECT topic, "partition", "offset", t, "timestamp", key_text, s, no_value, j, top_t,
    CASE WHEN id_t IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN json_extract_string(j, '$.id') END AS id,
    CASE WHEN url_t = 'VARCHAR' THEN json_extract_string(j, '$.url') END AS url,
    CASE WHEN time_t = 'VARCHAR' THEN json_extract_string(j, '$.time') END AS time,
    CASE WHEN ts_t IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(j, '$.ts') AS BIGINT)
         WHEN ts_t = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.ts'), '[0-9]+')
           THEN try_cast(json_extract_string(j, '$.ts') AS BIGINT) END AS ts
  FROM typed
)
