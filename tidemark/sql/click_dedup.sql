-- Each record once.
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset",
       try(decode(key)) AS key, try(decode(value)) AS value, "timestamp"
FROM click_records
