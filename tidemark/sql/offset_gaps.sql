-- Offset range, distinct offsets and missing offsets per topic partition.
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset,
       count(DISTINCT "offset") AS records,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing
FROM click_records GROUP BY 1, 2
