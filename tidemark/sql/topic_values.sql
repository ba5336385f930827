-- Each record once with its value as text.
WITH {records}
SELECT "partition", "offset", s AS value FROM dec
