-- One row per cleaned token with its line and position.
WITH {tokens}
SELECT seq, CAST(pos AS INTEGER) AS pos, word FROM tokens
