-- Every good click line as the writer receives it.
WITH {lines}
SELECT seq, id, url, ts FROM good
