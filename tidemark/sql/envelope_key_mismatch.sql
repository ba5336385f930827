-- Valid clicks whose record key is missing or differs from the id.
WITH {clicks}
SELECT "partition", "offset", key_text AS key, id FROM clicks WHERE key_text IS NULL OR key_text <> id
