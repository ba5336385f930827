-- The text lines unchanged.
SELECT seq, line FROM text_lines
