-- Every text line unchanged.
SELECT seq, line FROM text_lines
