-- Every click line unchanged.
SELECT seq, line FROM click_lines
