-- Each good line classed on time, allowed late or too late.
WITH {classes}
SELECT seq, id, window_start, class FROM classes
