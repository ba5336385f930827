-- Lines that missed their window's grace period.
WITH {classes}
SELECT seq, id, url, ts, window_start FROM classes WHERE class = 'too_late'
