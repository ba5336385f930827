-- The click table with each click's topic position.
SELECT `partition`, `offset`, id, url, time, ts, time_ltz FROM {clicks}
