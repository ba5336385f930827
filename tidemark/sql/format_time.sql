-- Each good line's ts as wall-clock text with the fraction's trailing zeros cut.
WITH {lines}
SELECT seq, ts, regexp_replace(strftime(make_timestamp(ts * 1000), '%Y-%m-%d %H:%M:%S.%g'), '0{1,2}$', '') AS time FROM good
