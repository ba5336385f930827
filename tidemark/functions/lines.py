"""Parsing of comma-separated click lines ``id,url,ts``.

Lines split at every comma with no quoting or trimming.  Fields 1 to 3 are id, url
and ts; further fields are ignored.  A line is bad when it has fewer than three
fields, or when ts is not an optional minus followed by digits only, or does not fit
in 64 bits.  ``from_csv`` is not used because it honours quotes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SIGNED_DIGITS = r"^-?[0-9]+\z"


def fields(line: Column) -> Column:
    """At most four pieces: id, url, ts and the unparsed rest."""
    return F.split(line, ",", 4)


def parse_line(line: Column) -> Column:
    """Struct ``<id, url, ts, reason>``; id/url/ts are null and reason set for a bad line."""
    parts = fields(line)
    ts_text = F.get(parts, 2)
    ts = F.when(ts_text.rlike(SIGNED_DIGITS), ts_text.try_cast("bigint"))
    reason = F.when(F.size(parts) < 3, F.lit("fields")).when(ts.isNull(), F.lit("ts"))
    good = reason.isNull()
    return F.struct(
        F.when(good, F.get(parts, 0)).alias("id"),
        F.when(good, F.get(parts, 1)).alias("url"),
        F.when(good, ts).alias("ts"),
        reason.alias("reason"),
    )
