"""Site views and visitors per window, published when it closes and corrected for late clicks.

Clicks carry a class from :func:`.lateness.classify`.  A window's first firing counts its on-time clicks; its k-th
allowed-late click fires it again.  Between micro-batches only one row is kept for each visitor of
a window that can still fire: on-time and late clicks, and the late click that brought the
visitor in (``since``; 0 for those who came on time).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .lateness import ALLOWED_LATE, ON_TIME
from .scan import row_rank, running_aggregate

VISITORS = "window_start bigint, id string, on_time bigint, late bigint, since bigint"


def numbered_late(classified: DataFrame, visitors: DataFrame, order: Sequence[str]) -> DataFrame:
    """The allowed-late clicks with ``nth``, their number within the window; ``visitors`` holds those who came before."""
    ranked = row_rank(classified.where(F.col("class") == ALLOWED_LATE).select("window_start", "id", *order), order, "rank", keys=["window_start"])
    before = visitors.groupBy("window_start").agg(F.sum("late").alias("before"))
    return ranked.join(before, "window_start", "left").select("window_start", "id", (F.coalesce("before", F.lit(0)) + F.col("rank")).alias("nth"))


def add_visitors(visitors: DataFrame, classified: DataFrame, late: DataFrame) -> DataFrame:
    """``visitors`` with the on-time clicks among ``classified`` and the numbered ``late`` ones counted in."""
    on_time = classified.where(F.col("class") == ON_TIME).groupBy("window_start", "id").agg(F.count(F.lit(1)).alias("on_time"))
    on_time = on_time.select("window_start", "id", "on_time", F.lit(0).cast("long").alias("late"), F.lit(0).cast("long").alias("since"))
    again = late.groupBy("window_start", "id").agg(F.count(F.lit(1)).alias("late"), F.min("nth").alias("since"))
    again = again.select("window_start", "id", F.lit(0).cast("long").alias("on_time"), "late", "since")
    return visitors.unionByName(on_time).unionByName(again).groupBy("window_start", "id").agg(
        F.sum("on_time").alias("on_time"), F.sum("late").alias("late"), F.min("since").alias("since")
    )


def first_firings(visitors: DataFrame) -> DataFrame:
    """The first firing of every window with on-time clicks: ``window_start, firing, pv, uv``."""
    counts = visitors.where("on_time > 0").groupBy("window_start").agg(F.sum("on_time").alias("pv"), F.count(F.lit(1)).alias("uv"))
    return counts.select("window_start", F.lit(1).alias("firing"), "pv", "uv")


def corrections(visitors: DataFrame, late: DataFrame) -> DataFrame:
    """One firing for each numbered ``late`` click, which ``visitors`` include: ``window_start, firing, pv, uv``."""
    first = late.groupBy("window_start").agg(F.min("nth").alias("first"))
    totals = visitors.join(first, "window_start").groupBy("window_start").agg(
        F.sum("on_time").alias("on_time"), F.count_if(F.col("since") < F.col("first")).alias("known")
    )
    came = late.join(visitors.select("window_start", "id", "since"), ["window_start", "id"])
    came = came.select("window_start", "nth", (F.col("nth") == F.col("since")).cast("long").alias("new"))
    came = running_aggregate(came, ["nth"], "new", "sum", "newcomers", keys=["window_start"], inclusive=True)
    return came.join(totals, "window_start").select(
        "window_start",
        (F.col("nth") + (F.col("on_time") > 0).cast("int")).cast("int").alias("firing"),
        (F.col("on_time") + F.col("nth")).alias("pv"),
        (F.col("known") + F.col("newcomers")).alias("uv"),
    )
