"""Approximate distinct counts and quantiles with bounded memory per group.

``approx_count_distinct`` keeps a HyperLogLog++ sketch per group (about 16 KB at a
1% relative standard deviation) and merges sketches across tasks, so the number of
distinct users never has to fit anywhere whole; it also works in streaming
aggregations, where exact distinct counts are not allowed.  ``percentile_approx``
keeps a mergeable quantile summary with a bounded rank error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.clicks import page
from ..functions.times import MS_PER_HOUR
from .traffic import with_window

RSD = 0.01
QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_site_uv(clicks: DataFrame, size_ms: int = MS_PER_HOUR, rsd: float = RSD) -> DataFrame:
    """Exact page views and approximate unique visitors per window."""
    rows = with_window(clicks, "ts", size_ms)
    return rows.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("pv"), F.approx_count_distinct("id", rsd).alias("uv")
    )


def approx_page_uv(clicks: DataFrame, size_ms: int = MS_PER_HOUR, rsd: float = RSD) -> DataFrame:
    """Exact views and approximate distinct users per window and page."""
    rows = with_window(clicks.withColumn("page", page(F.col("url"))), "ts", size_ms)
    return rows.groupBy("window_start", "page").agg(
        F.count(F.lit(1)).alias("views"), F.approx_count_distinct("id", rsd).alias("users")
    )


def lag_quantiles(clicks: DataFrame, qs: Sequence[float] = QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of record time minus event time, one row per quantile."""
    lag = (F.col("t") - F.col("ts")).alias("lag")
    found = clicks.select(lag).agg(F.percentile_approx("lag", list(qs), accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("lag_ms"))
    return found.select(F.explode(pairs).alias("p")).select(
        F.col("p.q").alias("q"), F.col("p.lag_ms").cast("long").alias("lag_ms")
    )
