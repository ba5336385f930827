"""Reading back and summarising the day-bucketed click archive.

Archive lines are raw click messages filed under ``dt=yyyyMMdd``.  A line decodes
like a message on the topic; its day comes from ``ts`` in UTC.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.clicks import is_click, json_ts, only_clicks, parse_message, raw_click
from ..functions.times import MS_PER_HOUR, day_bucket
from .traffic import pv_uv


def archive_clicks(archive: DataFrame, days: Sequence[str] | None = None) -> DataFrame:
    """Valid clicks of archive lines ``(value, dt)``, optionally only from the given ``dt`` folders.

    Filtering on ``dt`` before anything else lets Spark prune whole folders of a
    partitioned archive (or row groups of a Parquet copy) at the scan.
    """
    rows = archive if days is None else archive.where(F.col("dt").isin(list(days)))
    parsed = rows.select("dt", raw_click(parse_message(F.col("value"))).alias("c"))
    return parsed.select("dt", F.explode(only_clicks(F.col("c"))).alias("c")).select("dt", "c.*")


def day_counts(archive: DataFrame) -> DataFrame:
    """Per ``dt``: lines, valid clicks, distinct users and lines filed under another day."""
    parsed = archive.select("dt", parse_message(F.col("value")).alias("v"))
    fields = parsed.select("dt", raw_click(F.col("v")).alias("c"), json_ts(F.col("v")).alias("ts"))
    valid = is_click(F.col("c"))
    rows = fields.select(
        "dt",
        F.when(valid, F.col("c.id")).alias("id"),
        valid.alias("valid"),
        (F.col("ts").isNotNull() & (day_bucket(F.col("ts")) != F.col("dt"))).alias("misfiled"),
    )
    per_user = rows.groupBy("dt", "id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("valid").cast("long")).alias("clicks"),
        F.sum(F.col("misfiled").cast("long")).alias("misfiled"),
    )
    valid_user = F.col("id").isNotNull() & (F.col("clicks") > 0)
    return per_user.groupBy("dt").agg(
        F.sum("lines").alias("lines"),
        F.sum("clicks").alias("clicks"),
        F.sum(valid_user.cast("long")).alias("users"),
        F.sum("misfiled").alias("misfiled"),
    )


def backfill_pv_uv(archive: DataFrame, days: Sequence[str] | None = None, size_ms: int = MS_PER_HOUR) -> DataFrame:
    """Hourly page views and exact unique visitors recomputed from archived clicks."""
    return pv_uv(archive_clicks(archive, days), size_ms, "ts")
