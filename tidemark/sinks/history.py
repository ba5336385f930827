"""The click history: one clean table of clicks by day, each click once, merged from any number of message batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import clicks as C
from ..functions.times import day_bucket, format_time, has_date
from ..workspace import written
from .batches import stored

CLICKS = "id string, url string, page string, ts bigint, time string, dt string"
INVALID = "value binary, reason string"


def _sorted_out(messages: DataFrame) -> DataFrame:
    """Distinct ``id, url, ts`` of the clicks and distinct ``value, reason`` of all other messages."""
    parsed = messages.select(F.col("value").cast("binary").alias("value"), C.parse_message(F.col("value")).alias("v"))
    rows = parsed.select("value", C.raw_click(F.col("v"), with_time=False).alias("c"), C.reject_reason(F.col("value"), F.col("v")).alias("reason"))
    rows = rows.withColumn("reason", F.coalesce("reason", F.when(~has_date(F.col("c.ts")), "ts")))
    good = F.col("reason").isNull()
    fields = [F.when(good, F.col("c")[name]).alias(name) for name in ("id", "url", "ts")]
    return rows.select(*fields, F.when(~good, F.col("value")).alias("value"), "reason").distinct()


def merge_messages(spark: SparkSession, root: str, messages: DataFrame) -> None:
    """Add the clicks in ``messages`` (column ``value``) that the history under ``root`` does not hold yet.

    Clicks are filed by the UTC day of their ``ts``; only days that the messages touch are read.  Messages that are not
    clicks of the years 1970 to 9999 go to a table of their own, with the reason.  Merging the same messages again
    adds no row, so a run that stopped is simply repeated.  Merge one batch at a time.
    """
    rows = written(_sorted_out(messages), "messages")
    clicks = rows.where("reason is null").select(
        "id", "url", C.page(F.col("url")).alias("page"), "ts", format_time(F.col("ts")).alias("time"), day_bucket(F.col("ts")).alias("dt")
    )
    days = [row["dt"] for row in clicks.select("dt").distinct().collect()]
    known = read_history(spark, root).where(F.col("dt").isin(days)).select("dt", "id", "url", "ts")
    # Rebalanced: a small day gets one file, a large one files of the advisory partition size.
    new = clicks.join(known, ["dt", "id", "url", "ts"], "left_anti").select(*clicks.columns).hint("rebalance", "dt")
    new.write.mode("append").partitionBy("dt").parquet(f"{root}/clicks")
    invalid = rows.where("reason is not null").select("value", "reason")
    seen = read_invalid(spark, root).select(F.col("value").alias("seen"))
    invalid.join(seen, F.col("value").eqNullSafe(F.col("seen")), "left_anti").write.mode("append").parquet(f"{root}/invalid")


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """The clicks merged so far: ``id, url, page, ts, time, dt``."""
    return stored(spark, f"{root}/clicks", CLICKS)


def read_invalid(spark: SparkSession, root: str) -> DataFrame:
    """The messages set aside so far, each once: ``value, reason``."""
    return stored(spark, f"{root}/invalid", INVALID)
