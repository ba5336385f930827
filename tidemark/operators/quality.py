"""Data-quality reports on the click topic and the click lines.

Quarantines keep bad input aside with a reason instead of failing the job; the
other reports look for repeats, lost offsets, lagging partitions and fields that
disagree with each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.clicks import parse_message, reject_reason
from ..functions.times import format_time, record_millis
from .lines import parsed_lines
from .records import clicks, once


def bad_clicks(records: DataFrame) -> DataFrame:
    """Records that are not valid clicks: ``partition, offset, value, reason``."""
    parsed = records.select("topic", "partition", "offset", "value", parse_message(F.col("value")).alias("v"))
    rows = parsed.select(
        "topic", "partition", "offset", F.col("value").cast("string").alias("value"),
        reject_reason(F.col("value"), F.col("v")).alias("reason"),
    )
    bad = rows.select("topic", "partition", "offset", "value", F.explode(F.when(F.col("reason").isNotNull(), F.array("reason"))).alias("reason"))
    return once(bad).select("partition", "offset", "value", "reason")


def bad_lines(lines: DataFrame) -> DataFrame:
    """Click lines that do not parse: ``seq, line, reason`` ('fields' or 'ts')."""
    return parsed_lines(lines).where(F.col("reason").isNotNull()).select("seq", "line", "reason")


def retry_duplicates(records: DataFrame) -> DataFrame:
    """Messages sent more than once: the same key and value at several positions.

    Two passes keep the full message text out of the big shuffle.  First each
    record is reduced to a 64-bit hash of (key, value) and the distinct records per
    hash are counted: a shuffle of a few bytes per record.  Then only records whose
    hash occurs at least twice (producer retries, about 1% of records) are grouped by
    their exact key and value, so a hash collision can never merge two messages.
    """
    rows = records.where(F.col("value").isNotNull()).select(
        "topic", "partition", "offset",
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
    ).withColumn("h", F.xxhash64("key", "value"))
    per_hash = once(rows.select("topic", "partition", "offset", "h")).groupBy("h").agg(F.count(F.lit(1)).alias("n"))
    repeated = per_hash.where(F.col("n") >= 2).select("h")
    candidates = once(rows.join(repeated, "h", "left_semi").drop("h"))
    groups = candidates.groupBy("key", "value").agg(F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") >= 2)


def offset_gaps(records: DataFrame) -> DataFrame:
    """Per topic partition: offset range, distinct offsets seen and offsets missing."""
    offsets = records.select("topic", "partition", "offset").distinct()
    per_part = offsets.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"), F.count(F.lit(1)).alias("records")
    )
    missing = F.col("max_offset") - F.col("min_offset") + F.lit(1) - F.col("records")
    return per_part.withColumn("missing", missing)


def partition_lag(records: DataFrame) -> DataFrame:
    """Per topic partition: latest record time and how far it trails the topic's latest."""
    rows = records.select("topic", "partition", "offset", record_millis(F.col("timestamp")).alias("t"))
    per_offset = rows.groupBy("topic", "partition", "offset").agg(F.max("t").alias("t"))
    per_part = per_offset.groupBy("topic", "partition").agg(
        F.max("t").alias("max_t"), F.count(F.lit(1)).alias("records")
    )
    topic_max = F.max("max_t").over(Window.partitionBy("topic"))
    return per_part.select("topic", "partition", "max_t", (topic_max - F.col("max_t")).alias("lag_ms"), "records")


def time_mismatches(records: DataFrame, zone: str = "UTC") -> DataFrame:
    """Valid clicks whose ``time`` text differs from the text of their ``ts``."""
    rows = clicks(records, "time", "ts").select("partition", "offset", "ts", "time", format_time(F.col("ts"), zone).alias("expected"))
    return rows.where(F.col("time").isNotNull() & (F.col("time") != F.col("expected")))


def key_mismatches(records: DataFrame) -> DataFrame:
    """Valid clicks whose record key is missing or differs from the user id."""
    rows = clicks(records, "key_text", "id").select("partition", "offset", F.col("key_text").alias("key"), "id")
    return rows.where(F.col("key").isNull() | (F.col("key") != F.col("id")))
