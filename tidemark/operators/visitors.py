"""Stored visitor sets: one summary per hour, from which any longer span is answered without reading clicks again.

Exact sets are bitmaps.  Every user gets a number once, and each hour has one bitmap for every 32,768 numbers that it
needs.  Sketches are smaller and need no numbers; they estimate how many users two sets have in common.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.times import MS_PER_HOUR, day_text, utc_day_number, window_start
from .scan import row_rank

USERS = "id string, number bigint"
SETS = "window_start bigint, bucket bigint, users binary"
SKETCHES = "window_start bigint, section string, users binary"


def numbered(ids: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """A number from 0 up for each distinct ``id``, gapless, that none of the ``known`` ones has; nothing for known ids."""
    new, start = ids.select("id").distinct(), F.lit(0)
    if known is not None:
        new = new.join(known, "id", "left_anti")
        last = known.agg(F.max("number")).first()[0]
        start = F.lit(0 if last is None else last + 1)
    return row_rank(new, ["id"], "rank").select("id", (F.col("rank") - 1 + start).alias("number"))


def hourly_sets(clicks: DataFrame, users: DataFrame) -> DataFrame:
    """The visitors of every hour of ``ts`` as bitmaps of their numbers: ``window_start, bucket, users``."""
    seen = clicks.select(window_start(F.col("ts"), MS_PER_HOUR).alias("window_start"), "id").distinct().join(users, "id")
    position = F.bitmap_bit_position(F.col("number"))
    return seen.groupBy("window_start", F.bitmap_bucket_number(F.col("number")).alias("bucket")).agg(F.bitmap_construct_agg(position).alias("users"))


def visitors(sets: DataFrame, span: Column) -> DataFrame:
    """Exact visitors of each ``span``, an expression of ``window_start`` such as its day."""
    whole = sets.groupBy(span.alias("span"), "bucket").agg(F.bitmap_or_agg("users").alias("users"))
    return whole.groupBy("span").agg(F.sum(F.bitmap_count("users")).alias("users"))


def rolling_visitors(sets: DataFrame, hours: tuple[int, ...] = (1, 24, 168)) -> DataFrame:
    """Exact visitors of the last so many hours at every hour with a click: ``window_start, users_<n>h, ...``.

    Each bucket is worked out by itself.  It may miss an hour that others have, so for as long as its last visitors
    count, hours without a set of their own are filled in.
    """
    by_hour = Window.partitionBy("bucket").orderBy("window_start")
    longest = (max(hours) - 1) * MS_PER_HOUR
    until = F.least(F.coalesce(F.lead("window_start").over(by_hour) - MS_PER_HOUR, F.col("window_start") + longest), F.col("window_start") + longest)
    filled = sets.withColumn("until", until).select(
        "bucket", F.col("window_start").alias("own"), F.explode(F.sequence("window_start", "until", F.lit(MS_PER_HOUR))).alias("window_start"), "users"
    )
    filled = filled.select("bucket", "window_start", F.when(F.col("own") == F.col("window_start"), F.col("users")).otherwise(F.lit(bytes(4096))).alias("users"))
    filled = filled.join(sets.select("window_start").distinct(), "window_start", "left_semi")
    last = {f"users_{n}h": F.bitmap_count(F.bitmap_or_agg("users").over(by_hour.rangeBetween((1 - n) * MS_PER_HOUR, 0))) for n in hours}
    return filled.select("window_start", *(count.alias(name) for name, count in last.items())).groupBy("window_start").agg(
        *(F.sum(name).alias(name) for name in last)
    )


def section(url: Column) -> Column:
    """The first step of a URL's path: ``/category/toys?x`` is in ``category``."""
    path = F.substring_index(F.substring_index(url, "?", 1), "#", 1)
    return F.substring_index(F.regexp_replace(path, "^/", ""), "/", 1)


def hourly_sketches(clicks: DataFrame, precision: int = 14) -> DataFrame:
    """A sketch of the visitors of every hour of ``ts`` and section: ``window_start, section, users``.

    A sketch keeps up to 2 to the power of ``precision`` hashes of 8 bytes; up to so many visitors it is exact.
    """
    keys = window_start(F.col("ts"), MS_PER_HOUR).alias("window_start"), section(F.col("url")).alias("section")
    return clicks.groupBy(*keys).agg(F.theta_sketch_agg(F.xxhash64("id"), precision).alias("users"))


def overlaps(sketches: DataFrame, span: Column, precision: int = 14) -> DataFrame:
    """Visitors that any two sections share in each ``span``: ``span, section_a, section_b, users_a, users_b, shared``."""
    whole = sketches.groupBy(span.alias("span"), "section").agg(F.theta_union_agg("users", precision).alias("users"))
    a, b = (whole.select("span", F.col("section").alias(f"section_{side}"), F.col("users").alias(side)) for side in "ab")
    shared = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    users = [F.theta_sketch_estimate(side).alias(f"users_{side}") for side in "ab"]
    return a.join(b, "span").where("section_a < section_b").select("span", "section_a", "section_b", *users, shared.alias("shared"))


def daily_overlaps(sketches: DataFrame) -> DataFrame:
    """:func:`overlaps` of each UTC day ``yyyyMMdd``."""
    found = overlaps(sketches, utc_day_number(F.col("window_start")))
    return found.select(day_text(F.col("span")).alias("day"), "section_a", "section_b", "users_a", "users_b", "shared")
