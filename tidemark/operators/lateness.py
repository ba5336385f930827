"""Event-time lateness with allowed lateness, row by row.

Rows arrive in an order (``seq`` for lines).  For each row, ``seen_max`` is the
largest event time ``ts`` among the rows that arrived before it, across all keys.
The watermark in force on arrival is ``seen_max - delay - 1``; a window ``[S, E)``
fires once the watermark reaches ``E - 1``, i.e. once ``seen_max >= E + delay``.
With window end ``E``, delay ``d`` and allowed lateness ``L``:

* ``on_time``       first row, or ``seen_max < E + d``: counted in the window's first firing;
* ``allowed_late``  ``E + d <= seen_max < E + d + L``: counted, and its key fires again
  at once with the cumulative count;
* ``too_late``      ``seen_max >= E + d + L``: not counted, sent to the late output.

Spark's own watermark advances once per micro-batch, so it cannot reproduce this
per-row rule; the classification is computed explicitly with a running
maximum (:mod:`.scan`).  Firings, late rows and watched-user copies follow from the
classes with ordinary aggregates and equi-joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.times import window_start
from .scan import running_aggregate

ON_TIME, ALLOWED_LATE, TOO_LATE = "on_time", "allowed_late", "too_late"


def with_seen_max(
    rows: DataFrame, order: Sequence[str] = ("seq",), initial: int | None = None
) -> DataFrame:
    """Add ``seen_max``: the largest ``ts`` of all rows before this one in ``order``.

    ``initial`` is the largest ``ts`` seen before all of these rows (earlier micro-batches).
    """
    return running_aggregate(rows, list(order), "ts", "max", "seen_max", initial=initial)


def watermarks(rows: DataFrame, delay_ms: int, order: Sequence[str] = ("seq",), value: Column | str = "ts",
               initial: int | None = None) -> DataFrame:
    """Add ``watermark`` = (largest earlier ``value``) - delay - 1; null for the first row.

    ``initial`` is the largest value seen before these rows (an earlier micro-batch).
    """
    seen = running_aggregate(rows, list(order), value, "max", "_seen", initial=initial)
    return seen.withColumn("watermark", F.col("_seen") - F.lit(delay_ms + 1)).drop("_seen")


def classify(
    rows: DataFrame,
    *,
    size_ms: int = 10_000,
    delay_ms: int = 3_000,
    lateness_ms: int = 2_000,
    order: Sequence[str] = ("seq",),
    initial: int | None = None,
) -> DataFrame:
    """Add ``window_start``, ``window_end``, ``seen_max`` and ``class`` to rows with ``ts``."""
    seen = with_seen_max(rows, order, initial)
    ws = window_start(F.col("ts"), size_ms)
    we = ws + F.lit(size_ms)
    m = F.col("seen_max")
    cls = (
        F.when(m.isNull() | (m < we + F.lit(delay_ms)), F.lit(ON_TIME))
        .when(m < we + F.lit(delay_ms + lateness_ms), F.lit(ALLOWED_LATE))
        .otherwise(F.lit(TOO_LATE))
    )
    return seen.withColumn("window_start", ws).withColumn("window_end", we).withColumn("class", cls)


def _firing_plan(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per (window, id) on-time counts, and allowed-late rows with their firing numbers.

    The first firing of a (window, id) counts its on-time rows; the k-th allowed-late
    row fires again with ``on_time + k`` and firing number ``k + 1`` (``k`` when the
    window had no on-time row).  Allowed-late rows of one (window, id) are few: they
    arrive within the lateness interval after the window closed.
    """
    counted = classified.where(F.col("class") != TOO_LATE)
    keys = ["window_start", "window_end", "id"]
    per_key = counted.groupBy(*keys).agg(
        F.sum((F.col("class") == ON_TIME).cast("long")).alias("on_cnt"),
        F.sum((F.col("class") == ALLOWED_LATE).cast("long")).alias("late_cnt"),
    )
    late = counted.where(F.col("class") == ALLOWED_LATE).withColumn(
        "k", F.row_number().over(Window.partitionBy(*keys).orderBy("seq"))
    )
    return per_key, late


def firings(classified: DataFrame) -> DataFrame:
    """One row per window firing: ``window_start, window_end, id, cnt, firing``."""
    per_key, late = _firing_plan(classified)
    first = per_key.where(F.col("on_cnt") > 0).select(
        "window_start", "window_end", "id", F.col("on_cnt").alias("cnt"), F.lit(1).alias("firing")
    )
    again = late.join(per_key, ["window_start", "window_end", "id"]).select(
        "window_start",
        "window_end",
        "id",
        (F.col("on_cnt") + F.col("k")).alias("cnt"),
        ((F.col("on_cnt") > 0).cast("int") + F.col("k")).cast("int").alias("firing"),
    )
    return first.unionByName(again)


def late_rows(classified: DataFrame) -> DataFrame:
    """Rows that missed the grace period: ``seq, id, url, ts, window_start``."""
    return classified.where(F.col("class") == TOO_LATE).select("seq", "id", "url", "ts", "window_start")


def watched_rows(classified: DataFrame, watched: Sequence[str] = ("wu",)) -> DataFrame:
    """At every firing of a watched id, all counted rows of that window so far.

    A row counted at firing ``f`` appears again at each later firing of its window:
    on-time rows from firing 1, the k-th allowed-late row from its own firing.  The
    firing range per row comes from an equi-join with the per-key totals; rows of
    unwatched ids are filtered out first.
    """
    watched_only = classified.where(F.col("id").isin(list(watched)))
    per_key, late = _firing_plan(watched_only)
    keys = ["window_start", "window_end", "id"]
    has_on = (F.col("on_cnt") > 0).cast("int")
    on_rows = watched_only.where(F.col("class") == ON_TIME).select(
        *keys, "seq", "url", "ts", F.lit(1).alias("first")
    )
    late_rows_ = late.join(per_key, keys).select(*keys, "seq", "url", "ts", (has_on + F.col("k")).alias("first"))
    rows = on_rows.unionByName(late_rows_).join(per_key, keys)
    last = has_on + F.col("late_cnt")
    return rows.select(
        "window_start",
        "id",
        F.explode(F.sequence(F.col("first").cast("int"), last.cast("int"))).alias("firing"),
        "seq",
        "url",
        "ts",
    )


def window_report(classified: DataFrame) -> DataFrame:
    """Per window and id, the rows counted when the window closes (no lateness)."""
    kept = classified.where(F.col("class") == ON_TIME)
    return kept.groupBy("window_start", "window_end", "id").agg(F.count(F.lit(1)).alias("cnt"))


def late_rate(classified: DataFrame) -> DataFrame:
    """Per window: rows and how many were on time, allowed late and too late."""
    c = F.col("class")
    return classified.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum((c == ON_TIME).cast("long")).alias("on_time"),
        F.sum((c == ALLOWED_LATE).cast("long")).alias("allowed_late"),
        F.sum((c == TOO_LATE).cast("long")).alias("too_late"),
    )


def render_report_lines(counts: DataFrame) -> DataFrame:
    """Report text per window and id: bounds, key and count in plain decimal."""
    text = F.concat(
        F.lit("window_start:"),
        F.col("window_start").cast("string"),
        F.lit(" window_end: "),
        F.col("window_end").cast("string"),
        F.lit(" data key: "),
        F.col("id"),
        F.lit(" data value: "),
        F.col("cnt").cast("string"),
    )
    return counts.select("window_start", "id", text.alias("text"))


def labelled_outputs(classified: DataFrame, watched: Sequence[str] = ("wu",), size_ms: int = 10_000) -> DataFrame:
    """Firings (``result``), too-late rows (``late``) and watched-user rows (``warn``) as one table.

    Columns ``output, seq, window_start, window_end, id, cnt, firing``: ``seq`` is null on
    result rows, ``cnt`` on the others, ``firing`` on late rows.
    """
    fired = firings(classified).select(
        F.lit("result").alias("output"), F.lit(None).cast("long").alias("seq"),
        "window_start", "window_end", "id", "cnt", "firing",
    )
    late = classified.where(F.col("class") == TOO_LATE).select(
        F.lit("late").alias("output"), "seq", "window_start", "window_end", "id",
        F.lit(None).cast("long").alias("cnt"), F.lit(None).cast("int").alias("firing"),
    )
    warn = watched_rows(classified, watched).select(
        F.lit("warn").alias("output"), "seq", "window_start",
        (F.col("window_start") + F.lit(size_ms)).alias("window_end"), "id",
        F.lit(None).cast("long").alias("cnt"), "firing",
    )
    return fired.unionByName(late).unionByName(warn)
