"""The click table: valid clicks as a named SQL view with an event-time column.

The view has ``partition, offset, id, url, time, ts``, ``time_ltz`` (``ts`` as an
instant, millisecond precision) and ``watermark_ms``: the event-time watermark in
force when the click arrived, i.e. the largest ``ts`` among valid clicks that
arrived earlier (arrival order ``(record time, partition, offset)``) minus the delay
minus 1 ms.  Windowed SQL drops a click whose window had already closed on arrival
(``watermark_ms >= window end - 1``), exactly as a streaming engine with that
watermark delay would, row by row.  A plain listing sees every click.

On a stream the same view is registered over the streaming DataFrame with
``withWatermark("time_ltz", delay)``.

A ``ts`` too far for an instant has no ``time_ltz``: a listing shows the click, windowed SQL leaves
it out, and it does not move the watermark.
"""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import event_time, has_instant
from ..operators.lateness import watermarks
from ..operators.records import clicks

DELAY_MS = 10_000
FIELDS = ("id", "url", "time", "ts")
_SQL_DIR = Path(__file__).parent


def sql_text(name: str) -> str:
    """The Spark SQL text of a plan in this folder."""
    return (_SQL_DIR / f"{name}.sql").read_text()


def click_table(records: DataFrame, delay_ms: int = DELAY_MS, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Valid clicks with their position, the chosen ``fields``, ``time_ltz`` and the arrival watermark ``watermark_ms``.

    ``fields`` must include ``ts``.  Windowed SQL needs only ``id`` beside it; the others would have to be
    sorted along into arrival order.
    """
    return with_arrival_watermark(clicks(records, "t", *fields), delay_ms, fields)


def with_arrival_watermark(
    rows: DataFrame, delay_ms: int = DELAY_MS, fields: Sequence[str] = FIELDS, initial: int | None = None
) -> DataFrame:
    """The click table of decoded clicks; ``initial`` is the largest ``ts`` that arrived before all of them."""
    timely = F.when(has_instant(F.col("ts")), F.col("ts"))
    marked = watermarks(
        rows.select("partition", "offset", "t", *fields), delay_ms, ("t", "partition", "offset"), timely, initial
    )
    return marked.select(
        "partition", "offset", *fields, event_time(F.col("ts")).alias("time_ltz"), F.col("watermark").alias("watermark_ms")
    )


def click_listing(records: DataFrame) -> DataFrame:
    """Valid clicks with ``time_ltz`` only, for queries that do not ask which clicks were late."""
    return clicks(records, *FIELDS).select("partition", "offset", *FIELDS, event_time(F.col("ts")).alias("time_ltz"))


def register_click_table(spark: SparkSession, records: DataFrame, name: str = "clicks",
                         delay_ms: int = DELAY_MS, fields: Sequence[str] = FIELDS) -> str:
    """Register the click table as temporary view ``name``; returns the name."""
    click_table(records, delay_ms, fields).createOrReplaceTempView(name)
    return name


def register_click_stream(stream: DataFrame, name: str = "click_stream", delay: str = "10 seconds",
                          once: bool = False) -> str:
    """Register a streaming click DataFrame (with ``ts``) as a view with a watermark on ``time_ltz``.

    ``once`` also drops re-read copies of a record ``(topic, partition, offset)``
    within that watermark (copies share their event time).
    """
    view = stream.withColumn("time_ltz", event_time(F.col("ts"))).withWatermark("time_ltz", delay)
    if once:
        view = view.dropDuplicatesWithinWatermark(["topic", "partition", "offset"])
    view.createOrReplaceTempView(name)
    return name


def run(spark: SparkSession, plan: str, **names: str) -> DataFrame:
    """Run a SQL plan of this folder; ``{name}`` placeholders are replaced by view names."""
    return spark.sql(sql_text(plan).format(**names))
