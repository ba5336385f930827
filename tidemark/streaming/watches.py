"""Watch users for a while after something went wrong for them; the watchlist changes while the stream runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.clicks import page
from ..sinks.batches import BatchTables
from ..workspace import new_run_dir
from .jobs import click_rows, run_records

TEN_MINUTES = 600_000
CLICKS = "partition int, offset bigint, id string, url string, t bigint"
WATCHED = f"{CLICKS}, error_t bigint"


def is_error(url: str = "url"):
    return page(F.col(url)) == "/error"


def watched_clicks(clicks: DataFrame, watch_ms: int = TEN_MINUTES) -> DataFrame:
    """Clicks at most ``watch_ms`` after an error page of the same user, with the time of the latest one (``error_t``).

    A user's clicks are cut into pieces of that length, each with the errors of the piece before it, so even a user with
    a large share of all clicks spreads over many tasks.
    """
    piece = F.floor(F.col("t") / watch_ms)
    rows = clicks.withColumn("piece", piece).withColumn("own", F.lit(True))
    before = rows.where(is_error()).withColumn("piece", F.col("piece") + 1).withColumn("own", F.lit(False))
    recent = Window.partitionBy("id", "piece").orderBy("t").rangeBetween(-watch_ms, -1)
    found = rows.unionByName(before).withColumn("error_t", F.max(F.when(is_error(), F.col("t"))).over(recent))
    return found.where("own and error_t is not null").drop("piece", "own")


def error_watchlist_job(
    spark: SparkSession, records: DataFrame, run: str | None = None, *, watch_ms: int = TEN_MINUTES, delay_ms: int = 60_000,
    trigger: dict | None = None,
) -> DataFrame:
    """What users do within ``watch_ms`` after an error page, by record time.

    Topic partitions may lag, and an error may arrive after the clicks that follow it.  So a click waits until record times
    ``delay_ms`` later have come, and is then written to ``watched`` if its user is on the list.  Between micro-batches
    only waiting clicks and recent errors are kept (``open``).

    Returns ``partition, offset, id, url, t, error_t``, with the clicks still waiting as if the input ended here.
    """
    run = run or new_run_dir(spark, "error_watchlist")
    names = ["partition", "offset", "id", "url", "t"]

    def handle(clicks: DataFrame, batch_id: int, tables: BatchTables) -> None:
        session = clicks.sparkSession
        kept = tables.of_batch(session, batch_id - 1, "open", f"{CLICKS}, waits boolean")
        rows = kept.unionByName(clicks.select(*names).withColumn("waits", F.lit(True))).persist()
        before = tables.of_batch(session, batch_id - 1, "until", "t bigint").agg(F.max("t")).first()[0]
        newest = rows.agg(F.max("t")).first()[0]
        until = max((t for t in (before, None if newest is None else newest - delay_ms) if t is not None), default=0)
        done = F.col("t") <= until
        tables.write(
            batch_id,
            watched=watched_clicks(rows, watch_ms).where(done & F.col("waits")).drop("waits"),
            open=rows.where(~done | (is_error() & (F.col("t") > until - watch_ms))).withColumn("waits", F.col("waits") & ~done),
            until=session.createDataFrame([(until,)], "t bigint").coalesce(1),
        )
        rows.unpersist()

    tables = run_records(records, run, handle, trigger, click_rows)
    last = tables.of_batch(spark, tables.newest(spark, "until", "t bigint"), "open", f"{CLICKS}, waits boolean")
    return tables.read(spark, "watched", WATCHED).drop("batch_id").unionByName(watched_clicks(last, watch_ms).where("waits").drop("waits"))
