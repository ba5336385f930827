"""Remind shoppers of carts that they opened and then left."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.clicks import page, viewed_product
from ..functions.times import record_millis
from ..sinks.batches import BatchTables
from ..workspace import new_run_dir
from .jobs import click_rows, run_records

HALF_HOUR = 1_800_000
STEPS = "topic string, partition int, offset bigint, t bigint, id string, step string, product_id bigint"
REMINDERS = "id string, cart_time bigint, product_id bigint"
_ORDER = ["t", "partition", "offset"]


def _steps(records: DataFrame) -> DataFrame:
    """Every record with its time; of clicks that matter also the user and the ``step``: cart, checkout or product."""
    step = F.when(page(F.col("url")).isin("/cart", "/checkout"), F.substring(page(F.col("url")), 2, 8))
    step = step.when(viewed_product(F.col("url")).isNotNull(), "product")
    key = ["topic", "partition", "offset"]
    clicks = click_rows(records).select(*key, "id", step.alias("step"), viewed_product(F.col("url")).alias("product_id")).where("step is not null")
    return records.select(*key, record_millis(F.col("timestamp")).alias("t")).join(clicks, key, "left")


def quiet_carts(steps: DataFrame, wait_ms: int = HALF_HOUR) -> DataFrame:
    """Cart clicks that no cart or checkout click of the same user follows within ``wait_ms``, with the product viewed last before.

    A user's clicks are cut into pieces of that length, each with what may matter from its neighbours, so even a user
    with a large share of all clicks spreads over many tasks.
    """
    rows = steps.where("step is not null").withColumn("piece", F.floor(F.col("t") / wait_ms)).withColumn("own", F.lit(True))
    viewed = F.col("step") == "product"
    moved = rows.withColumn("piece", F.col("piece") + F.when(viewed, 1).otherwise(-1)).withColumn("own", F.lit(False))
    piece = Window.partitionBy("id", "piece")
    before = piece.orderBy(*_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    after = piece.orderBy(*(F.desc(name) for name in _ORDER)).rowsBetween(Window.unboundedPreceding, -1)
    found = rows.union(moved).select(
        "*",
        F.last(F.when(~viewed, F.col("t")), ignorenulls=True).over(after).alias("next"),
        F.last(F.when(viewed, F.struct("t", "product_id")), ignorenulls=True).over(before).alias("last"),
    )
    quiet = found.where(F.col("own") & (F.col("step") == "cart") & F.coalesce(F.col("next") > F.col("t") + wait_ms, F.lit(True)))
    product = F.when(F.col("last.t") >= F.col("t") - wait_ms, F.col("last.product_id"))
    return quiet.withColumn("product_id", product).drop("piece", "own", "next", "last")


def abandoned_carts_job(
    spark: SparkSession, records: DataFrame, run: str | None = None, *, wait_ms: int = HALF_HOUR, delay_ms: int = 60_000,
    trigger: dict | None = None,
) -> DataFrame:
    """Users who opened their cart and neither came back to it nor checked out for ``wait_ms``, by record time.

    A reminder is written once the topic has moved on by ``delay_ms`` more, which is how far one of its partitions may lag.
    Between micro-batches only the clicks of the last two waiting times are kept.  Returns ``id, cart_time,
    product_id``, with the carts that are due when the input ends.
    """
    run = run or new_run_dir(spark, "abandoned_carts")
    kept = f"{STEPS}, waits boolean"

    def reminders(rows: DataFrame, upto: int) -> DataFrame:
        due = quiet_carts(rows, wait_ms).where(F.col("waits") & (F.col("t") + wait_ms < upto))
        return due.select("id", F.col("t").alias("cart_time"), "product_id")

    def handle(new: DataFrame, batch_id: int, tables: BatchTables) -> None:
        session = new.sparkSession
        rows = tables.of_batch(session, batch_id - 1, "open", kept).unionByName(new.withColumn("waits", F.lit(True))).persist()
        before = tables.of_batch(session, batch_id - 1, "newest", "t bigint").agg(F.max("t")).first()[0]
        newest = max((t for t in (before, rows.agg(F.max("t")).first()[0]) if t is not None), default=0)
        upto = newest - delay_ms
        recent = rows.where(F.col("step").isNotNull() & (F.col("t") >= upto - 2 * wait_ms))
        tables.write(
            batch_id,
            reminders=reminders(rows, upto),
            open=recent.withColumn("waits", F.col("waits") & (F.col("t") + wait_ms >= upto)),
            newest=session.createDataFrame([(newest,)], "t bigint").coalesce(1),
        )
        rows.unpersist()

    tables = run_records(records, run, handle, trigger, _steps)
    last = tables.newest(spark, "newest", "t bigint")
    ended = tables.of_batch(spark, last, "newest", "t bigint").agg(F.max("t")).first()[0] or 0
    return tables.read(spark, "reminders", REMINDERS).drop("batch_id").union(reminders(tables.of_batch(spark, last, "open", kept), ended))
