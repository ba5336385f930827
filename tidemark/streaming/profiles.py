"""One current profile per user, kept up by the click topic and deleted by its tombstones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import clicks as C
from ..sinks.batches import BatchTables
from ..workspace import new_run_dir
from .jobs import run_records, with_text

_AT = "struct<timestamp: timestamp, partition: int, offset: bigint>"
CHANGES = f"user_id string, deleted boolean, clicks bigint, first_ts bigint, last struct<ts: bigint, at: {_AT}, page: string>"
DELETIONS = f"user_id string, gone {_AT}"


def _applied(records: DataFrame) -> DataFrame:
    """Records that change a profile: tombstones and valid clicks (with ``ts`` and ``page``), by the user in the record's key."""
    key = ["topic", "partition", "offset"]
    at = F.struct("timestamp", "partition", "offset").alias("at")
    keyed = records.where("key is not null").withColumn("deleted", F.col("value").isNull())
    parsed = with_text(keyed).select(*key, at, F.col("key").cast("string").alias("user_id"), "deleted", C.parse_message(F.col("value")).alias("v"))
    fields = parsed.select(*key, "at", "user_id", "deleted", C.raw_click(F.col("v"), with_time=False).alias("c"))
    kept = F.explode(F.when(F.col("deleted") | C.is_click(F.col("c")), F.array("c"))).alias("c")
    return fields.select(*key, "at", "user_id", "deleted", kept).select(
        *key, "at", "user_id", "deleted", "c.ts", C.page(F.col("c.url")).alias("page")
    )


def deletions(applied: DataFrame) -> DataFrame:
    """The last record that deletes each user (``gone``)."""
    return applied.where("deleted").groupBy("user_id").agg(F.max("at").alias("gone"))


def profile_changes(applied: DataFrame, gone: DataFrame) -> DataFrame:
    """What some records do to each user's profile: whether they delete it, and their clicks since then.

    ``gone`` are the records' own :func:`deletions`.
    """
    since = applied.join(gone, "user_id", "left").where("deleted or gone is null or at > gone")
    clicks = F.nullif(F.count_if(~F.col("deleted")), F.lit(0)).alias("clicks")
    last = F.max(F.when(~F.col("deleted"), F.struct("ts", "at", "page"))).alias("last")
    return since.groupBy("user_id").agg(F.bool_or("deleted").alias("deleted"), clicks, F.min("ts").alias("first_ts"), last)


def current_profiles(changes: DataFrame) -> DataFrame:
    """The profiles after all batches: ``user_id, clicks, first_ts, last_ts, last_page``."""
    # A batch has one row for a user, so not even the busiest one has many.
    gone = F.max(F.when(F.col("deleted"), F.col("batch_id"))).over(Window.partitionBy("user_id"))
    since = changes.withColumn("gone", gone).where("clicks > 0 and (gone is null or batch_id >= gone)")
    whole = since.groupBy("user_id").agg(F.sum("clicks").alias("clicks"), F.min("first_ts").alias("first_ts"), F.max("last").alias("last"))
    return whole.select("user_id", "clicks", "first_ts", F.col("last.ts").alias("last_ts"), F.col("last.page").alias("last_page"))


def user_profiles_job(spark: SparkSession, records: DataFrame, run: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Clicks, first and last time and last page of every user, from the clicks since the topic last deleted the user.

    Each micro-batch writes one row for every user it changes, and the profiles follow from these rows at any time.  Within a
    batch, records apply in the order of record time, partition and offset; between batches, as they come.  A topic
    keyed by user keeps each user's records in one partition and so in order.
    """

    def handle(applied: DataFrame, batch_id: int, tables: BatchTables) -> None:
        # Written first: the records are then parsed and kept by one pass over them, and the join knows how few users are deleted.
        tables.write(batch_id, deletions=deletions(applied))
        gone = tables.of_batch(applied.sparkSession, batch_id, "deletions", DELETIONS)
        tables.write(batch_id, changes=profile_changes(applied, gone))

    tables = run_records(records, run or new_run_dir(spark, "user_profiles"), handle, trigger, _applied)
    return current_profiles(tables.read(spark, "changes", CHANGES))
