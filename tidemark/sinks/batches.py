"""Tables that a stream writes one micro-batch at a time.

Every batch writes under its own id.  A batch that Spark runs again after a stop gets the same input and replaces
what it had written, so a restart neither loses nor repeats rows.  What the next batch starts from, such as
the offsets read so far, is one more small table under the same id.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OFFSETS = "topic string, partition int, read_upto bigint"


def stored(spark: SparkSession, path: str, schema: str, form: str = "parquet") -> DataFrame:
    """The table of files at ``path``, with the folders they are filed by as columns; no rows if there is none yet."""
    try:
        return spark.read.schema(schema).option("lineSep", "\n").format(form).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class BatchTables:
    """The tables of one stream, each in its own folder under ``root``."""

    def __init__(self, root: str) -> None:
        self.root = root.rstrip("/")

    def write(self, batch_id: int, **tables: DataFrame) -> None:
        for name, rows in tables.items():
            rows.write.mode("overwrite").parquet(f"{self.root}/{name}/batch_id={batch_id}")

    def of_batch(self, spark: SparkSession, batch_id: int, name: str, schema: str) -> DataFrame:
        """What one batch wrote; no rows for a batch before the first."""
        return stored(spark, f"{self.root}/{name}/batch_id={batch_id}", schema)

    def read(self, spark: SparkSession, name: str, schema: str) -> DataFrame:
        """What all batches wrote, with ``batch_id`` as last column."""
        return stored(spark, f"{self.root}/{name}", f"{schema}, batch_id bigint")

    def newest(self, spark: SparkSession, name: str, schema: str) -> int:
        """The last batch with a row in a table, -1 if there is none."""
        last = self.read(spark, name, schema).agg(F.max("batch_id")).first()[0]
        return -1 if last is None else last


def new_records(tables: BatchTables, batch: DataFrame, batch_id: int) -> DataFrame:
    """The records of a batch that no earlier batch held, each once.

    A topic hands out the records of a partition in the order of their offsets.  So the highest offset read from each
    partition is all there is to remember, however long the stream runs and however far a partition lags.
    """
    read = tables.of_batch(batch.sparkSession, batch_id - 1, "offsets", OFFSETS)
    fresh = batch.join(F.broadcast(read), ["topic", "partition"], "left").where("read_upto is null or offset > read_upto")
    return fresh.select(*batch.columns).distinct()


def offsets_after(tables: BatchTables, records: DataFrame, batch_id: int) -> DataFrame:
    """The highest offset of each partition once ``records`` are read; to be written with the batch."""
    before = tables.of_batch(records.sparkSession, batch_id - 1, "offsets", OFFSETS)
    upto = records.groupBy("topic", "partition").agg(F.max("offset").alias("read_upto")).union(before)
    return upto.groupBy("topic", "partition").agg(F.max("read_upto").alias("read_upto")).coalesce(1)
