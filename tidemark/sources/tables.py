"""Parquet tables by name under a folder, with the schemas the jobs expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Columns of a record read from a message-queue topic, as Spark's Kafka source returns them.
ENVELOPE = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)
LINES = StructType([StructField("seq", LongType()), StructField("line", StringType())])
ARCHIVE = StructType([StructField("value", StringType()), StructField("dt", StringType())])


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition a scan that yields fewer splits than the cluster has task slots.

    A table stored as one large row group is read by a single task, which would then
    also do all the decoding.  Large inputs have many splits and are left alone, so
    no shuffle is added at scale; when ``keys`` are the columns a later aggregate
    groups by, that aggregate reuses this partitioning instead of shuffling again.
    """
    try:
        context = df.sparkSession.sparkContext
    except Exception:  # Spark Connect: no SparkContext, and no RDD to ask for splits
        return df
    slots = context.defaultParallelism
    if df.rdd.getNumPartitions() >= slots:
        return df
    return df.repartition(slots, *keys) if keys else df.repartition(slots)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def table_stream(spark: SparkSession, folder: str, name: str, schema: StructType, files_per_trigger: int | None = None) -> DataFrame:
    """Replay the Parquet tables ``<folder>/<name>*.parquet`` as a stream, each a single file or a folder of part files."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(table_path(folder, f"{name}*"))


def click_records(spark: SparkSession, folder: str) -> DataFrame:
    """Raw click records: the click topic as a table of Kafka-shaped rows."""
    return spread(spark.read.schema(ENVELOPE).parquet(table_path(folder, "click_records")), "topic", "partition", "offset")


def click_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Comma-separated click lines ``(seq, line)`` in arrival order ``seq``."""
    return spread(spark.read.schema(LINES).parquet(table_path(folder, "click_lines")))


def text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Free text ``(seq, line)``."""
    return spread(spark.read.schema(LINES).parquet(table_path(folder, "text_lines")))


def click_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archived raw JSON clicks ``(value, dt)``."""
    return spread(spark.read.schema(ARCHIVE).parquet(table_path(folder, "click_archive")))
