"""The click topic as a stream: from a message queue, or replayed from files.

Both readers return rows with the columns of Spark's Kafka source
(``key, value, topic, partition, offset, timestamp, timestampType``), so every job
downstream is the same whichever is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .tables import ENVELOPE, table_stream


def kafka_stream(
    spark: SparkSession, servers: str, topic: str, group_prefix: str, starting: str = "latest"
) -> DataFrame:
    """Subscribe to ``topic`` with a consumer-group prefix of its own, from ``starting`` offsets.

    Needs the Spark Kafka connector on the classpath.  Each query keeps its own
    checkpoint, so several jobs reading one topic each see every record.
    """
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("groupIdPrefix", group_prefix)
        .option("startingOffsets", starting)
        .load()
    )


def kafka_table(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """The whole topic from the earliest offset as a batch table."""
    return (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .load()
    )


def envelope_stream(
    spark: SparkSession, folder: str, name: str = "click_records", files_per_trigger: int | None = None
) -> DataFrame:
    """Replay Parquet tables of Kafka-shaped rows (``<folder>/<name>*.parquet``) as a stream."""
    return table_stream(spark, folder, name, ENVELOPE, files_per_trigger)
