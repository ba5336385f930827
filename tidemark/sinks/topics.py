"""Publishing records to a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_records(df: DataFrame, topic: str) -> DataFrame:
    """``key`` and ``value`` (strings) as the binary columns a Kafka writer takes."""
    return df.select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
    )


def publish(df: DataFrame, topic: str, *, servers: str | None = None, folder: str | None = None) -> None:
    """Write ``(key, value)`` rows to ``topic``: on a Kafka cluster, or as Parquet files under ``folder``.

    The Parquet form keeps the columns of a Kafka record, so a replay reader can
    stand in for the topic where no broker is reachable.
    """
    records = as_records(df, topic)
    if servers:
        records.write.format("kafka").option("kafka.bootstrap.servers", servers).save()
    elif folder:
        records.write.parquet(f"{folder.rstrip('/')}/{topic}")
    else:
        raise ValueError("give Kafka servers or a folder to publish to")
