"""Lines of text as a table or as an unbounded stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .tables import LINES, table_stream


def watched_text(spark: SparkSession, location: str) -> DataFrame:
    """Every line of every new file in a watched folder, as ``line``; nothing trimmed or split."""
    return spark.readStream.text(location).withColumnRenamed("value", "line")


def text_files(spark: SparkSession, location: str) -> DataFrame:
    """A bounded set of text files, one row per line, as ``line``."""
    return spark.read.text(location).withColumnRenamed("value", "line")


def line_stream(spark: SparkSession, folder: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Replay Parquet tables of ``(seq, line)`` rows (``<folder>/<name>*.parquet``) as a stream."""
    return table_stream(spark, folder, name, LINES, files_per_trigger)
