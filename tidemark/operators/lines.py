"""Comma-separated click lines: parsing and the valid rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.lines import parse_line


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``id, url, ts`` (null when bad) and ``reason`` (null when good)."""
    return lines.select("seq", "line", parse_line(F.col("line")).alias("p")).select("seq", "line", "p.*")


def valid_lines(lines: DataFrame) -> DataFrame:
    """Good lines as ``(seq, id, url, ts)``."""
    return parsed_lines(lines).where(F.col("reason").isNull()).select("seq", "id", "url", "ts")
