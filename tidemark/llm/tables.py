"""Helpers that the operators share: written intermediate tables, running totals, packed rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.workspace import new_run_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and go on from the copy.

    The copy cuts the lineage: it survives lost executors, is never computed twice, and
    later readers load only the columns they use.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def packed(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """The named columns (default: all) as one struct, out of the way of an operator's own names."""
    names = df.columns if columns is None else columns
    return F.struct(*(df[f"`{name}`"] for name in names)) if names else F.struct(F.lit(0).alias("_"))


def unpacked(df: DataFrame, row: str, new: Sequence[str]) -> DataFrame:
    """The struct's columns beside the new ones; a new column replaces one of the same name."""
    taken = {name.lower() for name in (*new, "_")}
    kept = [F.col(row)[name].alias(name) for name in df.schema[row].dataType.names if name.lower() not in taken]
    return df.select(*kept, *new)


def running_totals(df: DataFrame, order: Sequence[str], totals: dict[str, str]) -> DataFrame:
    """Add running totals over the whole table in the order of ``order``, each row included.

    ``totals`` maps a new column to the expression it sums.  The rows are range-partitioned
    once and written; each partition's own total then gives the offset of the partitions
    after it, so no task ever holds more than one range.
    """
    ranged = written(
        df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()),
        "ranges",
    )
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    offsets = ranged.groupBy("_part").agg(*(F.sum(F.expr(e)).alias(c) for c, e in totals.items()))
    offsets = offsets.select("_part", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_{c}") for c in totals))
    inside = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumns({c: F.col(f"_{c}") + F.sum(F.expr(e)).over(inside) for c, e in totals.items()})
        .drop("_part", *(f"_{c}" for c in totals))
    )


def broadcast_upto(table: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """Mark a written table of narrow rows for broadcast if it has at most ``rows`` rows.

    Beyond that the join is left to Spark, which shuffles both sides.
    """
    return F.broadcast(table) if table.count() <= rows else table
