"""Changelog of an updating per-user count, between snapshots taken every B rows.

Good lines in arrival order form blocks of B; after each block the count per id is a
snapshot.  Each change is emitted as ``+I`` for a new id, or ``-U`` (old count) and
``+U`` (new count) for a known one.  Counts never fall, so no ``-D`` appears.

The block of a line is its rank among good lines (a running count); the
count per id after each block is a per-id running sum over blocks, in which
a very active id does not end up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .scan import row_rank, running_aggregate


def changelog(valid: DataFrame, block_rows: int = 1000) -> DataFrame:
    """``block, op, id, cnt`` for good lines ``(seq, id, ...)``."""
    ranked = row_rank(valid.select("seq", "id"), ["seq"], "rank")
    blocks = ranked.select(((F.col("rank") - 1) / F.lit(block_rows)).cast("long").alias("b"), "id")
    blocks = blocks.select((F.col("b") + 1).alias("block"), "id")
    per_block = blocks.groupBy("block", "id").agg(F.count(F.lit(1)).alias("delta"))
    totals = running_aggregate(per_block, ["block"], "delta", "sum", "new", keys=["id"], inclusive=True)
    old = F.col("new") - F.col("delta")
    changes = F.when(
        old == 0, F.array(F.struct(F.lit("+I").alias("op"), F.col("new").alias("cnt")))
    ).otherwise(
        F.array(F.struct(F.lit("-U").alias("op"), old.alias("cnt")), F.struct(F.lit("+U").alias("op"), F.col("new").alias("cnt")))
    )
    return totals.select("block", "id", F.explode(changes).alias("c")).select("block", "c.op", "id", "c.cnt")
