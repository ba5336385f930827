"""Running aggregates along a total order, without a single-partition window.

Arrival-order semantics (the largest event time seen before a row, the rank of a row
among all rows, a per-key running count) need a prefix aggregate over the whole
input.  A window ordered over the whole table would move every row into one task.
Instead the input is range-partitioned once on its full order and written with its
partition number.  From that copy,

1. each partition is aggregated (one small row per partition, and key);
2. earlier partitions' totals give the value a partition starts from;
3. a window within each partition does the rest.

With keys the order begins with the key, so only a key that runs on from the partition before
has something to carry: at most one row for each partition is broadcast, and a key
holding a third of all rows spreads over a third of the partitions.  So does a burst of rows
that share their leading order value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import written

_PART, _VALUE, _CARRY = "_part", "_value", "_carry"
_AGGREGATES = {"max": F.max, "sum": F.sum}


def in_ranges(df: DataFrame, order: Sequence[str], ranges: int | None = None) -> DataFrame:
    """A written copy of ``df`` in contiguous ranges of ``order``, numbered by ``_part``.

    ``ranges`` is their number; by default Spark chooses it like that of any shuffle.
    """
    ranged = df.repartitionByRange(ranges, *order) if ranges else df.repartitionByRange(*order)
    return written(ranged.withColumn(_PART, F.spark_partition_id()), "ranges")


def running_aggregate(
    df: DataFrame,
    order: Sequence[str],
    value: Column | str,
    how: str,
    out: str,
    *,
    keys: Sequence[str] = (),
    inclusive: bool = False,
    initial: int | None = None,
    ranges: int | None = None,
) -> DataFrame:
    """Add ``out`` = aggregate ``how`` ('max' or 'sum') of ``value`` over earlier rows.

    Rows are ordered by ``order``, a total order within ``keys``.  ``inclusive`` also counts the
    row itself.  The 'max' of a struct that begins with the ``order`` columns is the row before.  ``initial`` is the aggregate of rows before all of these (say, an earlier
    micro-batch).  For 'max' the result is null when nothing precedes; for 'sum' it is 0.
    """
    agg = _AGGREGATES[how]
    part = [*keys, _PART]
    val = F.col(value) if isinstance(value, str) else value
    rows = in_ranges(df.withColumn(_VALUE, val), [*keys, *order], ranges)

    earlier = (Window.partitionBy(*keys) if keys else Window).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(*part).agg(agg(_VALUE).alias(_VALUE))
    carry = totals.select(*part, agg(_VALUE).over(earlier).alias(_CARRY)).where(F.col(_CARRY).isNotNull())

    upto = Window.currentRow if inclusive else -1
    within = agg(_VALUE).over(Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, upto))
    start = F.lit(initial)
    if how == "max":
        result = F.greatest(start, F.col(_CARRY), within)
    else:
        result = F.coalesce(start, F.lit(0)) + F.coalesce(F.col(_CARRY), F.lit(0)) + F.coalesce(within, F.lit(0))
    return rows.join(F.broadcast(carry), part, "left").withColumn(out, result).drop(_PART, _VALUE, _CARRY)


def row_rank(
    df: DataFrame, order: Sequence[str], out: str, *, keys: Sequence[str] = (), ranges: int | None = None
) -> DataFrame:
    """Add ``out`` = 1-based position of each row in ``order`` (within ``keys``)."""
    return running_aggregate(df, order, F.lit(1).cast("long"), "sum", out, keys=keys, inclusive=True, ranges=ranges)
