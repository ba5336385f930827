"""Find out what conversations share: a trie of their common beginnings."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tidemark.llm.tables import written
from tidemark.llm.turn_tree import MERGED, NODES, merged_edges, tree_of_range

TOTALS = ("n_convs", "n_children", "n_leaves", "saved")


def turn_sequences(turns: DataFrame, conversations: DataFrame | None, size: Column) -> DataFrame:
    """One row per conversation: its turns as 16-byte keys of role and text, in order, and their sizes."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    key = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 32)
    keyed = turns.select("conv_id", F.struct("turn", F.unhex(key).alias("key"), F.coalesce(size, F.lit(0)).cast("long").alias("size")).alias("said"))
    if conversations is not None:
        keyed = keyed.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    said = F.sort_array(F.collect_list("said"))
    listed = keyed.where(F.col("conv_id").isNotNull()).groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(said.alias("said"))
    return listed.select("conv_id", F.col("said.key").alias("turns"), F.col("said.size").alias("sizes"))


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = [batch for batch in batches if len(batch)]
    if rows:
        yield from tree_of_range(TaskContext.get().partitionId(), pa.Table.from_batches(rows))


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    merged = list(merged_edges(row for batch in batches for row in batch.to_pylist()))
    yield pa.RecordBatch.from_pylist(merged, schema=MERGED)


def common_beginnings(
    turns: DataFrame, conversations: DataFrame | None = None, size: Column | None = None, ranges: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """The trie of all beginnings that conversations have, and where each conversation ends in it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Conversations begin alike as long as role and text of their
    turns are equal, in the order of ``turn``, nulls first.  ``conversations`` may name more ``conv_id``, so that those
    without a turn count too.  ``size`` measures a turn, by default in characters.

    The first table has a row for each node, a distinct beginning of ``depth`` turns, from the empty one down.  Its name is
    its depth and ``conv_id``, the smallest conversation that begins so:

    * ``parent_conv_id``: the name of the beginning that is one turn shorter (null at the top)
    * ``n_convs``, ``n_children``, ``n_leaves``: conversations that begin so, ways in which they go on, and ends without
      any in the node's subtree
    * ``saved``: what storing every turn once would save, the sum of ``size * (n_convs - 1)`` over the subtree

    The second table has every ``conv_id`` with the name of the node where it ends (``node_conv_id``, ``depth``).

    Null roles and texts count as empty.  Turns of equal number are ordered by a hash of what they say, and rows that occur
    twice are two turns.  Rows without ``conv_id`` belong to no conversation; other columns are ignored.

    Conversations are sorted by their turns and cut into ranges, in ``ranges`` parts or as Spark sees fit.  Each range grows a
    tree of its own, so copies of one conversation spread over as many tasks as they need.  Only nodes on the two edges of a
    range can go on in another; one task merges these, a few rows per range.  A conversation's keys, 16 bytes
    a turn, have to fit into a task's memory.
    """
    rows = turn_sequences(turns, conversations, F.length("text") if size is None else size)
    order = ("turns", "conv_id")
    ranged = rows.repartitionByRange(ranges, *order) if ranges else rows.repartitionByRange(*order)
    local = written(ranged.sortWithinPartitions(*order).mapInArrow(_trees, from_arrow_schema(NODES)), "turn-trees")

    edges = local.where("edge >= 0").repartition(1).sortWithinPartitions("shard", "edge")
    merged = written(edges.mapInArrow(_merge, from_arrow_schema(MERGED)), "turn-tree-edges")
    names = merged.select("shard", F.col("node").alias("parent"), F.col("conv_id").alias("edge_conv_id"))
    named = F.coalesce("parent_conv_id", "edge_conv_id")

    inner = local.where("edge is null").select("shard", "parent", "parent_conv_id", "conv_id", "depth", *TOTALS)
    nodes = inner.unionByName(merged.where("part = 0").drop("node", "part"), allowMissingColumns=True)
    nodes = nodes.join(names, ["shard", "parent"], "left").select("conv_id", "depth", named.alias("parent_conv_id"), *TOTALS)
    ends = local.where("edge = -1").select("shard", "parent", "parent_conv_id", "conv_id", "depth")
    return nodes, ends.join(names, ["shard", "parent"], "left").select("conv_id", named.alias("node_conv_id"), "depth")
