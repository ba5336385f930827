"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import written


def connected(edges: DataFrame) -> DataFrame:
    """The smallest node that each node can reach, as (``node``, ``component``).

    ``edges`` has two columns of nodes that can be ordered; its direction does not matter.  Nodes
    without an edge to another node are left out.  Each round ties a node's larger neighbours, then
    its smaller ones, to the smallest of them (the "star" rounds of Kiveris et al., 2014), so the
    number of rounds grows with the logarithm of the longest path and no row holds a neighbour list.
    """
    a, b = edges.columns
    pairs = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    pairs, before = written(pairs.distinct(), "edges"), None
    while True:
        state = tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())
        if state == before or not state[0]:
            return pairs.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                pairs.select("low", "low").distinct()
            )
        before = state
        both = pairs.select(F.col("high").alias("node"), F.col("low").alias("other")).union(pairs.select("low", "high"))
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        pairs = both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))
        least = pairs.groupBy("high").agg(F.min("low").alias("least"))
        tied = pairs.join(least, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        pairs = written(tied.union(least).distinct(), "edges")
