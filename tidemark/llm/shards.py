"""Cut a corpus into contiguous shards of nearly equal size in bytes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import broadcast_upto, packed, running_totals, unpacked, written
from tidemark.sources.tables import read_table

NEW = ("size", "text_crc32", "shard", "slot")


def balanced_shards(
    documents: DataFrame, shards: int = 8, columns: Sequence[str] | None = None, whole: float = 0.05
) -> DataFrame:
    """Put every document into one of ``shards`` contiguous shards of nearly equal size.

    Documents are laid out in the order of their text's hash and the running total of their
    sizes is cut at equal targets.  A document's size is its text's UTF-8 bytes plus 1 (null
    and empty texts: 1).  Equal texts lie side by side and share a shard, unless together
    they exceed the part ``whole`` of a shard; then the cut goes through them.

    Returns ``columns`` (default: all) with ``size``, ``text_crc32`` (null for a null text),
    ``shard`` from 0 and ``slot``, the gapless position inside the shard.  Columns of these
    names in the input are replaced.  Repeated rows each get a slot of their own; an empty
    table gives an empty result.
    """
    text = F.col("text")
    rows = documents.select(
        packed(documents, columns).alias("row"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("key"),
        F.xxhash64(F.struct("*")).alias("tie"),
        F.monotonically_increasing_id().alias("id"),
    )
    rows = written(rows, "documents")  # from here on only sizes and keys move until the places are known
    placed = running_totals(rows.drop("row"), ["key", "text_crc32", "tie", "id"], {"upto": "size", "nth": "1"})
    placed = written(placed.withColumn("crc", F.coalesce("text_crc32", F.lit(-1))), "placed")
    total = placed.agg(F.max("upto")).first()[0] or 1
    target = total / shards
    groups = placed.groupBy("key", "crc").agg(
        F.max("upto").alias("end"), F.sum("size").alias("bytes"), F.count("*").alias("copies")
    )
    groups = groups.where((F.col("copies") > 1) & (F.col("bytes") <= whole * target))
    located = placed.join(groups, ["key", "crc"], "left")
    middle = F.coalesce(F.col("end") - F.col("bytes") / 2, F.col("upto") - F.col("size") / 2)
    cut = located.select("id", F.least(F.floor(middle / target), F.lit(shards - 1)).cast("int").alias("shard"), "nth")
    cut = written(cut, "shards")
    first = cut.groupBy("shard").agg(F.min("nth").alias("first"))  # one row per shard
    cut = cut.join(F.broadcast(first), "shard").select("id", "shard", (F.col("nth") - F.col("first")).alias("slot"))
    return unpacked(rows.join(broadcast_upto(cut), "id"), "row", NEW)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of nearly equal bytes over all documents: where each document goes."""
    placed = balanced_shards(read_table(spark, folder, "documents"), shards=8, columns=["doc_id"])
    return placed.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})
