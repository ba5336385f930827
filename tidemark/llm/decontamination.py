"""Find benchmark items inside training documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.shingles import once, shingles, text_key
from tidemark.llm.tables import broadcast_upto, written
from tidemark.sources.tables import read_table


def item_sketches(benchmark: DataFrame, containment: float, most: int = 16) -> DataFrame:
    """Each item's shingle set with the MinHash values that stand for it in the search.

    Items are treated by size.  Up to ``most / (1 - containment)`` shingles, the smallest hashes are as
    many as must include one that the document has; larger items get the ``most`` smallest, all
    missing with a chance below (1 - containment) ** most.
    """
    sets = benchmark.select("item_id", F.array_sort(F.array_distinct(shingles(F.col("text")))).alias("items")).where(
        F.size("items") > 0
    )
    wanted = F.least(F.floor(F.size("items") * (1 - containment) + 1e-9) + 1, F.lit(most)).cast("int")
    return sets.withColumn("sketch", F.slice("items", F.lit(1), wanted))


def contained_items(documents: DataFrame, benchmark: DataFrame, containment: float = 0.8) -> DataFrame:
    """Pairs of documents and benchmark items whose five-word shingles the document contains.

    A MinHash search by item size finds the candidates: a document is one if it has any of the
    few smallest shingle hashes of an item.  Candidates are then held against the exact shingle
    sets.  Returns ``doc_key`` (see ``text_key``), ``item_id`` and ``containment``, the part of the item's
    distinct shingles that the text has, for parts of at least ``containment``; equal texts
    give one row.  Null texts, and items of fewer than five words, match nothing.
    """
    items = written(item_sketches(benchmark, containment), "items")
    wanted = written(items.select("item_id", F.explode("sketch").alias("shingle")).distinct(), "sketches")
    texts = documents.where("text is not null").select(text_key(F.col("text")).alias("doc_key"), "text")
    probes = texts.select("doc_key", F.explode(shingles(F.col("text"))).alias("shingle"))
    candidates = written(probes.join(broadcast_upto(wanted), "shingle").select("doc_key", "item_id").distinct(), "candidates")
    found = texts.join(broadcast_upto(candidates), "doc_key").join(broadcast_upto(items.select("item_id", "items")), "item_id")
    part = once(shingles(F.col("text")), lambda own: F.size(F.array_intersect(own, F.col("items")))) / F.size("items")
    found = found.select("doc_key", "item_id", part.alias("containment")).where(F.col("containment") >= containment)
    return found.groupBy("doc_key", "item_id").agg(F.max("containment").alias("containment"))


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and how much of it they hold."""
    documents = read_table(spark, folder, "documents")
    found = written(contained_items(documents, read_table(spark, folder, "benchmark")), "leaks")
    keyed = documents.select("doc_id", text_key(F.col("text")).alias("doc_key"))
    return keyed.join(broadcast_upto(found), "doc_key").select("doc_id", "item_id", "containment")


def without_items(documents: DataFrame, benchmark: DataFrame, containment: float = 0.8) -> DataFrame:
    """The documents that contain no benchmark item, null texts included."""
    found = written(contained_items(documents, benchmark, containment).select("doc_key").distinct(), "leaks")
    return documents.join(broadcast_upto(found), text_key(documents["text"]) == found["doc_key"], "left_anti")
