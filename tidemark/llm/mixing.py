"""Mix the sources of a corpus to target weights by weighted fair queueing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import broadcast_upto, packed, running_totals, unpacked, written
from tidemark.sources.tables import read_table

WORDS = r"[^\x20\x09-\x0D]+"
NEW = ("size", "source_size", "target", "times", "taken")


def source_targets(sources: DataFrame, weights: Sequence[float], repeats: int) -> DataFrame:
    """How many words the mix should take from each source.

    ``sources`` has one row per source with its ``source_size``.  Sources in code-point order
    (null last) get the weights in turn.  The targets add up to the size of all sources; no
    target exceeds ``repeats`` times its source, what is over goes to the others by weight.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    ranked = sources.select(
        "source",
        "source_size",
        F.coalesce(F.sum("source_size").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.element_at(cycle, (F.row_number().over(in_order) - 1) % len(weights) + 1).alias("weight"),
        (F.col("source_size") * repeats).alias("most"),
    ).withColumn("full_at", F.col("most") / F.col("weight"))
    # The common level L with sum(min(most, L * weight)) = all words: sources fill up in the order of full_at.
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    level = (F.sum("source_size").over(Window.partitionBy()) - F.sum("most").over(filling) + F.col("most")) / F.sum(
        "weight"
    ).over(Window.orderBy(F.desc("full_at"), F.col("source").desc_nulls_first()))
    levels = ranked.withColumn("level", level).where("level <= full_at").agg(F.min_by("level", "full_at").alias("level"))
    return ranked.join(F.broadcast(levels), how="left").select(
        "source", "source_size", "before", F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.lit(0.0))).alias("target")
    )


def mix_sources(
    documents: DataFrame, weights: Sequence[float] = (5, 2, 1), repeats: int = 3, columns: Sequence[str] | None = None
) -> DataFrame:
    """Say how often the mix takes each document so that the sources reach their targets.

    Sizes are counted in words.  The documents of a source queue in shuffled order, round after
    round.  Each copy gets a virtual finish time, the words its source has queued up to it
    divided by the source's target; all copies are then sorted by finish time over the whole
    corpus and taken until the budget, the words of the whole corpus, is used up.

    Returns ``columns`` (default: all) with ``size``, ``source_size``, ``target``, ``times``
    (copies taken, 0 to ``repeats``) and ``taken`` (their words).  A null source is a source of
    its own; a null text has no words.  Copies that finish at the same moment as the last one
    taken are taken too, so equal rows fare alike and reruns agree.  New columns replace input columns of the same name.
    """
    rows = documents.select(
        packed(documents, columns).alias("row"),
        "source",
        F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.col("doc_id"), F.lit("queue")).alias("ticket"),
        F.xxhash64("doc_id", "text").alias("tie"),
        F.col("source").isNull().alias("unnamed"),
        F.monotonically_increasing_id().alias("id"),
    )
    rows = written(rows, "documents")  # from here on only sizes and keys move until the copies are counted
    queued = running_totals(rows.drop("row"), ["unnamed", "source", "ticket", "tie", "id"], {"upto": "size"})
    queued = written(queued, "queued")
    sources = written(queued.groupBy("source").agg(F.sum("size").alias("source_size")), "sources")
    targets = source_targets(sources, weights, repeats)
    # One row per source: Spark broadcasts it where its size allows.
    queued = queued.alias("q").join(targets.alias("t"), F.col("q.source").eqNullSafe(F.col("t.source")))
    queued = queued.select("id", "size", "source_size", "target", (F.col("upto") - F.col("before")).alias("place"))
    rounds = F.sequence(F.lit(0), F.lit(repeats - 1))

    def finish(nth: Column) -> Column:
        return (nth * F.col("source_size") + F.col("place")) / F.nullif("target", F.lit(0.0))

    copies = queued.where("size > 0").select("size", "source_size", "place", "target", F.explode(rounds).alias("round"))
    budget = sources.agg(F.sum("source_size")).first()[0] or 0
    copies = running_totals(copies.select("size", finish(F.col("round")).alias("finish")), ["finish", "size"], {"total": "size"})
    last = copies.where(F.col("total") <= budget).agg(F.max("finish")).first()[0]
    times = F.size(F.filter(rounds, lambda nth: finish(nth) <= F.lit(last).cast("double")))
    mixed = queued.withColumn("times", F.when(F.col("size") > 0, times).otherwise(F.when(F.col("target") > 0, 1).otherwise(0)))
    mixed = written(mixed.select("id", *NEW[1:4], (F.col("times") * F.col("size")).alias("taken")), "mixed")
    return unpacked(rows.select("id", "row", "size").join(broadcast_upto(mixed), "id"), "row", NEW)


def repeated(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), repeats: int = 3) -> DataFrame:
    """The mix itself: each document, with its own columns, as often as ``mix_sources`` takes it."""
    rows = documents.select(packed(documents).alias("document"), "doc_id", "source", "text")
    mixed = mix_sources(rows, weights, repeats, columns=["document"])
    return mixed.select("document", F.explode(F.array_repeat(F.lit(0), F.col("times")))).select("document.*")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents mixed with source weights 5, 2, 1 in turn: words taken from each."""
    mixed = mix_sources(read_table(spark, folder, "documents"), columns=["doc_id"])
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "times")
