"""Score documents under a byte-level language model and a word baseline learned from the corpus."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.byte_model import Lookup, build, events, merged
from tidemark.llm.tables import packed, unpacked, written
from tidemark.llm.tokens import by_bytes
from tidemark.llm.wordhash import words
from tidemark.sources.tables import read_table

NEW = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
END = np.uint64(0x5EED)  # stands for the end of a text among the hashes of words
_HELD = 2_500_000  # distinct counts a task holds before it passes them on
_BRANCH = 300_000  # events of the context tree that a task puts together, if no single branch has more


@dataclass
class Common:
    """Values that every task has at hand, by key: those of frequent words, or of frequent bytes in their context."""

    keys: np.ndarray
    values: np.ndarray

    @cached_property
    def lookup(self) -> Lookup:
        return Lookup(self.keys, self.values.astype(np.float32))

    def sums(self, keys: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per text, the sum of the known values; and the keys without one, with their bounds."""
        values = self.lookup.get(keys)
        rare = np.flatnonzero(np.isnan(values))
        upto = np.concatenate([[0.0], np.cumsum(np.nan_to_num(values), dtype=np.float64)])
        return np.diff(upto[bounds]), keys[rare], np.searchsorted(rare, bounds)


def count_corpus(texts: DataFrame) -> DataFrame:
    """How often each word (``kind`` 0) and each byte with its context (``kind`` 1) occurs in column ``text``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[tuple[np.ndarray, np.ndarray]]] = [[], []]  # counts of either kind, piece by piece

        def together() -> int:
            for kind, pieces in enumerate(held):
                if pieces:
                    held[kind] = [merged(*(np.concatenate(part) for part in zip(*pieces, strict=True)))]
            return sum(len(keys) for pieces in held for keys, _ in pieces)

        def passed_on() -> Iterator[pa.RecordBatch]:
            for kind, pieces in enumerate(held):
                for keys, counts in pieces:
                    for at in range(0, len(keys), 1 << 18):
                        part, times = keys[at : at + (1 << 18)].view(np.int64), counts[at : at + (1 << 18)]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(part), kind, np.int8)), pa.array(part), pa.array(times)], ["kind", "key", "times"]
                        )
                pieces.clear()

        size = 0
        for batch in batches:
            for part in by_bytes(batch["text"], 2 << 20):
                found = [np.append(words(part)[0], np.full(len(part), END)), events(part)[0]]
                for kind, keys in enumerate(found):
                    held[kind].append(np.unique(keys, return_counts=True))
                    size += len(held[kind][-1][0])
                if size > _HELD:
                    size = together()
                    if size > _HELD // 2:
                        yield from passed_on()
                        size = 0
        together()
        yield from passed_on()

    rows = texts.select("text").mapInArrow(counted, "kind tinyint, key bigint, times bigint")
    return rows.groupBy("kind", "key").agg(F.sum("times").alias("times"))


def most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """The keys counted most often: all above the lowest level that keeps them within ``most``."""
    level = F.floor(F.log2("times") * 16)
    levels = counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()  # at most 1,024 rows
    least, total = None, 0
    for row in levels:
        total += row["count"]
        if total > most:
            break
        least = row["level"]
    return counts.where(level >= F.lit(least).cast("long"))


def at_hand(values: DataFrame) -> Common:
    """A small table of ``key`` and ``value`` as arrays."""
    table = values.select("key", "value").toArrow()
    return Common(table["key"].to_numpy().view(np.uint64), table["value"].to_numpy())


def byte_chances(wanted: DataFrame, counts: DataFrame) -> DataFrame:
    """The log10 chance (``value``) of each ``wanted`` byte in its context (``key``), whether counted or not.

    The context tree is cut by the three bytes next to each place.  All longer contexts that end in them are in one
    branch, which has at most 2 to the power of 24 events, and a task builds and asks one branch or a few small ones at a
    time.  Contexts of up to two bytes, again no more than that, are built once for all.
    """
    short = counts.groupBy(F.col("key").bitwiseAND((1 << 24) - 1).alias("key")).agg(F.sum("times").alias("times")).toArrow()
    shorter = counts.sparkSession.sparkContext.broadcast((short["key"].to_numpy().view(np.uint64), short["times"].to_numpy()))

    def told(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = build(*shorter.value, order=2)

        def branch(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
            rows = pa.Table.from_batches(parts)
            keys, times = rows["key"].to_numpy().view(np.uint64), rows["times"].to_numpy()
            asked = keys[times == 0]
            values = build(keys[times > 0], times[times > 0], shorter=base).log10(asked)
            return pa.RecordBatch.from_arrays([pa.array(asked.view(np.int64)), pa.array(values)], ["key", "value"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            ends = batch["branch"].to_numpy()
            cut = int(np.searchsorted(ends, ends[-1])) if len(ends) else 0  # where the last branch of the batch begins
            if held and len(ends) and (cut or held[-1]["branch"][-1].as_py() != ends[0]) and sum(map(len, held)) + cut > _BRANCH:
                yield branch([*held, batch.slice(0, cut)])
                held, batch = [], batch.slice(cut)
            if len(batch):
                held.append(batch)
        if held:
            yield branch(held)

    place = F.shiftright("key", 8).bitwiseAND((1 << 24) - 1).alias("branch")
    rows = counts.select(place, "key", "times").union(wanted.select(place, "key", F.lit(0).cast("long")))
    return rows.repartition("branch").sortWithinPartitions("branch").mapInArrow(told, "key bigint, value double")


def score_documents(
    documents: DataFrame,
    training: Column,
    contexts: int = 2_500_000,
    common_words: int = 250_000,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Score every whole text with a byte model and a word baseline learned from the ``training`` rows.

    The model predicts each byte, and the end of the text, by partial matching of the bytes before
    it (see ``byte_model``).  The baseline gives a word, or the end of a text, the smoothed share (c + 1) / (N + V + 1) of the
    training tokens.  Both use the counts of all training texts.  The values of about ``contexts`` frequent bytes in their
    context and of ``common_words`` are at hand in every task, and all others come through a join (see
    ``byte_chances``): these two numbers change the speed, not the scores.

    Returns ``columns`` (default: all) with ``n_tokens`` (words and one end), ``n_known`` (those seen in
    training), ``train_tokens`` (N), ``base_score`` and ``score``, both log10 probabilities; they replace input columns of
    the same name.  Null texts count as empty, and rows that occur twice are learned and scored twice.  Without training
    rows every byte is equally likely.
    """
    spark = documents.sparkSession
    counts = written(count_corpus(documents.where(F.coalesce(training, F.lit(False)))), "corpus-counts")
    tokens, places = (counts.where(F.col("kind") == kind).select("key", "times") for kind in (0, 1))
    n, v = (x or 0 for x in tokens.agg(F.sum("times"), F.count("*")).first())
    context = F.shiftright("key", 8).alias("context")
    totals = places.groupBy(context).agg(F.sum("times").alias("total"))
    frequent = most_frequent(places, contexts).select("key", "times", context).join(totals, "context")
    learned = spark.sparkContext.broadcast(
        (
            at_hand(most_frequent(tokens, common_words).withColumn("value", F.log10(F.col("times") + 1))),
            at_hand(frequent.withColumn("value", F.log10((F.col("times") - 0.5) / F.col("total")))),
        )
    )

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common_words, common_bytes = learned.value
        for batch in batches:
            at = 0
            for texts in by_bytes(batch["text"], 2 << 20):
                found, bounds = words(texts)
                found = np.insert(found, bounds[1:], END)
                bounds = bounds + np.arange(len(bounds))
                common, rare, rare_bounds = common_words.sums(found, bounds)
                likely, odd, odd_bounds = common_bytes.sums(*events(texts))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["row"].slice(at, len(texts)),
                        batch["nth"].slice(at, len(texts)),
                        pa.array(np.diff(bounds)),
                        pa.array(np.diff(bounds) - np.diff(rare_bounds)),
                        pa.array(common),
                        pa.array(likely),
                        pa.ListArray.from_arrays(pa.array(rare_bounds, pa.int32()), pa.array(rare.view(np.int64))),
                        pa.ListArray.from_arrays(pa.array(odd_bounds, pa.int32()), pa.array(odd.view(np.int64))),
                    ],
                    ["row", "nth", "n_tokens", "n_common", "common", "likely", "rare", "odd"],
                )
                at += len(texts)

    rows = documents.select(packed(documents, columns).alias("row"), F.monotonically_increasing_id().alias("nth"), "text")
    schema = (
        f"row {rows.schema['row'].dataType.simpleString()}, nth bigint, n_tokens bigint, n_common bigint, "
        "common double, likely double, rare array<bigint>, odd array<bigint>"
    )
    partly = written(rows.mapInArrow(scored, schema), "scores")
    rare = partly.select("nth", F.explode("rare").alias("key")).join(tokens, "key")
    rare = rare.groupBy("nth").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("times") + 1)).alias("of_rare"))
    odd = partly.select("nth", F.explode("odd").alias("key"))
    odd = odd.join(byte_chances(odd.select("key").distinct(), places), "key").groupBy("nth").agg(F.sum("value").alias("of_odd"))
    whole = partly.drop("rare", "odd").join(rare, "nth", "left").join(odd, "nth", "left").withColumns(
        {
            "n_known": F.col("n_common") + F.coalesce("n_rare", F.lit(0)),
            "train_tokens": F.lit(n).cast("long"),
            "base_score": F.col("common") + F.coalesce("of_rare", F.lit(0.0)) - F.col("n_tokens") * F.log10(F.lit(float(n + v + 1))),
            "score": F.col("likely") + F.coalesce("of_odd", F.lit(0.0)),
        }
    )
    return unpacked(whole, "row", NEW)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document, learned from six in seven of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = score_documents(read_table(spark, folder, "documents"), ~held_out, columns=["doc_id"])
    return scored.withColumn("held_out", held_out)
