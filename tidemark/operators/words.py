"""Word counts: final, running, top-n and approximate frequent words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.words import tokens
from .ranking import top_n_overall
from .scan import row_rank


def tokenize(lines: DataFrame) -> DataFrame:
    """One row per kept token: ``seq``, 1-based ``pos`` among the line's kept tokens, ``word``."""
    exploded = lines.select("seq", F.posexplode(tokens(F.col("line"))).alias("p", "word"))
    return exploded.select("seq", (F.col("p") + 1).cast("int").alias("pos"), "word")


def word_count(lines: DataFrame) -> DataFrame:
    """Occurrences of each word over all lines."""
    words = lines.select(F.explode(tokens(F.col("line"))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def running_word_count(lines: DataFrame) -> DataFrame:
    """Per token in (seq, pos) order, the count of its word so far.

    A word holding a large share of all tokens is still counted by many tasks (see :mod:`.scan`).
    """
    ranked = row_rank(tokenize(lines), ["seq", "pos"], "cnt", keys=["word"])
    return ranked.select("seq", "pos", "word", "cnt")


def top_words(lines: DataFrame, n: int = 20) -> DataFrame:
    """The n most frequent words, ties by word ascending: ``rn, word, cnt``."""
    ranked = top_n_overall(word_count(lines), [F.desc("cnt"), F.asc("word")], n)
    return ranked.select("rn", "word", "cnt")


def frequent_words(lines: DataFrame, share: float = 0.001, support: float = 0.0009) -> DataFrame:
    """Words making up at least ``share`` of all tokens, with their counts.

    Candidates come from ``freqItems`` (a bounded-memory frequent-items summary: it
    keeps about ``1/support`` counters per task and can only err by including extra
    items, never by missing one above ``support``).  Only tokens equal to a candidate
    are counted, by a broadcast semi-join with that bounded candidate list, so the
    shuffle carries a few hundred words instead of the whole vocabulary.
    """
    words = lines.select(F.explode(tokens(F.col("line"))).alias("word"))
    candidates = words.stat.freqItems(["word"], support).select(F.explode("word_freqItems").alias("word"))
    total = words.agg(F.count(F.lit(1))).scalar()
    counted = words.join(F.broadcast(candidates), "word", "left_semi").groupBy("word").agg(
        F.count(F.lit(1)).alias("cnt")
    )
    return counted.where(F.col("cnt") >= F.lit(share) * total)
