"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out() -> Column:
    """Whether a document is kept out of training: one in five, by its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def training_sample(
    documents: DataFrame, labels: DataFrame, label: str, each: int, longest: int = 100_000
) -> tuple[pa.Array, np.ndarray]:
    """Texts and 0/1 labels of up to ``each`` documents of either label, chosen by a hash of their id.

    Held-out documents and texts of more than ``longest`` bytes are never chosen.  What reaches the
    driver is thus at most 2 * each * longest bytes, whatever the size of the corpus.
    """
    known = labels.where(F.col("doc_id").isNotNull() & ~held_out()).select("doc_id", F.col(label).cast("int").alias("label"))
    order = F.xxhash64("doc_id", F.lit(label))
    chosen = [known.where(F.col("label") == value).orderBy(order, "doc_id").limit(each) for value in (0, 1)]
    chosen = chosen[0].union(chosen[1]).dropDuplicates(["doc_id"])
    texts = documents.where(F.octet_length("text") <= longest).select("doc_id", "text")
    sample = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text").toArrow().sort_by("doc_id")
    return sample["text"].combine_chunks(), sample["label"].to_numpy().astype(np.float32)
