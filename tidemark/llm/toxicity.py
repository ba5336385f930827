"""Find toxic documents and the sentences that make them so."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.labelled import held_out, training_sample
from tidemark.llm.tables import packed, unpacked
from tidemark.llm.tokens import by_bytes
from tidemark.llm.wordhash import span_hashes, text_bytes, word_spans
from tidemark.sources.tables import read_table

NEW = ("score", "offending")

# Everything but letters, digits and bytes of other alphabets stands between words.
BETWEEN = np.array([byte < 0x80 and not chr(byte).isalnum() for byte in range(256)])
SENTENCE_END = np.isin(np.arange(256), [ord(c) for c in ".!?\n"])
PREFIXES = (5, 4)  # beside the whole word, its first bytes count, so that compounds and endings do not hide it


def sentence_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of texts by sentence.

    Returns the features of every word (one row each), the first word of every sentence, where each text's
    sentences begin and end, and the byte span of every sentence within its text.
    """
    data, offsets = text_bytes(texts)
    starts, ends = word_spans(data, offsets, BETWEEN)
    kinds = [span_hashes(data, starts, ends)]
    for width in PREFIXES:
        shorter = np.minimum(starts + width, ends)
        kinds.append(span_hashes(data, starts, shorter) ^ np.uint64(width))
    closed = np.cumsum(SENTENCE_END[data], dtype=np.int64)[starts] if len(starts) else starts
    text = np.searchsorted(offsets, starts, side="right") - 1
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (np.diff(closed) > 0) | (np.diff(text) > 0)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts)) - 1 if len(first) else first
    spans = np.stack([starts[first], ends[last]], axis=1) - offsets[text[first]][:, None]
    return np.stack(kinds, axis=1), first, np.searchsorted(text[first], np.arange(len(texts) + 1)), spans


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values between each two neighbouring bounds, 0 where there are none."""
    upto = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return np.diff(upto[bounds])


@dataclass
class SentenceModel:
    """Word weights and a bias that give each sentence a chance of being toxic.

    A document is toxic if any sentence is: its score is the noisy-or of its sentences' chances.
    """

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def evidence(self, kinds: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The log-odds of each sentence."""
        at = np.minimum(np.searchsorted(self.features, kinds), len(self.features) - 1)
        weights = np.where(self.features[at] == kinds, self.weights[at], 0).sum(axis=1)
        return self.bias + sums(weights, np.append(first, len(kinds)))

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Score of each text, and the byte spans of its sentences that are more likely toxic than not."""
        kinds, first, bounds, spans = sentence_features(texts)
        odds = self.evidence(kinds, first)
        score = -np.expm1(-sums(np.logaddexp(0, odds), bounds))
        bad = np.flatnonzero(odds >= 0)
        found = pa.StructArray.from_arrays(
            [pa.array(spans[bad, 0], pa.int64()), pa.array(spans[bad, 1], pa.int64())], ["begin", "end"]
        )
        return score, pa.ListArray.from_arrays(pa.array(np.searchsorted(bad, bounds), pa.int32()), found)


def fit(texts: pa.Array, labels: np.ndarray, rounds: int = 150, least: int = 3, shrink: float = 2e-5) -> SentenceModel:
    """Learn the weights of words from the labels of whole documents.

    Words in fewer than ``least`` documents are left out, and so are those in over a fifth of the clean ones, which
    cannot make a sentence toxic.  How many toxic documents hold a word does not count against it.
    """
    kinds, first, bounds, _ = sentence_features(texts)
    bounds_of_words = np.append(first, len(kinds))[bounds]
    text = np.repeat(np.arange(len(texts)), np.diff(bounds_of_words))
    features, index = np.unique(kinds, return_inverse=True)
    index = index.reshape(kinds.shape)
    pairs = np.unique(index.astype(np.int64) * len(texts) + text[:, None])
    spread = np.bincount(pairs // len(texts), minlength=len(features))
    clean = labels == 0
    in_clean = np.bincount(pairs // len(texts), clean[pairs % len(texts)], minlength=len(features))
    used = (spread >= least) & (in_clean <= max(least, clean.sum() // 5))
    if not used.any() or labels.min() == labels.max():
        return SentenceModel(np.zeros(1, np.uint64), np.zeros(1), -20.0 if not labels.any() else 0.0)
    place = np.cumsum(used) - 1
    sentence = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(kinds))))
    kept = used[index]
    columns, rows = place[index[kept]], np.broadcast_to(sentence[:, None], index.shape)[kept]
    of_text = np.repeat(np.arange(len(texts)), np.diff(bounds))

    weights, bias = np.zeros(int(used.sum())), -6.0
    speed, size = np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)
    for nth in range(1, rounds + 1):
        odds = bias + np.bincount(rows, weights[columns], minlength=len(first))
        total = sums(np.logaddexp(0, odds), bounds)
        pull = np.where(labels > 0, -1 / np.expm1(np.clip(total, 1e-6, 500)), 1.0) / len(texts)
        slope = pull[of_text] * np.exp(-np.logaddexp(0, -odds))
        slope = np.append(np.bincount(columns, slope[rows], minlength=len(weights)), slope.sum())
        speed, size = 0.8 * speed + 0.2 * slope, 0.98 * size + 0.02 * slope**2
        step = 0.3 * (speed / (1 - 0.8**nth)) / (np.sqrt(size / (1 - 0.98**nth)) + 1e-5)
        pace = 0.3 / (np.sqrt(size[:-1] / (1 - 0.98**nth)) + 1e-5)
        moved = weights - step[:-1]
        weights = np.sign(moved) * np.maximum(np.abs(moved) - shrink * pace, 0)  # words that explain nothing go to 0
        bias -= step[-1]
    telling = np.flatnonzero(np.abs(weights) > 0.05)
    if not len(telling):
        return SentenceModel(np.zeros(1, np.uint64), np.zeros(1), float(bias))
    return SentenceModel(features[used][telling], weights[telling], float(bias))


def score_toxicity(
    documents: DataFrame, labels: DataFrame, each: int = 2500, columns: Sequence[str] | None = None
) -> DataFrame:
    """Score every whole text for toxicity and locate its offending sentences.

    Multiple-instance learning: labels are known for documents only.  A sentence model is fitted so that
    the noisy-or of the sentences' chances agrees with them, on at most ``each`` documents of
    either label (see ``training_sample``).  ``labels`` has ``doc_id`` and ``toxic``.

    Returns ``columns`` (default: all) with ``score`` from 0 to 1 and ``offending``, the byte spans of
    the sentences that are more likely toxic than not; both replace input columns of the same name.  Null and empty
    texts score 0, and rows that occur twice are scored twice.
    """
    spark = documents.sparkSession
    model = spark.sparkContext.broadcast(fit(*training_sample(documents, labels, "toxic", each)))

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in by_bytes(batch["text"]):
                score, found = model.value.judge(texts)
                rows = batch["row"].slice(at, len(texts))
                yield pa.RecordBatch.from_arrays([rows, pa.array(score, pa.float64()), found], ["row", *NEW])
                at += len(texts)

    rows = documents.select(packed(documents, columns).alias("row"), "text")
    schema = f"row {rows.schema['row'].dataType.simpleString()}, score double, offending array<struct<begin: bigint, end: bigint>>"
    return unpacked(rows.mapInArrow(judged, schema), "row", NEW)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels outside the held-out fifth."""
    scored = score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), columns=["doc_id"])
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
