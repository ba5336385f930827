"""Classify documents by quality with a small convolutional network over their bytes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.labelled import held_out, training_sample
from tidemark.llm.tables import packed, unpacked
from tidemark.llm.wordhash import text_bytes
from tidemark.sources.tables import read_table

WIDTH = 6  # bytes under a filter
FILTERS = 24
BLOCK = 128  # bytes whose strongest filter responses are kept together
CHUNK = 4  # blocks in a chunk; chunks overlap by half
_SEGMENT = 256 * BLOCK  # bytes filtered at once


def chances(odds: np.ndarray) -> np.ndarray:
    """Log-odds as probabilities."""
    return np.exp(-np.logaddexp(0, -odds))


class Adam:
    """Gradient steps scaled by each parameter's recent slopes."""

    def __init__(self, parameters: list[np.ndarray], pace: float) -> None:
        self.parameters, self.pace, self.nth = parameters, pace, 0
        self.mean, self.square = ([np.zeros_like(p) for p in parameters] for _ in range(2))

    def step(self, slopes: list[np.ndarray]) -> None:
        self.nth += 1
        for p, m, v, g in zip(self.parameters, self.mean, self.square, slopes, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= self.pace * (m / (1 - 0.9**self.nth)) / (np.sqrt(v / (1 - 0.99**self.nth)) + 1e-6)


@dataclass
class ByteNetwork:
    """Filters over bytes, max-pooled per chunk, and two layers that turn chunks into one probability."""

    filters: np.ndarray  # (WIDTH, 256, FILTERS): what each byte at each place adds to each filter
    hidden: np.ndarray  # (FILTERS + 1, units)
    output: np.ndarray  # (units + 1,)
    combine: np.ndarray  # weights of the mean, the lowest and the highest chunk, and a bias

    def respond(self, data: np.ndarray) -> np.ndarray:
        """Filter responses at every place where a whole filter fits."""
        places = data.shape[-1] - WIDTH + 1
        total = self.filters[0][data[..., :places]]
        for k in range(1, WIDTH):
            total += self.filters[k][data[..., k : k + places]]
        return total

    def chunk_odds(self, pooled: np.ndarray) -> np.ndarray:
        units = np.maximum(np.maximum(pooled, 0) @ self.hidden[:-1] + self.hidden[-1], 0)
        return units @ self.output[:-1] + self.output[-1]

    def summary(self, data: np.ndarray) -> np.ndarray:
        """Mean, lowest and highest log-odds of the overlapping chunks that cover a text."""
        padded = np.concatenate([data, np.zeros(WIDTH - 1 + (len(data) == 0), dtype=np.uint8)])
        blocks = []
        for at in range(0, len(padded) - WIDTH + 1, _SEGMENT):
            responses = self.respond(padded[at : at + _SEGMENT + WIDTH - 1])
            blocks.append(np.maximum.reduceat(responses, np.arange(0, len(responses), BLOCK), axis=0))
        blocks = np.concatenate(blocks)
        starts = np.arange(0, max(1, len(blocks) - CHUNK // 2), CHUNK // 2)
        odds = self.chunk_odds(
            np.max([blocks[np.minimum(starts + k, len(blocks) - 1)] for k in range(CHUNK)], axis=0)
        )
        return np.array([odds.mean(), odds.min(), odds.max()])

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The chance of good quality of each whole text."""
        data, offsets = text_bytes(texts)
        found = [self.summary(data[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        return chances(np.array(found).reshape(-1, 3) @ self.combine[:-1] + self.combine[-1])


def fit(texts: pa.Array, labels: np.ndarray, rounds: int = 24, units: int = 16, seed: int = 7) -> ByteNetwork:
    """Train the network: first on random chunks with their document's label, then the combination of chunks.

    Both labels count the same in total, however many documents have them.
    """
    random = np.random.default_rng(seed)
    network = ByteNetwork(
        random.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32),
        np.vstack([random.normal(0, (2 / FILTERS) ** 0.5, (FILTERS, units)), np.zeros(units)]).astype(np.float32),
        np.append(random.normal(0, (1 / units) ** 0.5, units), 0).astype(np.float32),
        np.array([1.0, 0.0, 0.0, 0.0]),
    )
    if not len(labels) or labels.min() == labels.max():
        network.combine[:] = [0, 0, 0, 5.0 if not len(labels) or labels[0] else -5.0]
        return network
    weight = np.where(labels > 0, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    data, offsets = text_bytes(texts)
    data = np.concatenate([data, np.zeros(BLOCK * CHUNK + WIDTH, dtype=np.uint8)])
    size = BLOCK * CHUNK + WIDTH - 1
    adam = Adam([network.filters, network.hidden, network.output], 0.01)
    for nth in range(rounds):
        adam.pace = 0.01 * (1 - nth / rounds)
        order = random.permutation(len(labels))
        for batch in np.array_split(order, max(1, len(order) // 64)):
            a, b = offsets[batch], offsets[batch + 1]
            start = a + (random.random(len(batch)) * np.maximum(b - a - size + WIDTH, 1)).astype(np.int64)
            short = random.random(len(batch)) < 0.3  # cut some chunks, so that short texts are learned too
            end = np.minimum(b, start + np.where(short, random.integers(30, size, len(batch)), size))
            places = start[:, None] + np.arange(size)
            chunk = np.where(places < end[:, None], data[places], 0)
            responses = network.respond(chunk)
            top = responses.argmax(axis=1)
            pooled = np.take_along_axis(responses, top[:, None], axis=1)[:, 0]
            active = np.maximum(pooled, 0)
            units_ = np.maximum(active @ network.hidden[:-1] + network.hidden[-1], 0)
            odds = units_ @ network.output[:-1] + network.output[-1]
            slope = ((chances(odds) - labels[batch]) * weight[batch] / len(batch)).astype(np.float32)
            to_units = slope[:, None] * network.output[:-1] * (units_ > 0)
            to_filters = to_units @ network.hidden[:-1].T * (pooled > 0)
            filters = np.zeros_like(network.filters)
            for k in range(WIDTH):
                np.add.at(filters[k], (np.take_along_axis(chunk, top + k, axis=1), np.arange(FILTERS)), to_filters)
            adam.step(
                [
                    filters,
                    np.vstack([active.T @ to_units, to_units.sum(axis=0)]) + 1e-4 * network.hidden,
                    np.append(units_.T @ slope, slope.sum()) + 1e-4 * network.output,
                ]
            )
    some = random.permutation(len(labels))[:2000]
    chunks = np.array([network.summary(data[offsets[k] : offsets[k + 1]]) for k in some])
    adam = Adam([network.combine], 0.02)
    for _ in range(400):
        slope = (chances(chunks @ network.combine[:-1] + network.combine[-1]) - labels[some]) * weight[some] / len(some)
        adam.step([np.append(chunks.T @ slope, slope.sum()) + 1e-3 * network.combine])
    return network


def score_quality(
    documents: DataFrame, labels: DataFrame, each: int = 2000, columns: Sequence[str] | None = None
) -> DataFrame:
    """Score every whole text for quality with a byte-level convolutional network.

    The network is trained on at most ``each`` documents of either label (see ``training_sample``);
    ``labels`` has ``doc_id`` and ``quality``.  Overlapping chunks cover the whole text.  Returns ``columns``
    (default: all) with ``score``, the chance of label 1, in place of an input column of that name.  Null texts score like
    empty ones, and rows that occur twice are scored twice.
    """
    network = documents.sparkSession.sparkContext.broadcast(fit(*training_sample(documents, labels, "quality", each)))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(network.value.scores(batch["text"]), pa.float64())
            yield pa.RecordBatch.from_arrays([batch["row"], scores], ["row", "score"])

    rows = documents.select(packed(documents, columns).alias("row"), "text")
    return unpacked(rows.mapInArrow(scored, rows.select("row").schema.add("score", "double")), "row", ["score"])


def good_documents(documents: DataFrame, labels: DataFrame, least: float = 0.3, each: int = 2000) -> DataFrame:
    """The documents, with their own columns, that score at least ``least`` for quality."""
    rows = documents.select(packed(documents).alias("row"), "doc_id", "text")
    scored = score_quality(rows, labels, each, columns=["row"])
    return scored.where(F.col("score") >= least).select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out fifth."""
    scored = score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), columns=["doc_id"])
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
