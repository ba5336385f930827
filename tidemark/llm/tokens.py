"""Count the tokens of every document with a pretrained tokenizer."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import packed, unpacked
from tidemark.llm.wordhash import SPACE, text_bytes
from tidemark.sources.tables import read_table

NEW = ("n_bytes", "n_tokens")
_BATCH = 8 << 20  # bytes encoded at once
_REMEMBERED = 500_000  # recent pieces whose counts a worker keeps, and as many older ones


def load_encoder(file: str, content: bytes) -> tuple[Callable[[list[str]], list[int]], bool]:
    """A function giving the token counts of texts, and whether texts may be cut before white space.

    ``.json`` files are read by tokenizers, ``.model`` files by sentencepiece.  Special tokens are
    not added; their strings inside a text are read as the library does by default.
    """
    if file.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_proto=content)
        return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)], False
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    rules = json.loads(content)
    splits = rules.get("pre_tokenizer") or {}
    cuttable = (
        not rules.get("normalizer")
        and splits.get("type") == "ByteLevel"
        and splits.get("use_regex", True)
        and not splits.get("add_prefix_space")
        and not any(t["lstrip"] or t["rstrip"] or " " in t["content"] for t in rules.get("added_tokens", []))
    )
    return lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)], cuttable


def safe_cuts(data: np.ndarray) -> np.ndarray:
    """Bytes before which a text may be cut without changing its byte-level BPE tokens.

    These are the starts of runs of white space: the tokenizer never joins a character with
    white space after it.  Runs that may begin with a wider space than ASCII's are left whole.
    """
    starts = np.flatnonzero(SPACE[data[1:]] & (data[:-1] > 0x20)) + 1
    before, second = data[starts - 1], data[np.maximum(starts - 2, 0)]
    return starts[(before < 0x80) | ~np.isin(second, [0xC2, 0x80, 0x81, 0x9A])]


class TokenCounter:
    """Token counts of texts; where texts can be cut, each distinct piece is encoded once."""

    def __init__(self, file: str, content: bytes) -> None:
        self.encode, self.cuttable = load_encoder(file, content)
        self.recent: dict[str, int] = {}
        self.older: dict[str, int] = {}

    def lengths(self, pieces: list[str]) -> list[int]:
        """Token counts of distinct pieces, from memory where possible."""
        counts = list(map(self.recent.get, pieces))
        if len(self.recent) > _REMEMBERED:  # pieces still in use come back from the older half
            self.older, self.recent = self.recent, {}
        unseen = [k for k, count in enumerate(counts) if count is None]
        for k in unseen:
            counts[k] = self.older.get(pieces[k])
        missing = [pieces[k] for k in unseen if counts[k] is None]
        encoded = iter(self.encode(missing))
        for k in unseen:
            if counts[k] is None:
                counts[k] = next(encoded)
            self.recent[pieces[k]] = counts[k]
        return counts

    def count(self, texts: pa.Array) -> np.ndarray:
        data, offsets = text_bytes(texts)
        if not self.cuttable or not len(data):
            return np.array(self.encode(texts.fill_null("").to_pylist()), dtype=np.int64)
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[safe_cuts(data)] = cut[offsets] = True
        bounds = np.flatnonzero(cut)
        pieces = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)).dictionary_encode()
        lengths = np.array(self.lengths(pieces.dictionary.to_pylist()), dtype=np.int64)[pieces.indices.to_numpy()]
        upto = np.concatenate([[0], np.cumsum(lengths)])
        return np.diff(upto[np.searchsorted(bounds, offsets)])


@lru_cache(maxsize=1)
def worker_counter(file: str, content: bytes) -> TokenCounter:
    """The counter of this Python worker, which later tasks use again with all it remembers."""
    return TokenCounter(file, content)


def by_bytes(texts: pa.Array, limit: int = _BATCH) -> Iterator[pa.Array]:
    """Slices of about ``limit`` bytes each; a longer text is a slice of its own."""
    ends = text_bytes(texts)[1]
    at = 0
    while at < len(texts):
        upto = max(at + 1, int(np.searchsorted(ends, ends[at] + limit, side="right")) - 1)
        yield texts.slice(at, upto - at)
        at = upto


def count_tokens(documents: DataFrame, tokenizer: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Add the length of every whole text in UTF-8 bytes (``n_bytes``) and in tokens (``n_tokens``).

    ``tokenizer`` is the path of a vocabulary file on the driver.  Only lengths leave the Python
    workers.  Null and empty texts have no tokens, and rows that occur twice are counted twice.  Returns ``columns`` (default: all) with the
    two counts, which replace input columns of the same name.
    """
    with open(tokenizer, "rb") as file:
        vocabulary = documents.sparkSession.sparkContext.broadcast(file.read())

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = worker_counter(tokenizer, vocabulary.value)
        for batch in batches:
            counts = [counter.count(texts) for texts in by_bytes(batch["text"])]
            tokens = pa.array(np.concatenate(counts) if counts else [], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["row"], batch["n_bytes"], tokens], ["row", *NEW])

    rows = documents.select(
        packed(documents, columns).alias("row"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "text",
    )
    schema = rows.drop("text").schema.add("n_tokens", "long")
    return unpacked(rows.mapInArrow(counted, schema), "row", NEW)


def document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None, limit: int = 512) -> DataFrame:
    """Token count of every document and whether it exceeds a context of ``limit`` tokens.

    ``tokenizer`` defaults to the byte-level vocabulary in the folder that TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = count_tokens(read_table(spark, folder, "documents"), tokenizer, columns=["doc_id"])
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
