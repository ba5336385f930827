"""Clean documents line by line, then reject those that lose too much of their text."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import packed, unpacked
from tidemark.llm.tokens import by_bytes
from tidemark.llm.wordhash import SPACE, text_bytes, word_spans
from tidemark.sources.tables import read_table

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RULES = ("punctuation_lines", "navigation_lines", "boilerplate_lines")
NEW = (*COUNTS, *RULES, "lost", "cleaned")

SYMBOL = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])

# What a word tells about its line, as patterns over the distinct words.
ENDS_SENTENCE = r"""[.!?…:;。！？]["')\]»”’]*$"""
MARKED = r"[#*$%&|<>!?=~^]{2,}$"
SEPARATES = r"^(?:[|/>»›•·-]|::)$"

# Phrases of page furniture and legal notices.  Prose may mention one; a short line is made of it.
FURNITURE = (
    r"(?i)\b(?:all rights reserved|cookies?|terms of (?:use|service)|privacy policy|sign (?:in|up)|log ?in|subscribe|newsletter"
    r"|read more|click here|share (?:this|on)|skip to content|back to top|javascript|licen[sc]ed under|copyright|lorem ipsum)\b|©"
)
SHORT = 15  # words


def spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The spans of UTF-8 bytes as an Arrow array; they are in order and do not overlap."""
    bounds = np.append(np.stack([starts, ends], axis=1).ravel(), len(data)).astype(np.int64)
    pieces = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data))
    return pieces.take(pa.array(np.arange(0, 2 * len(starts), 2)))


def totals(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values between each two neighbouring bounds."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[bounds])


def numbered(*columns: np.ndarray) -> np.ndarray:
    """A number for each row of the columns, the same for equal rows only."""
    ids = np.zeros(len(columns[0]), dtype=np.int64)
    for column in columns:
        ids = np.unique(ids * (int(column.max(initial=0)) + 1) + column, return_inverse=True)[1]
    return ids


def repeated_words(words: np.ndarray, text: np.ndarray, width: int = 3) -> np.ndarray:
    """Whether each word stands in a run of ``width`` words that its text holds twice or more."""
    runs = max(0, len(words) - width + 1)
    inside = text[:runs] == text[len(text) - runs :]
    ids = numbered(text[:runs], *(words[k : k + runs] for k in range(width)))
    again = inside & (np.bincount(ids[inside], minlength=runs)[ids] > 1)
    found = np.zeros(len(words), dtype=bool)
    for k in range(width):
        found[k : k + runs] |= again
    return found


def inspect(texts: pa.Array) -> list[pa.Array]:
    """The columns ``NEW`` for each text of a batch."""
    data, offsets = text_bytes(texts)
    breaks = np.flatnonzero(data == ord("\n"))
    starts, ends = np.sort(np.append(offsets[:-1], breaks + 1)), np.sort(np.append(offsets[1:], breaks))
    lines = spans(data, starts, ends)
    lines_of = np.searchsorted(breaks, offsets) + np.arange(len(offsets))  # bounds of each text's lines
    text = np.repeat(np.arange(len(texts)), np.diff(lines_of))

    word_starts, word_ends = word_spans(data, offsets)
    words = spans(data, word_starts, word_ends).dictionary_encode()
    ids = words.indices.to_numpy().astype(np.int64)
    words_of = np.searchsorted(word_starts, offsets)
    in_line = np.append(np.searchsorted(word_starts, starts), len(ids))  # bounds of each line's words
    size = np.diff(in_line)

    def tells(pattern: str) -> np.ndarray:
        return pc.match_substring_regex(words.dictionary, pattern).to_numpy(zero_copy_only=False)[ids]

    _, first = np.unique(line_ids := numbered(text, lines.dictionary_encode().indices.to_numpy()), return_index=True)
    repeats = (size > 0) & (first[line_ids] < np.arange(len(lines)))

    punctuation = (totals(tells(ENDS_SENTENCE), in_line) == 0) | (5 * totals(tells(MARKED), in_line) > size)
    entries = totals(tells(SEPARATES), in_line)
    navigation = (entries >= 3) & (size <= 5 * entries)
    stuck = np.append(False, ids[1:] == ids[:-1])[: len(ids)]
    furniture = np.zeros(len(lines), dtype=bool)
    short = np.flatnonzero((size > 0) & (size <= SHORT))
    furniture[short] = pc.match_substring_regex(lines.take(pa.array(short)), FURNITURE).to_numpy(zero_copy_only=False)
    boilerplate = repeats | furniture | (3 * totals(stuck, in_line) > size)

    failed = [(size > 0) & rule for rule in (punctuation, navigation, boilerplate)]
    stays = ~np.any(failed, axis=0)
    n_words = np.diff(words_of)
    lost = totals(np.where(stays, 0, size), lines_of) / np.maximum(n_words, 1)
    upto = pa.array(np.append(0, np.cumsum(stays))[lines_of], pa.int32())
    cleaned = pc.binary_join(pa.ListArray.from_arrays(upto, lines.filter(pa.array(stays)).cast(pa.string())), "\n")
    letters = ((data & 0xC0) != 0x80) & ~SPACE[data]
    counts = [
        n_words,
        totals(letters, offsets),
        totals(SYMBOL[data], offsets),
        totals(repeats, lines_of),
        totals(repeated_words(ids, np.repeat(np.arange(len(texts)), n_words)), words_of),
        *(totals(rule, lines_of) for rule in failed),
    ]
    return [*(pa.array(c, pa.int64()) for c in counts), pa.array(lost), cleaned]


def clean_lines(documents: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Remove the lines of every whole text that are no prose, and say how much of it went.

    A line with words fails for its

    * punctuation: no sentence ends in it, or marks as in ``word***`` follow over a fifth of its words;
    * navigation: at least three separators such as ``|`` stand between entries of a few words;
    * boilerplate: it repeats an earlier line, mostly repeats the word before, or is a short line with a phrase
      of page furniture.

    Returns ``columns`` (default: all) with the lines that failed each rule (``RULES``), ``lost``, the share of the words
    that went with them, the text that stays (``cleaned``), and counts over the whole text: words, their characters,
    symbols ``#*$%&|<>``, lines equal to an earlier one, and words in runs of three that occur twice.  New columns replace
    input columns of the same name.  Null texts count as empty, and rows that occur twice come out twice.
    """

    def inspected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in by_bytes(batch["text"]):
                yield pa.RecordBatch.from_arrays([batch["row"].slice(at, len(texts)), *inspect(texts)], ["row", *NEW])
                at += len(texts)

    rows = documents.select(packed(documents, columns).alias("row"), "text")
    schema = rows.select("row").schema
    for name in (*COUNTS, *RULES):
        schema = schema.add(name, "long")
    return unpacked(rows.mapInArrow(inspected, schema.add("lost", "double").add("cleaned", "string")), "row", NEW)


def clean_documents(spark: SparkSession, folder: str, most_lost: float = 0.3) -> DataFrame:
    """Counts over every document, and whether it stays.

    Documents go that have fewer than 50 words, repeat over half of them, or lose over ``most_lost`` of them with their
    bad lines.
    """
    counted = clean_lines(read_table(spark, folder, "documents"), columns=["doc_id"]).drop("cleaned")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("lost") <= most_lost))
