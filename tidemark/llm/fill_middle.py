"""Rearrange documents so that a model learns to fill in a missing middle."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.shingles import once
from tidemark.llm.tables import packed, unpacked
from tidemark.sources.tables import read_table

NEW = ("n", "form", "prefix_chars", "middle_chars", "output")
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

UNITS = regex.compile(r"([A-Za-z]+|[^A-Za-z])*")
_OTHER = regex.compile(r"[^A-Za-z]")
_PIECE = 500_000  # characters matched at once; the match keeps a few hundred bytes for each unit


def unit_ends(text: str) -> np.ndarray:
    """Where each unit of a text ends: a unit is a run of the letters A-Z, or any other character.

    One match captures every repetition of the unit.  A longer text is matched in pieces that end with a
    character other than those letters, where a unit always ends.
    """
    ends, at = [np.zeros(0, dtype=np.int64)], 0
    while at < len(text):
        cut = _OTHER.search(text, at + _PIECE)
        upto = cut.end() if cut else len(text)
        ends.append(np.array(UNITS.fullmatch(text, at, upto).ends(1), dtype=np.int64))
        at = upto
    return np.concatenate(ends)


def _cuts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.zeros((3, len(batch)), dtype=np.int64)
        draws = zip(batch["text"], batch["one"].to_pylist(), batch["other"].to_pylist(), strict=True)
        for row, (text, one, other) in enumerate(draws):
            ends = unit_ends(text.as_py())
            places = np.append(0, ends)[[one % (len(ends) + 1), other % (len(ends) + 1)]]
            found[:, row] = len(ends), places.min(), places.max()
        columns = [batch["row"], batch["text"], batch["draw"], *map(pa.array, found)]
        yield pa.RecordBatch.from_arrays(columns, ["row", "text", "draw", "n", "first", "second"])


def _number(digest: Column, nth: int) -> Column:
    """The ``nth`` group of eight hexadecimal digits as a number."""
    return F.conv(F.substring(digest, 8 * nth + 1, 8), 16, 10).cast("long")


def fill_in_middle(
    documents: DataFrame, rate: int = 90, suffix_first: int = 20, seed: int = 1, columns: Sequence[str] | None = None
) -> DataFrame:
    """Cut every whole text at two places and move its middle to the end.

    The places lie between units (see ``unit_ends``) and are drawn, like the form, from a hash of ``seed`` and
    ``doc_id``, so reruns agree.  ``rate`` percent of the texts are rearranged, and of those
    ``suffix_first`` percent begin with the suffix:

    * ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
    * ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle
    * ``plain``: the text as it is; also every empty text and every text that holds one of the marks

    Returns ``columns`` (default: all) with the number of units ``n``, ``form``, the characters in prefix and middle
    (null for plain texts) and ``output``; these replace input columns of the same name.  Null texts count
    as empty, rows that occur twice come out twice, and rows without ``doc_id`` all draw the same numbers.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    rows = documents.select(
        packed(documents, columns).alias("row"),
        F.coalesce("text", F.lit("")).alias("text"),
        digest.alias("draw"),
        _number(digest, 0).alias("one"),
        _number(digest, 1).alias("other"),
    )
    schema = rows.drop("one", "other").schema.add("n", "long").add("first", "long").add("second", "long")
    marked = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    form = (
        F.when((F.col("text") == "") | marked | (_number(F.col("draw"), 2) % 100 >= rate), "plain")
        .when(_number(F.col("draw"), 3) % 100 < suffix_first, "spm")
        .otherwise("psm")
    )
    cut = rows.mapInArrow(_cuts, schema).withColumn("form", form)
    before = F.expr("substring(text, 1, int(first))")
    between = F.expr("substring(text, int(first) + 1, int(second - first))")
    after = F.expr("substring(text, int(second) + 1)")
    output = (
        F.when(F.col("form") == "plain", F.col("text"))
        .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), before, F.lit(SUFFIX), after, F.lit(MIDDLE), between))
        .otherwise(F.concat(F.lit(SUFFIX), after, F.lit(PREFIX), before, F.lit(MIDDLE), between))
    )
    moved = F.col("form") != "plain"
    done = cut.select(
        "row",
        "n",
        "form",
        F.when(moved, F.col("first")).alias("prefix_chars"),
        F.when(moved, F.col("second") - F.col("first")).alias("middle_chars"),
        output.alias("output"),
    )
    return unpacked(done, "row", NEW)


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return F.when(form == "plain", output).otherwise(
        once(
            parts,
            lambda part: F.when(form == "psm", F.concat(part[1], part[3], part[2])).otherwise(F.concat(part[2], part[3], part[1])),
        )
    )


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is rearranged, with digests of the output and of the text restored from it."""
    moved = fill_in_middle(read_table(spark, folder, "documents"), columns=["doc_id"])
    return moved.select(
        "doc_id",
        *NEW[:-1],
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
