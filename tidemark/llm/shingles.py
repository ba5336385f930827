"""Word shingles of texts as columns of hashes, in built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDTH = 5


def once(value: Column, body) -> Column:
    """``body`` applied to ``value``, which is computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def word_list(text: Column) -> Column:
    """A text's words in lower case: runs of letters and digits."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def shingles(text: Column, width: int = WIDTH) -> Column:
    """Hashes of a text's runs of ``width`` words, in order.

    Words are runs of letters and digits; case and punctuation do not count.  Null texts and
    texts with fewer words have no shingles.
    """
    hashes = F.transform(word_list(text), lambda word: F.xxhash64(word))
    return once(
        hashes,
        lambda h: F.when(
            F.size(h) >= width,
            F.transform(
                F.sequence(F.lit(0), F.greatest(F.size(h) - width, F.lit(0))),
                lambda at: F.xxhash64(*(F.get(h, at + k) for k in range(width))),
            ),
        ).otherwise(F.array().cast("array<bigint>")),
    )


def text_key(text: Column) -> Column:
    """A key that equal texts share and, but for a chance below one in 10^15 a pair, no others."""
    return F.xxhash64(text, F.octet_length(text))
