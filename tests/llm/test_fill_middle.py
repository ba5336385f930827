"""Fill-in-the-middle texts against a plain version, on made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidemark.llm import fill_middle
from tidemark.llm.fill_middle import fill_in_middle, rearranged_documents, restored


def plainly(doc_id, text):
    """The same rearrangement, written out for one text."""
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.DOTALL)
    draw = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(draw[k : k + 8], 16) for k in (0, 8, 16, 24)]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    form = "spm" if h[3] % 100 < 20 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), form, len(prefix), len(middle), output


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    parts = ["word", "A", "é", " ", "\n", "\r", "中", "😀", "<", "P>", "S", "1", "\x00", " ", "<<S", ">"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(400)]
    texts += [None, "", " ", "a", "a<P>b", "<M>", "x" * 300_000, "ab " * 100_000, "中" * 50_000]
    return [(n, text, "clash", "clash") for n, text in enumerate(texts)] + [(None, "no id", "", ""), (7, "same id", "", ""), (7, "same id", "", "")]


def test_every_text_is_cut_as_told_and_comes_back(spark, rows, monkeypatch):
    monkeypatch.setattr(fill_middle, "_PIECE", 1000)
    table = spark.createDataFrame(rows, "doc_id bigint, text string, output string, row string")
    back = restored(F.col("output"), F.col("form"))
    got = fill_in_middle(table).withColumn("back", back).collect()
    names = ("doc_id", "n", "form", "prefix_chars", "middle_chars", "output")
    assert Counter(tuple(r[name] for name in names) for r in got) == Counter((doc_id, *plainly(doc_id, text)) for doc_id, text, *_ in rows)
    assert all(r["back"] == (r["text"] or "") for r in got) and {r["form"] for r in got} == {"plain", "psm", "spm"}
    assert all(r["row"] in ("clash", "") for r in got)
    assert fill_in_middle(table.limit(0)).count() == 0


def test_digests_of_stored_documents(spark, rows, tmp_path):
    spark.createDataFrame([r[:2] for r in rows], "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {tuple(r) for r in rearranged_documents(spark, str(tmp_path)).collect()}
    plain = [(doc_id, text or "", plainly(doc_id, text)) for doc_id, text, *_ in rows]
    assert got == {(doc_id, *p[:4], sha(p[4]), sha(text)) for doc_id, text, p in plain}
