"""Line-first cleaning against a plain version, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from tidemark.llm.line_rules import COUNTS, FURNITURE, RULES, clean_documents, clean_lines, inspect

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = "The river rose slowly over the old stone bridge that night, and nobody in the small town slept."
LINES = [
    PROSE,
    PROSE.replace("river", "water").replace("town", "village"),
    "Home | Shop | News | About us | Contact.",
    "We use cookies to improve this page.",
    "Buy*** now&&& or### never%%% again.",
    "no end here",
    "so so so so so so on.",
    "Große Flüße — 中文。",
    "",
    "  \t ",
    "one\x0btwo\x0cthree\rfour.",
]


def plainly(text: str | None) -> dict:
    """The same verdicts, one line at a time."""
    lines, words = (text or "").split("\n"), WORD.findall(text or "")
    runs = Counter(zip(words, words[1:], words[2:], strict=False))
    again = {k + j for k in range(len(words) - 2) if runs[tuple(words[k : k + 3])] > 1 for j in range(3)}
    seen, kept, lost, failed, repeats = set(), [], 0, Counter(), 0
    for line in lines:
        inside = WORD.findall(line)
        ends = sum(bool(re.search(r"""[.!?…:;。！？]["')\]»”’]*\Z""", w)) for w in inside)
        marks = sum(bool(re.search(r"[#*$%&|<>!?=~^]{2,}\Z", w)) for w in inside)
        entries = sum(w in ("|", "/", ">", "»", "›", "•", "·", "-", "::") for w in inside)
        stuck = sum(a == b for a, b in zip(inside, inside[1:], strict=False))
        repeats += bool(inside) and line in seen
        short = 0 < len(inside) <= 15 and re.search(FURNITURE, line)
        rules = (ends == 0 or 5 * marks > len(inside), entries >= 3 and len(inside) <= 5 * entries, line in seen or short or 3 * stuck > len(inside))
        seen.add(line)
        if inside and any(rules):
            failed.update(name for name, rule in zip(RULES, rules, strict=True) if rule)
            lost += len(inside)
        else:
            kept.append(line)
    counts = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeats, len(again))
    return dict(zip(COUNTS, counts, strict=True)) | {r: failed[r] for r in RULES} | {"lost": lost / max(1, len(words)), "cleaned": "\n".join(kept)}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(9)
    mixed = ["\n".join(rng.choice(LINES) for _ in range(rng.randrange(1, 9))) for _ in range(300)]
    return [None, "", "\n", "a", "\n\na.\n", "a b a b a b a b.", *mixed, None, "", " ".join([PROSE] * 5000)]


def test_every_line_is_judged_alike(spark, texts):
    table = spark.createDataFrame([(n, t, "clash", "clash") for n, t in enumerate(texts)], "doc_id bigint, text string, lost string, row string")
    got = {r["doc_id"]: r.asDict() for r in clean_lines(table.union(table.limit(0))).collect()}
    for n, text in enumerate(texts):
        assert got[n] == {"doc_id": n, "text": text, "row": "clash"} | plainly(text), text
    assert clean_lines(table.limit(0)).count() == 0
    assert clean_lines(table.limit(3).union(table.limit(3))).count() == 6


def test_results_do_not_depend_on_the_batch(texts):
    whole = pa.RecordBatch.from_arrays(inspect(pa.array(texts)), [str(k) for k in range(10)]).to_pylist()
    single = [pa.RecordBatch.from_arrays(inspect(pa.array([t], pa.string())), [str(k) for k in range(10)]).to_pylist()[0] for t in texts]
    assert whole == single


def test_documents_that_stay(spark, tmp_path):
    """Made-up texts around each limit: words, repeats and what the bad lines take with them."""
    names = [f"word{n}" for n in range(200)]
    menu = " | ".join(names[100:122]) + " |."
    stored = {
        0: " ".join(names[:50]) + ".",
        1: " ".join(names[:49]) + ".",
        2: " ".join(names[:52]) + ".\n" + menu,  # 45 of 97 words go
        3: " ".join(names[:180]) + ".\n" + menu,  # 45 of 225 words go
        4: " ".join(names[:30] * 2) + ".",
        5: None,
    }
    spark.createDataFrame(list(stored.items()), "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: (r["base_failed"], r["kept"]) for r in clean_documents(spark, str(tmp_path)).collect()}
    assert got == {0: (False, True), 1: (True, False), 2: (False, False), 3: (False, True), 4: (True, False), 5: (True, False)}
