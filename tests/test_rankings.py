"""Changes of a ranking, written over several micro-batches with a stop in between, equal their plain-SQL statement."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from tidemark import sql
from tidemark.sources import topics
from tidemark.streaming.rankings import CHANGES, top_users_changelog_job

from .compare import diff, duck_rows
from .tables import record, write_records

BUSY = 1_709_510_400_000


def test_changes_across_batches_and_a_restart(spark, tmp_path):
    """Made-up clicks: many users in few windows, some clicks late, some records read twice."""
    names = ["a", "b", "B", "é", "中", "c", "d"]
    rows = []
    for n in range(600):
        user = names[(n * n + n // 7) % len(names)]
        late = 10_000 * (n % 11) if n % 5 == 0 else 0
        rows.append(record(user, {"id": user, "url": "/", "ts": BUSY + n * 500 - late}, n, BUSY + n * 500))
    rows += rows[100:103] + [record("a", "broken", 600, BUSY)]
    whole, folder, run = str(tmp_path / "whole"), str(tmp_path / "topic"), str(tmp_path / "run")
    write_records(whole, rows)
    parts = [rows[:250], rows[250:420], rows[420:]]

    def arrive(nth, close):
        write_records(folder, parts[nth], f"click_records-{nth}")
        os.utime(os.path.join(folder, f"click_records-{nth}.parquet"), (1_700_000_000 + nth * 60,) * 2)
        stream = topics.envelope_stream(spark, folder, files_per_trigger=1)
        return top_users_changelog_job(spark, stream, run, delay="90 seconds", close=close)

    arrive(0, False)
    early = arrive(1, False).count()
    result = arrive(2, True)
    assert 0 < early < result.count()
    problem = diff(result.collect(), duck_rows(whole, sql.statement("top_users_changelog")))
    assert not problem, problem

    top: dict[tuple, tuple] = {}  # applied in order, the changes leave the final ranking
    for r in sorted(result.collect(), key=lambda r: (r["minute"], r["op"] != "-U")):
        place = (r["window_start"], r["rn"])
        if r["op"] == "-U":
            assert top.pop(place) == (r["id"], r["cnt"])
        else:
            assert place not in top
            top[place] = (r["id"], r["cnt"])
    counts: dict[int, dict[str, int]] = {}
    for row in pq.read_table(f"{whole}/click_records.parquet").slice(0, 600).to_pylist():
        n = row["offset"]
        window = (BUSY + n * 500 - (10_000 * (n % 11) if n % 5 == 0 else 0)) // 10_000 * 10_000
        users = counts.setdefault(window, {})
        users[row["key"].decode()] = users.get(row["key"].decode(), 0) + 1
    want = {(w, rn): pair for w, users in counts.items() for rn, pair in enumerate(sorted(users.items(), key=lambda u: (-u[1], u[0]))[:3], 1)}
    assert top == want
    assert spark.read.schema(CHANGES).parquet(f"{run}/out").count() == result.count()
