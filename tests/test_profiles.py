"""Profiles follow the topic over several batches; the records are made up for the test."""

from __future__ import annotations

import os

from tidemark import sql
from tidemark.sources import topics
from tidemark.streaming.profiles import CHANGES, _applied, current_profiles, user_profiles_job

from .compare import diff, duck_rows
from .tables import record, write_records


def test_profiles_over_batches_and_restarts(spark, tmp_path):
    def click(user, url, ts):
        return (user, {"id": "x", "url": url, "ts": ts})

    batches = [
        [click("a", "/1?q", 5), click("b", "/1", 1), click("a", "/2", 5), ("c", None), click("c", "/c", 9), click("d", "/d", 1)],
        [("a", "broken"), click("a", "/3", 4), ("b", None), click(None, "/", 1), ("d", None), click("d", "/new", 8), click("d", "/old", 2)],
        [click("b", "/back", 3), ("c", None), ("e", None), click("d", "/x", 8)],
    ]
    whole, folder, run = (str(tmp_path / name) for name in ("whole", "topic", "run"))
    rows = []
    for nth, batch in enumerate(batches):
        part = [record(user, value, len(rows) + k, 1000 * (len(rows) + k)) for k, (user, value) in enumerate(batch)]
        write_records(folder, part[:2] + part, f"click_records-{nth}")
        os.utime(os.path.join(folder, f"click_records-{nth}.parquet"), (1_700_000_000 + nth * 60,) * 2)
        rows += part
        got = user_profiles_job(spark, topics.envelope_stream(spark, folder, files_per_trigger=1), run)
    write_records(whole, rows)
    assert {r["user_id"]: tuple(r)[1:] for r in got.collect()} == {"a": (3, 4, 5, "/2"), "b": (1, 3, 3, "/back"), "d": (3, 2, 8, "/x")}
    problem = diff(got.collect(), duck_rows(whole, sql.statement("user_profiles")))
    assert not problem, problem


def test_odd_records_and_plans(spark, tmp_path):
    """Copies, null keys and values, times that tie over topics and bytes that are no text; all made up for the test."""
    click = {"id": "x", "url": "/p?q", "ts": 5}
    rows = [
        record("a", click, 0, 10), record("a", None, 0, 10, topic="other"), record("b", None, 1, 10), record("b", click, 2, 10),
        record("b", {**click, "url": "?"}, 3, 9), record("c", b"\xff", 4, 9), record("c", "null", 5, 9), record(None, None, 6, 9),
        record(None, click, 7, 9), record("", click, 8, 9), record("d", {**click, "url": None}, 9, 9), record("d", {**click, "ts": "07"}, 10, 9),
    ]
    write_records(str(tmp_path), rows * 2)
    got = user_profiles_job(spark, topics.envelope_stream(spark, str(tmp_path)))
    assert sorted(map(tuple, got.collect())) == [("", 1, 5, 5, "/p"), ("b", 1, 5, 5, "/p"), ("d", 1, 7, 7, "/p")]
    records = spark.read.parquet(str(tmp_path / "click_records.parquet")).distinct()
    plan = _applied(records)._jdf.queryExecution().optimizedPlan().toString()
    assert "parseJson" in plan and not any("parseJson" in line for line in plan.splitlines() if "Aggregate" in line)
    changes = spark.createDataFrame([], f"{CHANGES}, batch_id bigint")
    assert current_profiles(changes)._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1
