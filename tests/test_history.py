"""The click history holds each click once, whatever is merged again; the messages are made up for the test."""

from __future__ import annotations

import json

import pytest

from tidemark.sinks import history


def message(user, url="/a?b", ts=1_709_505_251_120):
    return json.dumps({"id": user, "url": url, "ts": ts})


def table(spark, *values):
    return spark.createDataFrame([(value,) for value in values], "value string")


def contents(spark, root):
    clicks = sorted(tuple(r) for r in history.read_history(spark, root).collect())
    invalid = sorted((bytes(r.value or b"-"), r.reason) for r in history.read_invalid(spark, root).collect())
    return clicks, invalid


def test_merging_again_adds_no_row(spark, tmp_path):
    root = f"{tmp_path}/history"
    first = table(spark, message("a"), message("a"), message("b", ts="7"), "junk", None, message("c", ts=10**18))
    history.merge_messages(spark, root, first)
    want = (
        [("a", "/a?b", "/a", 1_709_505_251_120, "2024-03-03 22:34:11.12", "20240303"), ("b", "/a?b", "/a", 7, "1970-01-01 00:00:00.007", "19700101")],
        sorted([(b"junk", "not_json"), (b"-", "null"), (message("c", ts=10**18).encode(), "ts")]),
    )
    assert contents(spark, root) == want
    history.merge_messages(spark, root, first)
    assert contents(spark, root) == want
    history.merge_messages(spark, root, table(spark, message("a"), message("A"), "junk"))
    clicks, invalid = contents(spark, root)
    assert [c[0] for c in clicks] == ["A", "a", "b"] and invalid == want[1]


def test_a_run_that_stopped_is_repeated(spark, tmp_path, monkeypatch):
    root = f"{tmp_path}/history"
    history.merge_messages(spark, root, table(spark, message("a")))

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(history, "read_invalid", stop)  # the clicks are written by then
        history.merge_messages(spark, root, table(spark, message("b"), "junk"))
    history.merge_messages(spark, root, table(spark, message("b"), "junk"))
    assert [len(part) for part in contents(spark, root)] == [2, 1]
