"""A click whose ``ts`` is far too large for an instant stops no job and moves no watermark.

Rows here are made up for the tests.
"""

from __future__ import annotations

import pytest

from tidemark import reports
from tidemark.streaming import replay

from .tables import record, write_lines, write_records

T = 1709505251776
FAR = T * 1_000_000  # nanoseconds where milliseconds belong


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = str(tmp_path_factory.mktemp("far"))
    clicks = [(T, "a"), (FAR, "b"), (T + 1, "a")]
    write_records(path, [
        record(user, {"id": user, "time": "2024-03-03 22:34:11.7", "ts": ts, "url": "/"}, n, T + n)
        for n, (ts, user) in enumerate(clicks)
    ])
    write_lines(path, "click_lines", [(n, f"{user},/,{ts}") for n, (ts, user) in enumerate(clicks)])
    return path


def test_listings_keep_the_click_without_an_instant(spark, folder):
    for job in (reports.table_scan, reports.json_stream_table):
        assert {r["ts"]: r["time_ltz"] is None for r in job(spark, folder).collect()} == {T: False, T + 1: False, FAR: True}
    assert {r["dt"] for r in reports.day_bucket(spark, folder).collect()} == {"20240303", None}
    assert {r["event_time"] is None for r in reports.event_time(spark, folder).collect()} == {True, False}


def test_windowed_sql_leaves_the_click_out(spark, folder):
    for job in (reports.sql_window_counts, replay.click_sql_job):
        assert [(r["id"], r["cnt"]) for r in job(spark, folder).collect()] == [("a", 2)]


def test_archive_files_the_message_without_a_day(spark, folder):
    assert sorted(str(r["dt"]) for r in replay.raw_click_archive_job(spark, folder).collect()) == ["20240303", "20240303", "None"]


@pytest.mark.parametrize("job", [
    reports.daily_pv_uv, reports.daily_top_users, reports.time_mismatch_report, reports.format_time, reports.hourly_pv_uv,
    replay.windowed_sql_stream, replay.window_top_users_stream,
])
def test_job_runs(spark, folder, job):
    job(spark, folder).collect()
