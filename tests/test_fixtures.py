"""Hand-built inputs on the exact window, lateness and parsing boundaries.

All rows here are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidemark import reports
from tidemark.functions.clicks import decode_click, page, product_id
from tidemark.functions.lines import parse_line
from tidemark.functions.times import format_time
from tidemark.functions.words import tokens

from .tables import record, write_lines, write_records

BASE = 1704067200000  # 2024-01-01 00:00:00 UTC

CLICKS = [
    ("karl", "/main", 0, "2024-01-01 00:00:00.0"),
    ("karl", "/prod?id=1", 500, "2024-01-01 00:00:00.5"),
    ("karl", "/prod?id=20", 1000, "2024-01-01 00:00:01.0"),
    ("lena", "/prod?id=455", 2120, "2024-01-01 00:00:02.12"),
    ("lena", "/main", 3000, "2024-01-01 00:00:03.0"),
    ("ana", "/news", 4007, "2024-01-01 00:00:04.007"),
    ("ivo", "/basket", 9999, "2024-01-01 00:00:09.999"),
    ("ana", "/faq", 10000, "2024-01-01 00:00:10.0"),
    ("ana", "/faq", 10500, "2024-01-01 00:00:10.5"),
    ("lena", "/main", 86400000, "2024-01-02 00:00:00.0"),
]


@pytest.fixture(scope="module")
def click_folder(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("clicks"))
    rows = [
        record(i, {"id": i, "time": t, "ts": BASE + off, "url": u}, offset=n, t_ms=BASE + off)
        for n, (i, u, off, t) in enumerate(CLICKS)
    ]
    rows.append(dict(rows[0]))  # the same record read twice
    rows.append(record("karl", {"id": "karl", "time": "x", "ts": BASE, "url": "/main"}, offset=99, t_ms=BASE))
    rows.append(record("karl", "{bad", offset=100, t_ms=BASE))
    rows.append(record(None, None, offset=101, t_ms=BASE))
    write_records(folder, rows)
    return folder


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_page_view_cascade(spark, click_folder):
    w0, w1, w2 = BASE, BASE + 10000, BASE + 86400000
    users = _rows(reports.user_views(spark, click_folder), "window_start", "id", "cnt")
    assert users == sorted([(w0, "karl", 4), (w0, "lena", 2), (w0, "ana", 1), (w0, "ivo", 1), (w1, "ana", 2), (w2, "lena", 1)])
    pages = dict(((r[0], r[1]), r[2]) for r in _rows(reports.page_views(spark, click_folder), "window_start", "page", "cnt"))
    assert pages[(w0, "/prod")] == 3 and pages[(w0, "/main")] == 3
    pv = _rows(reports.site_pv(spark, click_folder), "window_start", "cnt")
    uv = _rows(reports.site_uv(spark, click_folder), "window_start", "cnt")
    assert pv == [(w0, 8), (w1, 2), (w2, 1)]
    assert uv == [(w0, 4), (w1, 1), (w2, 1)]


def test_top_users_break_ties_by_id(spark, click_folder):
    top = _rows(reports.window_top_users(spark, click_folder), "window_start", "rn", "id", "cnt")
    assert [r[2] for r in top if r[0] == BASE] == ["karl", "lena", "ana"]


def test_quarantine_reasons(spark, click_folder):
    bad = _rows(reports.bad_click_quarantine(spark, click_folder), "offset", "reason")
    assert bad == [(100, "not_json"), (101, "null")]


def test_time_mismatch(spark, click_folder):
    rows = _rows(reports.time_mismatch_report(spark, click_folder), "offset", "time", "expected")
    assert rows == [(99, "x", "2024-01-01 00:00:00.0")]


LATE_LINES = [
    (1, "ana,/main,1000"), (2, "wu,/news,2000"), (3, "ana,/faq,9999"), (4, "ana,/main,12999"),
    (5, "ana,/main,3000"), (6, "ana,/main,13000"), (7, "wu,/faq,5000"), (8, "ivo,/main,6000"),
    (9, "ana,/main,14999"), (10, "ana,/faq,4000"), (11, "ana,/main,15000"), (12, "wu,/main,7000"),
    (13, "ana,/main,10000"), (14, "wangwu,/x"), (15, "wangwu,/x,1.0"),
]


@pytest.fixture(scope="module")
def late_folder(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("late"))
    write_lines(folder, "click_lines", LATE_LINES)
    return folder


def test_lateness_classes(spark, late_folder):
    classes = dict(_rows(reports.lateness_classes(spark, late_folder), "seq", "class"))
    assert classes[7] == classes[8] == classes[10] == "allowed_late"
    assert classes[12] == "too_late"
    assert all(classes[s] == "on_time" for s in (1, 2, 3, 4, 5, 6, 9, 11, 13))
    assert 14 not in classes and 15 not in classes


def test_firings(spark, late_folder):
    fired = _rows(reports.allowed_lateness(spark, late_folder), "window_start", "id", "cnt", "firing")
    assert fired == sorted([(0, "ana", 3, 1), (0, "wu", 1, 1), (0, "wu", 2, 2), (0, "ivo", 1, 1), (0, "ana", 4, 2),
                            (10000, "ana", 5, 1)])


def test_late_and_watched_outputs(spark, late_folder):
    assert _rows(reports.late_events(spark, late_folder), "seq", "window_start") == [(12, 0)]
    warn = _rows(reports.watchlist_events(spark, late_folder), "firing", "seq")
    assert warn == [(1, 2), (2, 2), (2, 7)]


def test_late_click_job_labels(spark, late_folder):
    out = reports.late_click_job(spark, late_folder).collect()
    by = {}
    for r in out:
        by.setdefault(r["output"], []).append(r)
    assert len(by["result"]) == 6 and all(r["seq"] is None for r in by["result"])
    assert [r["seq"] for r in by["late"]] == [12] and by["late"][0]["cnt"] is None
    assert sorted((r["firing"], r["seq"]) for r in by["warn"]) == [(1, 2), (2, 2), (2, 7)]


def test_window_report_drops_closed_windows(spark, late_folder):
    rows = _rows(reports.window_report(spark, late_folder), "window_start", "id", "cnt")
    assert rows == [(0, "ana", 3), (0, "wu", 1), (10000, "ana", 5)]


def test_tokenizer_edges(spark):
    # Made-up text covering apostrophes, hyphens, accents, CJK, punctuation and no-break space.
    df = spark.createDataFrame([("don't Don't a-b x_1 café 学习 !!!",), ("a\x0bb c d",)], "line string")
    got = [r[0] for r in df.select(tokens(F.col("line"))).collect()]
    assert got == [["dont", "Dont", "ab", "x_1", "caf"], ["a", "b", "cd"]]


def test_word_count_sentences(spark, tmp_path):
    write_lines(str(tmp_path), "text_lines", [(1, "the river is wide."), (2, "wide is the old river."),
                                                (3, "we walk near trees and watch birds.")])
    counts = dict(_rows(reports.word_count(spark, str(tmp_path)), "word", "cnt"))
    assert counts["river"] == counts["the"] == 2 and sum(counts.values()) == 16 and len(counts) == 12


def test_json_edges(spark):
    values = ['{"id":"a","url":"/x","ts":1,"z":2}', '{"id":7,"url":"/x","ts":"12"}', '{"id":"a"}', "{bad", "",
              '{"id":"a","url":"/x","ts":1.5}', '{"id":true,"url":"/x","ts":1}', '{"id":"a","url":5,"ts":1}',
              '{"id":"a","url":"/x","ts":"-5"}', '{"id":"a","url":"/x","ts":99999999999999999999}']
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [tuple(r) for r in df.select(decode_click(F.col("v").cast("binary")).alias("c")).select("c.id", "c.ts", "c.time").collect()]
    assert got[0] == ("a", 1, None) and got[1] == ("7", 12, None)
    assert all(g == (None, None, None) for g in got[2:])


def test_text_after_the_message_and_long_ids(spark):
    values = ['{"id":"a","url":"/x","ts":1} more', '{"id":99999999999999999999,"url":"/x","ts":1}', '{"id":12.0,"url":"/x","ts":1}']
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(decode_click(F.col("v").cast("binary")).alias("c")).select("c.id").collect()]
    assert got == [None, "99999999999999999999", None]


def test_line_edges(spark):
    lines = ["a,/x,1,extra", "a,/x", "a,/x,1.0", "a,/x, 12", "a,/x,1\r", "", "a,/x,-7", "a,/x,99999999999999999999"]
    df = spark.createDataFrame([(l,) for l in lines], "l string")
    got = [tuple(r) for r in df.select(parse_line(F.col("l")).alias("p")).select("p.id", "p.ts", "p.reason").collect()]
    assert got == [("a", 1, None), (None, None, "fields"), (None, None, "ts"), (None, None, "ts"), (None, None, "ts"),
                   (None, None, "fields"), ("a", -7, None), (None, None, "ts")]


def test_url_functions(spark):
    urls = ["/a?b?c", "/a#f", "?a", "?", None, "/prod?ref=x&id=42", "prod?id=7", "/prod?id=", "/PROD?id=1"]
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    got = [tuple(r) for r in df.select(page(F.col("u")), product_id(F.col("u"))).collect()]
    assert [g[0] for g in got] == ["/a", "/a#f", "", "", None, "/prod", "prod", "/prod", "/PROD"]
    assert [g[1] for g in got] == [None, None, None, None, None, 42, 7, None, None]


def test_format_time(spark):
    df = spark.createDataFrame([(BASE,), (BASE + 2120,), (BASE + 500,), (-1,)], "ts long")
    got = [r[0] for r in df.select(format_time(F.col("ts"))).collect()]
    assert got == ["2024-01-01 00:00:00.0", "2024-01-01 00:00:02.12", "2024-01-01 00:00:00.5", "1969-12-31 23:59:59.999"]
