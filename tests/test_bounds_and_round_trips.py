"""Approximate reports stay within their error bounds; encoders round-trip exactly."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tidemark import reports
from tidemark.streaming import replay


@pytest.fixture(scope="module", params=["odd", "mid"])
def folder(request, odd_dir, mid_dir):
    return odd_dir if request.param == "odd" else mid_dir


def _within(estimate, exact):
    if exact < 20:
        return abs(estimate - exact) <= 1
    return abs(estimate - exact) <= 0.05 * exact


def test_approx_site_uv(spark, folder):
    exact = {r["window_start"]: (r["pv"], r["uv"]) for r in reports.hourly_pv_uv(spark, folder).collect()}
    got = {r["window_start"]: (r["pv"], r["uv"]) for r in reports.approx_site_uv(spark, folder).collect()}
    assert set(got) == set(exact)
    for w, (pv, uv) in got.items():
        assert pv == exact[w][0] and _within(uv, exact[w][1])


def test_approx_page_uv(spark, folder):
    exact = {(r["window_start"], r["page"]): (r["views"], r["users"])
             for r in reports.page_unique_visitors(spark, folder).collect()}
    got = {(r["window_start"], r["page"]): (r["views"], r["users"]) for r in reports.approx_page_uv(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, (views, users) in got.items():
        assert views == exact[k][0] and _within(users, exact[k][1])


def test_approx_top_words(spark, folder):
    exact = {r["word"]: r["cnt"] for r in reports.word_count(spark, folder).collect()}
    n = sum(exact.values())
    got = {r["word"]: r["cnt"] for r in reports.approx_top_words(spark, folder).collect()}
    assert {w for w, c in exact.items() if c >= 0.001 * n} <= set(got)
    for w, c in got.items():
        assert exact[w] >= 0.0005 * n
        assert exact[w] <= c <= exact[w] + 0.0001 * n


def test_approx_event_lag_quantiles(spark, folder):
    rows = reports.approx_event_lag_quantiles(spark, folder).collect()
    clicks = reports.json_stream_table(spark, folder)
    records = reports.click_dedup(spark, folder).select("partition", "offset", F.unix_millis("timestamp").alias("t"))
    lags = sorted(r[0] for r in clicks.join(records, ["partition", "offset"]).select(F.col("t") - F.col("ts")).collect())
    n = len(lags)
    assert [r["q"] for r in rows] == [0.5, 0.9, 0.99, 0.999]
    for r in rows:
        low = sum(1 for x in lags if x < r["lag_ms"])
        high = sum(1 for x in lags if x <= r["lag_ms"])
        target = r["q"] * n
        assert low - 0.001 * n <= target <= high + 0.001 * n


def test_encode_json_round_trip(spark, folder):
    encoded = {(r["partition"], r["offset"]): r["json"] for r in reports.encode_json_clicks(spark, folder).collect()}
    clicks = {(r["partition"], r["offset"]): r for r in reports.json_stream_table(spark, folder).collect()}
    assert set(encoded) == set(clicks)
    for k, text in encoded.items():
        back = json.loads(text)
        c = clicks[k]
        assert list(back) == [x for x in ("id", "time", "ts", "url") if not (x == "time" and c["time"] is None)]
        assert (back["id"], back["url"], back.get("time"), back["ts"]) == (c["id"], c["url"], c["time"], c["ts"])
        assert ": " not in text and ", " not in text.replace('", "', "")


def test_topic_publish_round_trip(spark, folder):
    published = replay.topic_publish(spark, folder).collect()
    good = reports.format_time(spark, folder).join(reports.parse_csv_clicks(spark, folder).where("not bad"), ["seq", "ts"])
    want = sorted((r["id"], r["id"], r["time"], r["ts"], r["url"]) for r in good.collect())
    got = sorted((r["key"], *(json.loads(r["value"])[k] for k in ("id", "time", "ts", "url"))) for r in published)
    assert got == want
    assert all(list(json.loads(r["value"])) == ["id", "time", "ts", "url"] for r in published)
