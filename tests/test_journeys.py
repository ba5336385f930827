"""Sessions, funnels and searches at their edges; all clicks here are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidemark.functions.clicks import form_text
from tidemark.operators import journeys

HALF_HOUR = 1_800_000


def click_table(spark, rows):
    rows = [("clicks", 0, nth, user, url, ts) for nth, (user, url, ts) in enumerate(rows)]
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, id string, url string, ts bigint")


def test_a_pause_of_exactly_the_gap_continues_a_session(spark):
    clicks = click_table(spark, [
        ("a", "/one?x", 5), ("a", "/two", 5 + HALF_HOUR), ("a", "/three", 6 + 2 * HALF_HOUR), ("A", "/one", 7),
    ])
    got = {tuple(r) for r in journeys.sessions(clicks).collect()}
    assert got == {
        ("a", 5, 5 + HALF_HOUR, HALF_HOUR, 2, "/one", "/two"),
        ("a", 6 + 2 * HALF_HOUR, 6 + 2 * HALF_HOUR, 0, 1, "/three", "/three"),
        ("A", 7, 7, 0, 1, "/one", "/one"),
    }


def test_each_funnel_stage_needs_a_later_time(spark):
    clicks = click_table(spark, [
        ("a", "prod", 1), ("a", "/cart", 1), ("b", "/prod?id=1", 1), ("b", "/cart", 2), ("b", "/cart", 2),
        ("b", "/checkout?step=1&step=2", 3), ("b", "/checkout?step=2&step=1", 4), ("c", "/cart", 5),
    ])
    got = sorted(tuple(r) for r in journeys.funnel(clicks).collect())
    assert got == [(0, 1, 2, 1.0), (0, 2, 1, 0.5), (0, 3, 1, 0.5), (0, 4, 1, 0.5), (0, 5, 0, 0.0)]


def test_a_search_is_followed_by_views_up_to_half_an_hour_later(spark):
    clicks = click_table(spark, [
        ("a", "/search?q=x", 1_000), ("a", "/prod", 1_000 + HALF_HOUR), ("a", "/search?q=x&q=y", 1_000 + HALF_HOUR),
        ("b", "/search?p=1&q=x", 9), ("b", "prod?id=7", 10 + HALF_HOUR), ("b", "/search?q=", 9), ("b", "/search", 9),
    ])
    got = {tuple(r) for r in journeys.search_terms(clicks.union(clicks)).collect()}
    assert got == {("x", 3, 2, 1), ("", 1, 1, 0)}


@pytest.mark.parametrize("value, text", [
    ("a+b", "a b"), ("a%20b", "a b"), ("%C3%A9t%c3%a9", "été"), ("é%21", "é!"), ("100%", "100%"), ("a+%2", "a+%2"),
    ("+%zz", "+%zz"), ("%C3+", "%C3+"), ("%EF%BF%BD", "�"), ("%2B%25", "+%"), ("", ""), (None, None),
])
def test_form_text(spark, value, text):
    assert spark.createDataFrame([(value,)], "v string").select(form_text(F.col("v"))).first()[0] == text


def test_next_products_follow_a_user_across_ranges(spark):
    views = [("a", f"/prod?id={nth % 3}", nth) for nth in range(300)] + [("b", "/prod?id=0", 5), ("b", "/prod?id=x&id=1", 6), ("b", "/prod?id=2", 7)]
    got = sorted(tuple(r) for r in journeys.next_products(click_table(spark, views)).collect())
    assert got == [(0, 1, 1, 1), (0, 2, 2, 1), (1, 1, 2, 1), (2, 1, 0, 1)]


def test_retention_counts_from_the_first_day(spark):
    day = 86_400_000
    clicks = click_table(spark, [("a", "", 1), ("a", "", 2 * day), ("b", "", day - 1), ("c", "", 2 * day), ("c", "", 10**18)])
    got = sorted(tuple(r) for r in journeys.retention(clicks).collect())
    assert got == [("19700101", 0, 2, 1.0), ("19700101", 2, 1, 0.5), ("19700103", 0, 1, 1.0)]
