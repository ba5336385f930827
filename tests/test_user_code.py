"""Functions and aggregates of users give what the built-in ones give; a hot key is combined before the shuffle."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidemark import reports
from tidemark.functions.times import window_start
from tidemark.operators import robots
from tidemark.operators.lines import valid_lines
from tidemark.sources import tables

from .compare import normalize


def same(a, b):
    assert normalize(a.collect()) == normalize(b.collect())


def windowed(spark, folder):
    lines = valid_lines(tables.click_lines(spark, folder))
    return lines.select(window_start(F.col("ts"), 10_000).alias("window_start"), "id", "url", "ts")


def count_rows(key, batches):
    yield (sum(len(batch) for batch in batches),)


class Mean:
    """The mean of ``ts``."""

    state = "total bigint, n bigint"

    def create(self):
        return 0, 0

    def add(self, state, rows):
        return state[0] + sum(rows["ts"].to_pylist()), state[1] + len(rows)

    def merge(self, one, other):
        return one[0] + other[0], one[1] + other[1]

    def result(self, state, key):
        return state[0] / state[1]


@pytest.mark.parametrize(("times", "robot"), [([0] * 9, False), ([0] * 10, True), (range(0, 60_001, 6667), False), (range(0, 60_000, 6600), True)])
def test_rule_for_robots(spark, times, robot):
    rows = spark.createDataFrame([("a", "/", 7_200_000 + t) for t in times] + [("b", "/", 7_200_000)], "id string, url string, ts bigint")
    assert [tuple(r) for r in robots.find_robots(rows).collect()] == ([(7_200_000, "a")] if robot else [])


def test_robots_by_a_rule_of_ones_own(spark, small_dir):
    everyone = reports.traffic_without_robots(spark, small_dir, lambda user, window, clicks: True)
    assert everyone.agg(F.sum("pv"), F.sum("uv")).first()[:] == (0, 0)
    same(everyone.select("window_start", "robot_pv", "robots"), reports.hourly_pv_uv(spark, small_dir).select("window_start", "pv", "uv"))
