"""Spans answered from stored hourly visitor sets against counts over the clicks."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemark import reports, sql
from tidemark.functions.times import day_text, utc_day_number
from tidemark.operators import visitors
from tidemark.operators.records import clicks
from tidemark.sources import tables

from .compare import duck_rows, normalize

HOUR = 3_600_000


def test_daily_visitors_from_hourly_sets(spark, mid_dir):
    seen = clicks(tables.click_records(spark, mid_dir), "id", "ts")
    sets = visitors.hourly_sets(seen, visitors.numbered(seen))
    days = visitors.visitors(sets, utc_day_number(F.col("window_start"))).select(day_text(F.col("span")), "users")
    assert normalize(days.collect()) == normalize(reports.daily_pv_uv(spark, mid_dir).select("day", "uv").collect())


def test_hours_that_a_bucket_misses(spark):
    """Made-up visits: users in two buckets, hours weeks apart, an hour that only one bucket has."""
    visits = [(0, 1), (0, 40_000), (1, 1), (5, 2), (23, 40_001), (24, 2), (30, 40_000), (167, 3), (168, 3), (500, 1)]
    rows = [(hour * HOUR, str(user)) for hour, user in visits]
    users = spark.createDataFrame([(str(user), user) for _, user in visits], visitors.USERS).distinct()
    got = visitors.rolling_visitors(visitors.hourly_sets(spark.createDataFrame(rows, "ts bigint, id string"), users)).collect()
    want = {
        hour * HOUR: tuple(len({u for h, u in visits if hour - span < h <= hour}) for span in (1, 24, 168)) for hour in {h for h, _ in visits}
    }
    assert {r[0]: tuple(r[1:]) for r in got} == want


def test_numbers_go_on_where_they_ended(spark):
    users = spark.createDataFrame([], visitors.USERS)
    for names in ("aa", "abca", "bcde"):
        users = users.union(visitors.numbered(spark.createDataFrame([(name,) for name in names], "id string"), users))
    numbers = {r["id"]: r["number"] for r in users.collect()}
    assert numbers["a"] == 0 and {numbers[name] for name in "bc"} == {1, 2} and {numbers[name] for name in "de"} == {3, 4}


def test_shared_visitors_are_close(spark, mid_dir):
    got = {(r["day"], r["section_a"], r["section_b"]): r[3:] for r in reports.section_overlap(spark, mid_dir).collect()}
    want = duck_rows(mid_dir, sql.fragment("section_overlap"))
    assert len(got) == len(want) > 10
    for day, a, b, users_a, users_b, shared, either in want:
        assert all(abs(x - y) <= 0.05 * either for x, y in zip(got[day, a, b], (users_a, users_b, shared), strict=True))


def test_large_sketches_stay_within_their_error(spark):
    """Made-up ids: half of 400,000 visitors of one section also see the other."""
    rows = spark.range(400_000).select(F.col("id").cast("string"), (F.col("id") % 5 * HOUR).alias("ts"), F.lit("/a/x?y").alias("url"))
    both = rows.union(rows.where("int(id) % 2 = 0").withColumn("url", F.lit("b#c")))
    found = visitors.daily_overlaps(visitors.hourly_sketches(both)).collect()
    assert [tuple(r)[:3] for r in found] == [("19700101", "a", "b")]
    assert all(abs(x - y) < 20_000 for x, y in zip(found[0][3:], (400_000, 200_000, 200_000), strict=True))
