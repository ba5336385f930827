"""The running aggregates equal a row-by-row computation."""

from __future__ import annotations

import random

from tidemark.operators.scan import in_ranges, row_rank, running_aggregate


def test_running_max_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = [(s * rnd.choice([1, 3, 50]), rnd.randint(-1000, 1000)) for s in range(1, 400)]
    df = spark.createDataFrame(rows, "seq long, ts long")
    got = {r["seq"]: r["m"] for r in running_aggregate(df, ["seq"], "ts", "max", "m", ranges=40).collect()}
    best = None
    for seq, ts in sorted(rows):
        assert got[seq] == best
        best = ts if best is None else max(best, ts)


def test_keyed_rank_matches_brute_force(spark):
    rnd = random.Random(3)
    # One key holds most rows, as a very active user or a frequent word would.
    rows = [(s, rnd.choice(["hot"] * 8 + ["a", "b"]), p) for s in range(300) for p in range(1, 3)]
    df = spark.createDataFrame(rows, "seq long, k string, pos int")
    got = {(r["seq"], r["pos"]): r["n"] for r in row_rank(df, ["seq", "pos"], "n", keys=["k"], ranges=30).collect()}
    seen = {}
    for seq, k, pos in sorted(rows):
        seen[k] = seen.get(k, 0) + 1
        assert got[(seq, pos)] == seen[k]


def test_initial_value_carries_in(spark):
    df = spark.createDataFrame([(1, 5), (2, 3)], "seq long, ts long")
    got = sorted(tuple(r) for r in running_aggregate(df, ["seq"], "ts", "max", "m", initial=9).select("seq", "m").collect())
    assert got == [(1, 9), (2, 9)]


def test_burst_is_split_and_still_exact(spark):
    # A third of the rows crowd into a narrow range of the order column, as in a traffic burst.
    rnd = random.Random(11)
    spread_rows = [(s * 1000, rnd.randint(0, 10**6)) for s in range(200)]
    burst = [(500_000 + s, rnd.randint(0, 10**6)) for s in range(100)]
    rows = spread_rows + burst
    df = spark.createDataFrame(rows, "seq long, ts long")
    out = running_aggregate(df, ["seq"], "ts", "max", "m", ranges=20)
    got = {r["seq"]: r["m"] for r in out.collect()}
    best = None
    for seq, ts in sorted(rows):
        assert got[seq] == best
        best = ts if best is None else max(best, ts)
    sizes = in_ranges(df, ["seq"], 20).groupBy("_part").count().collect()
    assert max(r["count"] for r in sizes) <= 30


def test_burst_sharing_one_leading_value_is_split(spark):
    # All rows of the burst have the same leading order value and differ in the second only.
    rows = [(s, 0, s % 13) for s in range(100)] + [(50, p, p % 17) for p in range(1, 101)]
    df = spark.createDataFrame(rows, "t long, pos int, ts long")
    sizes = in_ranges(df, ["t", "pos"], 10).where("t = 50").groupBy("_part").count().collect()
    assert len(sizes) > 3
    got = {(r["t"], r["pos"]): r["m"] for r in running_aggregate(df, ["t", "pos"], "ts", "max", "m", ranges=10).collect()}
    best = None
    for t, pos, ts in sorted(rows):
        assert got[(t, pos)] == best
        best = ts if best is None else max(best, ts)
