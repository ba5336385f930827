"""The watchlist changes while the stream runs; the clicks are made up for the test."""

from __future__ import annotations

import os

from tidemark import sql
from tidemark.sinks.batches import BatchTables
from tidemark.sources import topics
from tidemark.streaming.watches import WATCHED, error_watchlist_job

from .compare import diff, duck_rows
from .tables import record, write_records

MINUTE = 60_000


def test_users_join_the_list_midway(spark, tmp_path):
    """Partition 1 lags: its error arrives one batch after the click that follows it."""
    clicks = [
        [(0, "a", "/", 1), (0, "b", "/error", 2), (0, "b", "/error?x", 2), (0, "a", "/x", 3)],
        [(0, "a", "/error", 4), (0, "b", "/y", 5), (0, "c", "/late", 5.5), (0, "b", "/error", 6), (0, "B", "/", 6)],
        [(1, "c", "/error", 5), (0, "a", "/", 13), (0, "a", "/", 14), (0, "a", "/", 14.001), (0, "b", "/", 15.9)],
        [(0, "a", "/error/", 15), (0, "b", "/", 16), (0, "b", "/", 16.1), (0, "a", "/", 40)],
    ]
    whole, folder, run = (str(tmp_path / name) for name in ("whole", "topic", "run"))
    offset, rows = 0, []
    for nth, batch in enumerate(clicks):
        part = []
        for partition, user, url, minute in batch:
            t = int(minute * MINUTE)
            part.append(record(user, {"id": user, "url": url, "ts": 7}, offset, t, partition))
            offset += 1
        write_records(folder, part + part[:1], f"click_records-{nth}")
        os.utime(os.path.join(folder, f"click_records-{nth}.parquet"), (1_700_000_000 + nth * 60,) * 2)
        rows += part
        got = error_watchlist_job(spark, topics.envelope_stream(spark, folder, files_per_trigger=1), run, delay_ms=2 * MINUTE)
    write_records(whole, rows)
    problem = diff(got.collect(), duck_rows(whole, sql.statement("error_watchlist")))
    assert got.count() == 7 and not problem, problem
    assert BatchTables(f"{run}/out").read(spark, "watched", WATCHED).where("batch_id = 2").count() >= 4
