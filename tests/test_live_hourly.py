"""Hourly metrics written over several micro-batches, with a stop in between, equal their plain-SQL statement."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from tidemark import sql
from tidemark.sinks.batches import BatchTables
from tidemark.sources import topics
from tidemark.streaming import jobs

from .compare import diff, duck_rows

PARTS = 4


def test_hours_are_published_and_corrected_while_the_stream_runs(spark, tmp_path, mid_dir):
    table = pq.read_table(os.path.join(mid_dir, "click_records.parquet")).sort_by(
        [(name, "ascending") for name in ("timestamp", "partition", "offset")]
    )
    folder, run = str(tmp_path / "topic"), str(tmp_path / "run")
    os.makedirs(folder)
    step = -(-table.num_rows // PARTS)

    def arrive(parts):
        for nth in parts:
            path = os.path.join(folder, f"click_records-{nth}.parquet")
            pq.write_table(table.slice(nth * step, step), path)
            os.utime(path, (1_700_000_000 + nth * 60,) * 2)  # the file source replays files oldest first
        return jobs.live_hourly_job(spark, topics.envelope_stream(spark, folder, files_per_trigger=1), run)

    arrive([0, 1])
    tables, firings = BatchTables(f"{run}/out"), "window_start bigint, firing int"
    assert tables.read(spark, "result", firings).count() > 0
    result = arrive([2, 3])
    assert tables.newest(spark, "offsets", "topic string") == PARTS - 1
    problem = diff(result.collect(), duck_rows(mid_dir, sql.statement("live_hourly_metrics")))
    assert not problem, problem
