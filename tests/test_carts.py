"""Reminders of abandoned carts over several batches equal their plain-SQL statement."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from tidemark import sql
from tidemark.sources import topics
from tidemark.streaming.carts import abandoned_carts_job

from .compare import diff, duck_rows


def test_reminders_while_the_stream_runs(spark, tmp_path, mid_dir):
    table, found = pq.read_table(os.path.join(mid_dir, "click_records.parquet")), []
    step, topic, run = -(-table.num_rows // 3), tmp_path / "topic", str(tmp_path / "run")
    topic.mkdir()
    for nth in range(3):
        path = topic / f"click_records-{nth}.parquet"
        pq.write_table(table.slice(nth * step, step), path)
        os.utime(path, (1_700_000_000 + nth * 60,) * 2)
        got = abandoned_carts_job(spark, topics.envelope_stream(spark, str(topic), files_per_trigger=1), run, delay_ms=600_000)
        found.append(got.count())
    problem = diff(got.collect(), duck_rows(mid_dir, sql.statement("abandoned_carts")))
    assert 0 < found[0] < found[2] and not problem, problem
