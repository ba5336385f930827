"""Streams keep every record of a topic whose partitions arrive one after the other."""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tidemark import reports
from tidemark.sources import topics
from tidemark.streaming import jobs


@pytest.fixture(scope="module")
def by_partition(tmp_path_factory, mid_dir):
    """The click topic as one file, and so one micro-batch, for each topic partition."""
    folder = str(tmp_path_factory.mktemp("lagging"))
    records = pq.read_table(os.path.join(mid_dir, "click_records.parquet"))
    for nth, partition in enumerate(pc.unique(records["partition"]).to_pylist()):
        path = os.path.join(folder, f"click_records-{nth:03d}.parquet")
        pq.write_table(records.filter(pc.equal(records["partition"], partition)), path)
        os.utime(path, (1_700_000_000 + nth * 60,) * 2)
    return folder


def test_no_record_is_lost(spark, by_partition, mid_dir):
    def stream():
        return topics.envelope_stream(spark, by_partition, files_per_trigger=1)

    assert jobs.topic_values_job(spark, stream()).count() == reports.click_dedup(spark, mid_dir).count()
    clicks = reports.table_scan(spark, mid_dir).count()
    assert jobs.running_total_job(spark, stream()).first()["cnt"] == clicks
