"""Streaming jobs over several micro-batches equal the batch reports; restarts repeat nothing.

The inputs are the smallest generated tables, cut into several files in arrival
order and replayed one file per trigger.
"""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tidemark import reports
from tidemark.sinks.archive import day_file_report, read_days
from tidemark.sinks.batches import OFFSETS, BatchTables
from tidemark.sources import lines as line_sources
from tidemark.sources import topics
from tidemark.streaming import jobs
from tidemark.workspace import new_run_dir

from .compare import normalize
from .tables import write_lines

PARTS = 3


def _split(src: str, folder: str, name: str, order: list[str]) -> None:
    table = pq.read_table(os.path.join(src, f"{name}.parquet")).sort_by([(c, "ascending") for c in order])
    step = -(-table.num_rows // PARTS)
    os.makedirs(folder, exist_ok=True)
    for i in range(PARTS):
        path = os.path.join(folder, f"{name}-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        # The file source replays files oldest first: make arrival order follow the parts.
        os.utime(path, (1_700_000_000 + i * 60, 1_700_000_000 + i * 60))


@pytest.fixture(scope="module")
def parts(tmp_path_factory, small_dir):
    folder = str(tmp_path_factory.mktemp("parts"))
    _split(small_dir, folder, "click_records", ["timestamp", "partition", "offset"])
    _split(small_dir, folder, "click_lines", ["seq"])
    _split(small_dir, folder, "text_lines", ["seq"])
    return folder


def _records(spark, folder):
    return topics.envelope_stream(spark, folder, "click_records", files_per_trigger=1)


def _same(a, b):
    assert normalize(a.collect()) == normalize(b.collect())


def test_pv_uv_job_equals_batch(spark, parts, small_dir):
    out = jobs.pv_uv_job(spark, _records(spark, parts))
    _same(out.where("output = 'user'").select("window_start", "window_end", "id", "cnt"),
          reports.user_views(spark, small_dir))
    _same(out.where("output = 'page'").select("window_start", "window_end", "page", "cnt"),
          reports.page_views(spark, small_dir))
    _same(out.where("output = 'uv'").select("window_start", "window_end", "cnt"),
          reports.site_uv(spark, small_dir).select("window_start", "window_end", "cnt"))
    _same(out.where("output = 'pv'").select("window_start", "window_end", "cnt"),
          reports.site_pv(spark, small_dir).select("window_start", "window_end", "cnt"))


def test_click_sql_job_carries_watermark_across_batches(spark, parts, small_dir):
    out = jobs.click_sql_job(spark, _records(spark, parts))
    assert {r["op"] for r in out.collect()} == {"+I"}
    _same(out.drop("op"), reports.sql_window_counts(spark, small_dir))


def test_stream_word_count_equals_batch(spark, parts, small_dir):
    out = jobs.stream_word_count_job(spark, line_sources.line_stream(spark, parts, "text_lines", files_per_trigger=1))
    _same(out, reports.word_count(spark, small_dir))


def test_archive_survives_a_stop_after_writing(spark, parts, small_dir):
    run, stopped = new_run_dir(spark, "archive_drill"), []

    def stop_once(batch_id):
        if batch_id == 1 and not stopped:
            stopped.append(batch_id)
            raise InterruptedError

    with pytest.raises(StreamingQueryException):
        jobs.raw_archive_job(spark, _records(spark, parts), run, after_write=stop_once, decoded=True)
    assert stopped
    jobs.raw_archive_job(spark, _records(spark, parts), run, after_write=stop_once, decoded=True)
    want = reports.day_bucket(spark, small_dir).join(
        reports.click_dedup(spark, small_dir).select("partition", "offset", "value"), ["partition", "offset"]
    ).select("value", "dt")
    _same(read_days(spark, f"{run}/archive"), want)
    _same(spark.read.text(f"{run}/archive").select("value", F.col("dt").cast("string")), want)  # any reader sees the same
    assert BatchTables(f"{run}/out").read(spark, "decoded", "id string").count() == reports.table_scan(spark, small_dir).count()
    report = day_file_report(spark, f"{run}/archive", "clickEvent", ".txt", 1 << 30).collect()
    assert report and all(r["small"] and r["named"] for r in report)


def test_archive_bounds_file_size(spark, parts):
    run = jobs.raw_archive_job(spark, _records(spark, parts), max_file_bytes=4096)
    report = day_file_report(spark, f"{run}/archive", "clickEvent", ".txt", 4096).collect()
    assert report and all(r["small"] for r in report)
    files = spark.read.text(f"{run}/archive").select(F.col("_metadata.file_name")).distinct().count()
    assert files > len(report)


def test_custom_sink_receives_every_good_line(spark, parts, small_dir):
    out = jobs.custom_sink_job(spark, line_sources.line_stream(spark, parts, "click_lines", files_per_trigger=1))
    _same(out, reports.parse_csv_clicks(spark, small_dir).where("not bad").drop("bad"))


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_late_click_job_stream_equals_batch(spark, parts, small_dir):
    lines = line_sources.line_stream(spark, parts, "click_lines", files_per_trigger=1)
    _same(jobs.late_click_job(spark, lines), reports.late_click_job(spark, small_dir))


def test_late_click_outputs_exist_while_the_stream_runs_and_restart(spark, parts, small_dir, tmp_path):
    run = new_run_dir(spark, "late_restart")
    for name in sorted(os.listdir(parts)):
        if name.startswith("click_lines"):
            shutil.copy2(os.path.join(parts, name), tmp_path)  # one more file arrives before each start
            lines = line_sources.line_stream(spark, str(tmp_path), "click_lines", files_per_trigger=1)
            out = jobs.late_click_job(spark, lines, run)
    _same(out, reports.late_click_job(spark, small_dir))
    first = BatchTables(f"{run}/out")
    assert all(first.of_batch(spark, 0, name, "id string").count() for name in ("fired", "late", "lines"))


def test_windows_fire_in_the_batch_that_closes_them(spark, tmp_path):
    """Made-up lines, one batch each: the window up to 10 s fires once a time of 13 s has come, then again for a late line."""
    lines = ["wu,/a,1000", "b,/,2000", "b,/,12999", "b,/,13000", "wu,/b,9000", "wu,/c,1", "b,/,15000", "wu,/d,2"]
    for nth, line in enumerate(lines):
        write_lines(str(tmp_path), f"click_lines-{nth}", [(nth, line)])
        os.utime(tmp_path / f"click_lines-{nth}.parquet", (1_700_000_000 + nth * 60,) * 2)
    run = new_run_dir(spark, "firing_test")
    jobs.late_click_job(spark, line_sources.line_stream(spark, str(tmp_path), "click_lines", files_per_trigger=1), run)
    fired = BatchTables(f"{run}/out").read(spark, "fired", "output string, seq bigint, id string, cnt bigint, firing int").collect()
    results = sorted((r["batch_id"], r["id"], r["cnt"], r["firing"]) for r in fired if r["output"] == "result")
    assert results == [(3, "b", 1, 1), (3, "wu", 1, 1), (4, "wu", 2, 2), (5, "wu", 3, 3)]
    warned = sorted((r["batch_id"], r["firing"], r["seq"]) for r in fired if r["output"] == "warn")
    assert warned == [(3, 1, 0), (4, 2, 0), (4, 2, 4), (5, 3, 0), (5, 3, 4), (5, 3, 5)]
    late = BatchTables(f"{run}/out").read(spark, "late", "seq bigint").collect()
    assert [(r["batch_id"], r["seq"]) for r in late] == [(7, 7)]


def test_running_total_stream_equals_batch(spark, parts, small_dir):
    _same(jobs.running_total_job(spark, _records(spark, parts)), reports.running_total(spark, small_dir))


def test_native_windows_emit_every_window_exactly(spark, parts, small_dir):
    out = jobs.pv_uv_windowed_job(spark, _records(spark, parts), close=True)
    emitted = out.where("output = 'user_page'").select("window_start", "window_end", "id", "page", "cnt")
    _same(emitted, reports.user_page_views(spark, small_dir))


def test_native_windows_stay_open_without_close(spark, parts, small_dir):
    # Parts are cut in record-time order, so with no delay no record is late.
    out = jobs.pv_uv_windowed_job(spark, _records(spark, parts), delay="0 seconds")
    emitted = out.where("output = 'user_page'").select("window_start", "window_end", "id", "page", "cnt")
    assert emitted.count() > 0
    last_end = emitted.agg(F.max("window_end")).first()[0]
    _same(emitted, reports.user_page_views(spark, small_dir).where(F.col("window_end") <= last_end))


def test_windowed_sql_stream_counts_every_click_within_the_delay(spark, parts, small_dir):
    out = jobs.windowed_sql_stream(spark, _records(spark, parts), delay="30 days", close=True)
    every = reports.tumbling_windows(spark, small_dir).groupBy("window_start", "window_end", "id").agg(F.count("*").alias("cnt"))
    _same(out, every)


def test_windowed_sql_stream_only_loses_late_clicks(spark, parts, small_dir):
    out = jobs.windowed_sql_stream(spark, _records(spark, parts), delay="10 seconds", close=True)
    got = {(r["window_start"], r["id"]): r["cnt"] for r in out.collect()}
    every = {(r["window_start"], r["id"]): r["cnt"] for r in reports.tumbling_windows(spark, small_dir)
             .groupBy("window_start", "id").count().withColumnRenamed("count", "cnt").collect()}
    on_time = {(r["window_start"], r["id"]): r["cnt"] for r in reports.sql_window_counts(spark, small_dir).collect()}
    assert all(got[k] <= every[k] for k in got)
    # The watermark moves once a micro-batch, so no click is late that would be on time row by row.
    assert all(got[k] >= on_time[k] for k in on_time)


def test_windows_counted_in_sql_are_never_revised(spark, parts, small_dir):
    run = new_run_dir(spark, "click_sql_test")
    result = jobs.click_sql_job(spark, _records(spark, parts), run)
    written = BatchTables(f"{run}/out").read(spark, "counts", "window_start bigint, id string, cnt bigint")
    assert written.where("batch_id = 1").count() and not written.groupBy("window_start", "id").count().where("count > 1").count()
    final = reports.sql_window_counts(spark, small_dir).select("window_start", "id", "cnt")
    assert not written.drop("batch_id").exceptAll(final).count() and result.count() == final.count()


def test_state_is_one_row_per_partition(spark, parts, small_dir):
    run = new_run_dir(spark, "offsets_test")
    jobs.running_total_job(spark, _records(spark, parts), run)
    read = BatchTables(f"{run}/out").read(spark, "offsets", OFFSETS).groupBy("batch_id", "topic", "partition").count().collect()
    partitions = reports.offset_gaps(spark, small_dir).count()
    assert all(r["count"] == 1 for r in read) and sum(r["batch_id"] == PARTS - 1 for r in read) == partitions
    assert not os.path.exists(os.path.join(_local(run), "checkpoint", "state"))
