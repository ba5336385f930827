"""Replayed streaming jobs on the odd tables (nulls, repeats, dirty values) equal the batch reports."""

from __future__ import annotations

from tidemark import reports
from tidemark.streaming import replay

from .compare import normalize


def _same(a, b):
    assert normalize(a.collect()) == normalize(b.collect())


def test_pv_uv_job(spark, odd_dir):
    out = replay.pv_uv_job(spark, odd_dir)
    _same(out.where("output = 'user_page'").select("window_start", "window_end", "id", "page", "cnt"),
          reports.user_page_views(spark, odd_dir))
    _same(out.where("output = 'uv'").select("window_start", "window_end", "cnt"),
          reports.site_uv(spark, odd_dir).select("window_start", "window_end", "cnt"))


def test_click_sql_job(spark, odd_dir):
    _same(replay.click_sql_job(spark, odd_dir).drop("op"), reports.sql_window_counts(spark, odd_dir))


def test_archive_jobs(spark, odd_dir):
    want = reports.day_bucket(spark, odd_dir).join(
        reports.click_dedup(spark, odd_dir).select("partition", "offset", "value"), ["partition", "offset"]
    ).select("value", "dt")
    _same(replay.raw_click_archive_job(spark, odd_dir), want)
    _same(replay.resumable_ingest(spark, odd_dir), want)


def test_topic_values_and_fanout(spark, odd_dir):
    _same(replay.topic_values(spark, odd_dir),
          reports.click_dedup(spark, odd_dir).select("partition", "offset", "value"))
    fan = replay.labelled_fanout(spark, odd_dir)
    _same(fan.where("output = 'decoded'").select("partition", "offset", "id", "url", "ts"),
          reports.parse_json_clicks(spark, odd_dir).where("not bad").select("partition", "offset", "id", "url", "ts"))


def test_line_jobs(spark, odd_dir):
    _same(replay.line_stream(spark, odd_dir), reports.bounded_lines(spark, odd_dir).sparkSession.read.parquet(
        f"{odd_dir}/click_lines.parquet"))
    _same(replay.stream_word_count_job(spark, odd_dir), reports.word_count(spark, odd_dir))
    _same(replay.late_click_job(spark, odd_dir), reports.late_click_job(spark, odd_dir))
    counts = replay.processing_time_counts(spark, odd_dir)
    good = reports.parse_csv_clicks(spark, odd_dir).where("not bad").groupBy("id").count()
    _same(counts, good)


def test_running_total(spark, odd_dir):
    _same(replay.running_total(spark, odd_dir), reports.running_total(spark, odd_dir))
