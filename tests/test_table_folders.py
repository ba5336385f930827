"""Replayed streams read a table whether it is one file or a folder of part files."""

from __future__ import annotations

import os

from tidemark import reports
from tidemark.sinks.archive import GIB, day_file_report
from tidemark.streaming import replay

from .compare import normalize


def _as_folder(spark, source, folder, name):
    spark.read.parquet(os.path.join(source, f"{name}.parquet")).repartition(3).write.parquet(f"{folder}/{name}.parquet")


def test_topic_in_part_files(spark, small_dir, tmp_path):
    _as_folder(spark, small_dir, tmp_path, "click_records")
    want = normalize(reports.day_bucket(spark, small_dir).groupBy("dt").count().selectExpr("dt", "count", "true").collect())
    assert want
    assert normalize(replay.named_files(spark, str(tmp_path)).collect()) == want
    assert normalize(replay.rolling_files(spark, str(tmp_path)).collect()) == want


def test_lines_in_part_files(spark, small_dir, tmp_path):
    _as_folder(spark, small_dir, tmp_path, "click_lines")
    want = normalize(replay.line_stream(spark, small_dir).collect())
    assert want and normalize(replay.line_stream(spark, str(tmp_path)).collect()) == want


def test_report_before_the_first_batch(spark, tmp_path):
    assert day_file_report(spark, f"{tmp_path}/archive", "clickEvent", ".txt", GIB).collect() == []
