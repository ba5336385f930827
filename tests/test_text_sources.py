"""Text folders read as a stream and as a table; the files are made up for the test."""

from __future__ import annotations

from tidemark.sources.lines import text_files, watched_text
from tidemark.streaming.jobs import to_files
from tidemark.workspace import new_run_dir


def test_text_folder(spark, tmp_path):
    (tmp_path / "a.txt").write_text("one\n\ntwo\n")
    for rows in (text_files(spark, str(tmp_path)), to_files(spark, watched_text(spark, str(tmp_path)), new_run_dir(spark, "text"))):
        assert sorted(r[0] for r in rows.collect()) == ["", "one", "two"]
