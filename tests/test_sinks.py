"""Per-batch tables, the archive's files and what rewrites them, and day folders in another time zone.

Rows here are made up for the tests.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tidemark.functions.times import day_bucket
from tidemark.sinks import archive
from tidemark.sinks.archive import compact_days, day_file_report, erase_users, file_lines, read_days, rolling_trigger, write_days
from tidemark.sinks.batches import BatchTables
from tidemark.workspace import new_run_dir


def test_a_batch_that_runs_again_replaces_its_rows(spark):
    tables = BatchTables(new_run_dir(spark, "tables_test"))
    assert tables.read(spark, "rows", "x bigint").count() == 0 and tables.newest(spark, "rows", "x bigint") == -1
    for batch_id, values in ((0, [1, 2]), (1, [3]), (1, [3]), (2, [])):
        tables.write(batch_id, rows=spark.createDataFrame([(v,) for v in values], "x bigint"))
    assert sorted(tuple(r) for r in tables.read(spark, "rows", "x bigint").collect()) == [(1, 0), (2, 0), (3, 1)]
    assert [r.x for r in tables.of_batch(spark, 1, "rows", "x bigint").collect()] == [3]
    assert tables.of_batch(spark, 2, "rows", "x bigint").count() == 0 and tables.newest(spark, "rows", "x bigint") == 1


def _lines(batch, n):
    return [(f'{{"ts":{i},"batch":{batch},"n":{i % 7}}}', "20240101" if i % 3 else "20240102") for i in range(n)]


def _stored(spark, root):
    return sorted(map(str, map(tuple, read_days(spark, root).collect())))


def _files(root):
    """Every data file under the archive's folders with the time of its last change."""
    found = [os.path.join(at, name) for at, _, names in os.walk(root.removeprefix("file:")) for name in names if name.endswith(".txt")]
    return {path: os.stat(path).st_mtime_ns for path in found}


def _table(spark, lines, parts=6):
    return spark.createDataFrame(lines, "value string, dt string").repartition(parts)


def test_batches_in_day_folders(spark):
    root, want = f"{new_run_dir(spark, 'days_test')}/archive", []
    assert _stored(spark, root) == []
    for batch_id in range(2):
        lines = _lines(batch_id, 50) + [("no day", None), ('{"ts":1,\n"id":"a"}', "19700101"), ("carriage\rreturn", "19700101")]
        for _ in range(2):  # the second time as after a restart
            write_days(_table(spark, lines), batch_id, root)
        want += lines
    assert _stored(spark, root) == sorted(map(str, want))
    report = day_file_report(spark, root, "clickEvent", ".txt", 1 << 20).collect()
    assert {r["dt"]: r["lines"] for r in report} == {"20240101": 66, "20240102": 34, "19700101": 4, None: 2}
    assert all(r["small"] and r["named"] for r in report)


def test_compaction_keeps_every_line_and_merges_files(spark):
    root, lines = f"{new_run_dir(spark, 'compaction_test')}/archive", _lines(0, 100) * 2 + [("no day", None), ("two\nlines", "20240101")]
    file_lines(_table(spark, lines), root)
    assert _stored(spark, root) == sorted(map(str, lines)) and len(_files(root)) > 3
    compact_days(spark, root)
    assert _stored(spark, root) == sorted(map(str, lines)) and len(_files(root)) == 3


USERS = [("a", "20240101"), ("b", "20240101"), ("a", "20240102"), ("b", "20240103"), ("a", None), ("7", "20240104"), ("b", "20240104")]


def _clicks(user, dt):
    number = user if user.isdigit() else f'"{user}"'
    return [(f'{{"id":{number},"url":"/?id=a","ts":{n}}}', dt) for n in range(3)]


ODD = [("junk", "20240101"), ('["a"]', "20240101"), ('{"id":"a"} trailing', "20240101"), ('{"id":"A"}', "20240103"), ('{"id":"aa"}', "20240104")]
ESCAPED = ['{"id":"\\u0061"}', '{"url":[],\n"id":"a"}']


@pytest.fixture()
def archived(spark):
    root = f"{new_run_dir(spark, 'erasure_test')}/archive"
    lines = [line for user, dt in USERS for line in _clicks(user, dt)] + ODD
    file_lines(_table(spark, lines + [(value, "20240102") for value in ESCAPED]), root)
    return root, sorted(str(line) for line in lines if not any(f'"id":{user}' in line[0] and "trailing" not in line[0] for user in ('"a"', "7")))


def test_erased_users_leave_the_files_and_nothing_else_does(spark, archived):
    root, want = archived
    before, users = _files(root), spark.createDataFrame([("a",), ("7",), ("nobody",), (None,)], "id string")
    erase_users(spark, root, users)
    assert _stored(spark, root) == want
    after = _files(root)
    untouched = {path: changed for path, changed in before.items() if "dt=20240103" in path}
    assert untouched and untouched.items() <= after.items()
    assert not any('"id":"a","url"' in open(path).read() for path in after)
    erase_users(spark, root, users)
    assert _stored(spark, root) == want and _files(root) == after


def test_a_stopped_erasure_is_completed_by_the_next_run(spark, archived, monkeypatch):
    """The run stops when the old files of a day are gone and the new ones are not there yet."""
    root, want = archived
    write = archive._file

    def stop(lines, where, *options):
        write(lines.where("dt = '20240101'").limit(0).union(lines.where("dt = '20240101'").limit(1)), where, *options)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(archive, "_file", stop)
        erase_users(spark, root, spark.createDataFrame([("a",), ("7",)], "id string"))
    assert _stored(spark, root) != want
    erase_users(spark, root, spark.createDataFrame([("nobody",)], "id string"))
    assert _stored(spark, root) == want


def test_file_names(spark):
    root = f"{new_run_dir(spark, 'names_test')}/archive"
    for _ in range(2):
        write_days(_table(spark, _lines(0, 9)), 0, root, prefix="p", suffix=".log")
    assert all(r["named"] for r in day_file_report(spark, root, "p", ".log", 1 << 20).collect())
    assert _stored(spark, root) == sorted(map(str, _lines(0, 9)))


def test_age_and_idleness_of_files():
    assert rolling_trigger() == {"processingTime": "60 seconds"}
    assert rolling_trigger(roll_after=30, idle_after=90) == {"processingTime": "30 seconds"}


def test_day_bucket_in_another_zone(spark):
    # 2024-03-03 20:00 UTC is already 2024-03-04 in UTC+8; 2024-07-01 03:30 UTC is still June 30 in New York.
    df = spark.createDataFrame([(1709496000000,), (1719804600000,)], "ts long")
    got = [tuple(r) for r in df.select(day_bucket(F.col("ts")), day_bucket(F.col("ts"), "Asia/Shanghai"),
                                       day_bucket(F.col("ts"), "America/New_York")).collect()]
    assert got == [("20240303", "20240304", "20240303"), ("20240701", "20240701", "20240630")]
