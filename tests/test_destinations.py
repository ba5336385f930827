"""A destination shows whole batches only; the rows and failures are made up for the test."""

from __future__ import annotations

import os
import threading
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from tidemark.sinks.destinations import FolderDestination, deliver_whole


class Unreliable(FolderDestination):
    """Fails until a number of attempts have left a mark, after taking rows."""

    def __init__(self, root: str, failures: int) -> None:
        super().__init__(root)
        self.marks, self.failures = f"{root}/marks", failures

    def write(self, batch_id, rows):
        part = super().write(batch_id, rows)
        os.makedirs(self.marks, exist_ok=True)
        if part and len(os.listdir(self.marks)) < self.failures:
            open(f"{self.marks}/{part}", "w").close()
            raise ConnectionError("made-up failure")
        return part


def waiting(root):
    return [name for _, _, names in os.walk(f"{root}/waiting") for name in names]


def test_failed_attempts_leave_nothing_behind(spark, tmp_path):
    root, rows = str(tmp_path), spark.range(1000).repartition(1)
    destination = Unreliable(root, 2)
    with pytest.raises(PySparkException):
        deliver_whole(rows, 0, destination, tries=1)
    assert not os.path.exists(f"{root}/shown") and not waiting(root) and len(os.listdir(f"{root}/marks")) == 1
    deliver_whole(rows, 0, destination, tries=2)
    assert len(os.listdir(f"{root}/marks")) == 2
    deliver_whole(rows, 0, FolderDestination(root))  # as after a stop between accepting and noting the batch as done
    deliver_whole(rows.where("id < 0"), 1, destination)
    deliver_whole(rows.repartition(4), 2, destination)
    assert not waiting(root)
    assert {r["batch_id"]: r["count"] for r in spark.read.parquet(f"{root}/shown").groupBy("batch_id").count().collect()} == {0: 1000, 2: 1000}


def test_tasks_that_go_on_after_a_failure_disturb_nothing(tmp_path):
    rows, destination, ended = pa.RecordBatch.from_pydict({"n": [1]}), FolderDestination(str(tmp_path)), threading.Event()

    def go_on():
        while not ended.is_set():
            for batch_id in range(100):
                destination.write(batch_id, iter([rows]))

    with ThreadPoolExecutor(4) as tasks:
        late = [tasks.submit(go_on) for _ in range(4)]
        try:
            for batch_id in range(100):
                destination.discard(batch_id)
                part = destination.write(batch_id, iter([rows]))
                destination.accept(batch_id, [part])
                assert os.listdir(f"{tmp_path}/shown/batch_id={batch_id}") == [part]
        finally:
            ended.set()
    for task in late:
        task.result()
