"""Row writers: user code that receives a stream's records on the workers."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from typing import Protocol

import pyarrow as pa
from pyspark import TaskContext


class RowWriter(Protocol):
    """What a writer does: it is opened for each partition of a micro-batch, gets its rows one by one and is closed."""

    def open(self, partition_id: int, epoch_id: int) -> None: ...

    def process(self, row: dict) -> str:
        """Take a row; returns the line of text to keep for it."""

    def close(self, error: Exception | None) -> None: ...


class JsonLinesWriter:
    """Keeps every row it receives as a line of JSON."""

    def open(self, partition_id: int, epoch_id: int) -> None:
        pass

    def process(self, row: dict) -> str:
        return json.dumps(row, ensure_ascii=False)

    def close(self, error: Exception | None) -> None:
        pass


def handed_to(writer: RowWriter, epoch_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` that hands all rows to ``writer`` and returns its lines as column ``line``.

    Spark stores the lines, so they reach the cluster's file system whichever worker ran the writer.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        error = None
        writer.open(TaskContext.get().partitionId(), epoch_id)
        try:
            for batch in batches:
                lines = [writer.process(row) for row in batch.to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array(lines, pa.string())], ["line"])
        except Exception as failure:
            error = failure
            raise
        finally:
            writer.close(error)

    return each
