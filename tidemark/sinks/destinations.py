"""Destinations that take each batch of a stream whole or not at all."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage


class Destination(Protocol):
    """User code that receives a stream.  ``write`` runs on the workers, the rest where the job was started."""

    def write(self, batch_id: int, rows: Iterator[pa.RecordBatch]) -> str:
        """Take one task's rows without showing them; returns a name for them."""

    def accept(self, batch_id: int, parts: list[str]) -> None:
        """Show the batch, which consists of these parts.  Accepting a batch a second time changes nothing."""

    def discard(self, batch_id: int) -> None:
        """Forget whatever came for a batch that was not accepted."""


class FolderDestination:
    """Shows accepted batches as Parquet files under ``<root>/shown``, one folder a batch.

    Rows wait in a folder of this run's own until the batch is complete and moves on as one folder, in one step where the
    file system can rename folders.  Tasks of a failed attempt may go on writing while their batch is discarded or tried
    again, so a batch takes along only the parts it consists of.
    """

    def __init__(self, root: str) -> None:
        self.root, self.run = root.rstrip("/"), uuid.uuid4().hex

    def _at(self, *steps: str) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri("/".join((self.root if "://" in self.root else f"file://{self.root.removeprefix('file:')}", *steps)))

    def write(self, batch_id: int, rows: Iterator[pa.RecordBatch]) -> str:
        part = f"{batch_id}-{uuid.uuid4().hex}.parquet"
        files, waiting = self._at("waiting", self.run)
        files.create_dir(waiting)
        writer = None
        for batch in rows:
            writer = writer or pq.ParquetWriter(f"{waiting}/{part}", batch.schema, filesystem=files)
            writer.write_batch(batch)
        if writer is None:
            return ""
        writer.close()
        return part

    def accept(self, batch_id: int, parts: list[str]) -> None:
        files, waiting = self._at("waiting", self.run)
        _, shown = self._at("shown", f"batch_id={batch_id}")
        if files.get_file_info(shown).type == fs.FileType.NotFound:  # else accepted just before the job stopped
            whole = f"{waiting}/{batch_id}-{uuid.uuid4().hex}"
            files.create_dir(whole)
            for part in filter(None, parts):
                files.move(f"{waiting}/{part}", f"{whole}/{part}")
            files.create_dir(shown.rpartition("/")[0])
            files.move(whole, shown)
        self._clear(batch_id)

    def discard(self, batch_id: int) -> None:
        self._clear(batch_id)

    def _clear(self, batch_id: int) -> None:
        files, waiting = self._at("waiting", self.run)
        for left in files.get_file_info(fs.FileSelector(waiting, allow_not_found=True)):
            if left.base_name.startswith(f"{batch_id}-"):
                (files.delete_file if left.is_file else files.delete_dir)(left.path)


@dataclass
class Part(WriterCommitMessage):
    name: str


class _Delivery(DataSourceArrowWriter):
    def __init__(self, destination: Destination, batch_id: int) -> None:
        self.destination, self.batch_id = destination, batch_id

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Part:
        return Part(self.destination.write(self.batch_id, iterator))

    def commit(self, messages: list[Part | None]) -> None:
        self.destination.accept(self.batch_id, [part.name for part in messages if part is not None])

    def abort(self, messages: list[Part | None]) -> None:
        self.destination.discard(self.batch_id)


def deliver_whole(batch: DataFrame, batch_id: int, destination: Destination, tries: int = 3) -> None:
    """Hand a batch to ``destination`` as one whole; after a failure it is discarded there and tried again."""

    class Delivery(DataSource):
        @classmethod
        def name(cls) -> str:
            return "delivery"

        def writer(self, schema, overwrite: bool) -> _Delivery:
            return _Delivery(destination, batch_id)

    batch.sparkSession.dataSource.register(Delivery)
    for attempt in range(1, tries + 1):
        try:
            return batch.write.format("delivery").mode("append").save()
        except PySparkException:
            if attempt == tries:
                raise
