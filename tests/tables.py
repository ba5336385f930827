"""Small input tables written as Parquet files, in the layouts the jobs read."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

ENVELOPE = pa.schema([
    ("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()),
    ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32()),
])
LINES = pa.schema([("seq", pa.int64()), ("line", pa.string())])


def record(key, value, offset, t_ms, partition=0, topic="clicks"):
    """One Kafka-shaped row; ``value`` may be a dict (encoded as JSON), text, bytes or None."""
    if isinstance(value, dict):
        value = json.dumps(value, separators=(",", ":"))
    if isinstance(value, str):
        value = value.encode("utf-8")
    stamp = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(milliseconds=t_ms)
    return {"key": None if key is None else key.encode("utf-8"), "value": value, "topic": topic,
            "partition": partition, "offset": offset, "timestamp": stamp, "timestampType": 0}


def write_records(folder: str, rows: list[dict], name: str = "click_records") -> None:
    os.makedirs(folder, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema=ENVELOPE), os.path.join(folder, f"{name}.parquet"))


def write_lines(folder: str, name: str, lines: list[tuple[int, str]]) -> None:
    os.makedirs(folder, exist_ok=True)
    table = pa.Table.from_pylist([{"seq": s, "line": l} for s, l in lines], schema=LINES)
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))
