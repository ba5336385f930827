"""Message-queue records: de-duplication and decoding into clicks.

A record is identified by ``(topic, partition, offset)``; a row read twice is the
same record and counts once, while a message re-sent at another offset is a
different record.  Decoding happens before de-duplication so that the shuffle that
removes repeats carries a few decoded columns instead of the raw message bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import clicks as C
from ..functions.times import record_millis

RECORD_KEY = ["topic", "partition", "offset"]


def once(rows: DataFrame) -> DataFrame:
    """One row per record of rows that carry the record key ``(topic, partition, offset)``.

    Copies of a record are identical, so ``distinct`` over the projected columns
    keeps exactly one row per record.  Project first: the shuffle then carries only
    the columns a report needs, and a hash aggregate (with a partial step before the
    shuffle) does the work.
    """
    return rows.distinct()


def _raw(records: DataFrame, with_time: bool = True) -> DataFrame:
    """Records with the message parsed once (``v``) and its typed fields (``c``)."""
    parsed = records.select(
        "topic",
        "partition",
        "offset",
        record_millis(F.col("timestamp")).alias("t"),
        F.col("key").cast("string").alias("key_text"),
        C.parse_message(F.col("value")).alias("v"),
    )
    return parsed.select("topic", "partition", "offset", "t", "key_text", C.raw_click(F.col("v"), with_time).alias("c"))


def decoded(records: DataFrame) -> DataFrame:
    """Every record, plus ``id, url, time, ts`` (null unless a valid click), ``t`` and ``key_text``."""
    c = F.col("c")
    empty = F.struct(*[F.lit(None).cast(t).alias(n) for n, t in (("id", "string"), ("url", "string"), ("time", "string"), ("ts", "bigint"))])
    return _raw(records).select(
        "topic", "partition", "offset", "t", "key_text", F.when(C.is_click(c), c).otherwise(empty).alias("c")
    ).select("topic", "partition", "offset", "t", "key_text", "c.*")


CLICK_COLUMNS = ("t", "key_text", "id", "url", "time", "ts")


def click_rows(records: DataFrame, *columns: str) -> DataFrame:
    """Valid clicks with the record key and the requested columns, copies of a record included.

    For results that repeated rows cannot change; :func:`clicks` gives each record once.
    """
    wanted = list(columns or CLICK_COLUMNS)
    valid = _raw(records, with_time="time" in wanted).select(
        "topic", "partition", "offset", "t", "key_text", F.explode(C.only_clicks(F.col("c"))).alias("c")
    ).select("topic", "partition", "offset", "t", "key_text", "c.*")
    return valid.select(*RECORD_KEY, *wanted)


def clicks(records: DataFrame, *columns: str) -> DataFrame:
    """Valid clicks, one per record, with the record key and the requested columns.

    Columns to choose from: t (record time, epoch ms), key_text, id, url, time, ts;
    all of them by default.  Copies of a record are identical rows, so a
    ``distinct`` over the key and the chosen columns removes them; it runs as a hash
    aggregate with a partial step before the shuffle, and the shuffle carries only
    the chosen columns.
    """
    return click_rows(records, *columns).distinct()


def archivable(records: DataFrame) -> DataFrame:
    """Records an archive keeps, one per record: a JSON object with a readable ``ts``.

    Columns: topic, partition, offset, value (the message text as received), ts.
    """
    text = C.message_text(F.col("value"))
    parsed = records.select("topic", "partition", "offset", text.alias("value"), C.parse_message(F.col("value")).alias("v"))
    rows = parsed.select("topic", "partition", "offset", "value", C.json_ts(F.col("v")).alias("ts"))
    kept = rows.select("topic", "partition", "offset", "value", F.explode(F.when(F.col("ts").isNotNull(), F.array("ts"))).alias("ts"))
    return kept.distinct()
