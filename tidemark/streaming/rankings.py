"""Rankings that change while a stream runs, sent as inserts and retractions."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.readwriter import DataStreamWriter

from ..functions.times import window_start
from ..workspace import new_run_dir
from .jobs import TEN_SECONDS, click_rows, run_windows

CHANGES = "minute bigint, op string, window_start bigint, rn int, id string, cnt bigint"
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def keyed_state(spark: SparkSession) -> Iterator[None]:
    """Start queries with the state store that keyed state of our own needs; the session's setting comes back after."""
    before = spark.conf.get(_PROVIDER)
    spark.conf.set(_PROVIDER, _ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(_PROVIDER, before)


def ranked(counts: dict[str, int], n: int) -> list[tuple[str, int]]:
    """The ``n`` ids with the highest counts, ties by id."""
    return sorted(counts.items(), key=lambda item: (-item[1], item[0]))[:n]


class TopUsers(StatefulProcessor):
    """The most active users of one window: gets their new clicks by minute and gives what changes in the ranking.

    Counts only grow, so whoever enters the ranking in a minute had clicks in it.  Only these users and those already
    ranked are looked at, however many the window has.
    """

    def __init__(self, n: int, forget_ms: int) -> None:
        self.n, self.forget_ms = n, forget_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.counts = handle.getMapState("counts", "id string", "cnt bigint")
        self.top = handle.getListState("top", "id string, cnt bigint")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        minutes: dict[int, dict[str, int]] = {}
        for row in rows:
            minutes.setdefault(row["minute"], {})[row["id"]] = row["cnt"]
        before = [tuple(row) for row in self.top.get()] if self.top.exists() else []
        for minute in sorted(minutes):
            clicked = minutes[minute]
            for user, new in clicked.items():
                if self.counts.containsKey((user,)):
                    clicked[user] = new + self.counts.getValue((user,))[0]
                self.counts.updateValue((user,), (clicked[user],))
            after = ranked({**dict(before), **clicked}, self.n)
            for rn, now in enumerate(after, 1):
                old = before[rn - 1] if rn <= len(before) else None
                changes = [("+I", now)] if old is None else [("-U", old), ("+U", now)] if old != now else []
                for op, (user, cnt) in changes:
                    yield Row(minute=minute, op=op, window_start=key[0], rn=rn, id=user, cnt=cnt)
            before = after
        self.top.put(before)
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        self.handle.registerTimer(timerValues.getCurrentWatermarkInMs() + self.forget_ms)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        self.counts.clear()
        self.top.clear()
        return iter(())

    def close(self) -> None:
        pass


def top_users_changelog_job(
    spark: SparkSession, records: DataFrame, run: str | None = None, *, n: int = 3, delay: str = "1 hour",
    forget_days: int = 7, trigger: dict | None = None, close: bool = False,
) -> DataFrame:
    """The ``n`` most active users per 10 s window of ``ts``, as changes after each minute of record time.

    A filled rank is inserted (``+I``); one whose user or count changed is retracted (``-U``) and sent again (``+U``).  Applied
    in order of ``minute`` the changes give each window's ranking over all clicks so far, late ones included.

    Clicks are first counted per minute, window and user.  A minute is handed on once record times ``delay`` past its end
    have come, which must cover how far one topic partition can lag behind another; Spark drops records later than that.
    A window without clicks for ``forget_days`` is forgotten, so state does not grow for ever.  ``close`` also hands on
    the last minutes when a bounded input ends.  Running the job again on the same ``run`` resumes where it stopped.
    """
    run = run or new_run_dir(spark, "top_users_changelog")
    out = f"{run}/out"

    def query(stream: DataFrame) -> DataStreamWriter:
        clicks = click_rows(stream).withWatermark("timestamp", delay).dropDuplicatesWithinWatermark(["topic", "partition", "offset"])
        counts = clicks.groupBy(F.window("timestamp", "1 minute").alias("w"), window_start(F.col("ts"), TEN_SECONDS).alias("window_start"), "id")
        counts = counts.agg(F.count(F.lit(1)).alias("cnt")).select("w", F.unix_millis("w.start").alias("minute"), "window_start", "id", "cnt")
        changes = counts.groupBy("window_start").transformWithState(
            statefulProcessor=TopUsers(n, forget_days * 86_400_000), outputStructType=CHANGES, outputMode="Append", timeMode="EventTime"
        )
        return changes.writeStream.outputMode("append").format("parquet").option("path", out)

    with keyed_state(spark):
        run_windows(spark, records, run, query, trigger, close)
    return spark.read.schema(CHANGES).parquet(out)
