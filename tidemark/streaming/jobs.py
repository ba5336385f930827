"""Streaming jobs over the click topic and line streams.

Every job reads its source once.  Inside ``foreachBatch`` it writes its outputs as
:class:`~tidemark.sinks.batches.BatchTables`, one folder per micro-batch, which a batch that runs again
replaces.  Counts are written per batch and summed when read, so every record counts whatever the batch boundaries are
and no window state has to be held open.

The exceptions are :func:`pv_uv_windowed_job`, :func:`windowed_sql_stream` and :func:`window_top_users_stream`, which
use Spark's own event-time windows and watermark in append mode: state is dropped
as windows close, and records behind the watermark are dropped by Spark.

Run with ``trigger(availableNow=True)`` to process what is there and stop (the
default here, used to replay files), or with a processing-time trigger to run
continuously.  Each job returns the job's result read back from what it wrote; run again on the same
folder, it resumes where it stopped.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.readwriter import DataStreamWriter

from ..functions import clicks as C
from ..functions.times import MS_PER_HOUR, day_bucket, has_instant, record_millis
from ..operators import hourly, lateness, traffic
from ..operators.lines import parsed_lines, valid_lines
from ..operators.ranking import top_n
from ..operators.words import tokenize
from ..plans import click_table as table
from ..sinks import archive as days
from ..sinks.batches import BatchTables, new_records, offsets_after
from ..sinks.destinations import Destination, deliver_whole
from ..sinks.writers import JsonLinesWriter, RowWriter, handed_to
from ..sources import lines as line_sources
from ..sources import topics
from ..sources.tables import ENVELOPE
from ..workspace import new_run_dir

TEN_SECONDS = 10_000
Handler = Callable[[DataFrame, int, BatchTables], None]


def run_stream(writer, checkpoint: str, trigger: dict | None = None) -> None:
    """Start a configured ``DataStreamWriter`` and wait until it stops."""
    query = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def batches(run: str, handle: Handler) -> Callable[[DataFrame, int], None]:
    """A function for ``foreachBatch`` that hands each micro-batch to ``handle``, with the tables under ``<run>/out``."""
    tables = BatchTables(f"{run}/out")

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            handle(batch, batch_id, tables)
        finally:
            batch.unpersist()

    return each


def run_records(
    stream: DataFrame, run: str, handle: Handler, trigger: dict | None = None, parse: Callable[[DataFrame], DataFrame] = lambda rows: rows
) -> BatchTables:
    """Hand each micro-batch of a topic's records to ``handle``, every ``(topic, partition, offset)`` once.

    ``parse`` makes the rows that it gets from the records.  It runs after copies are removed, and so
    on evenly dealt rows however few files or topic partitions a batch came from.
    """
    tables = BatchTables(f"{run}/out")

    def each(batch: DataFrame, batch_id: int) -> None:
        records = parse(new_records(tables, batch, batch_id)).persist()
        try:
            handle(records, batch_id, tables)
            tables.write(batch_id, offsets=offsets_after(tables, records, batch_id))
        finally:
            records.unpersist()

    run_stream(stream.writeStream.foreachBatch(each), f"{run}/checkpoint", trigger)
    return tables


def with_text(records: DataFrame) -> DataFrame:
    """Records with ``value`` as text, the step before :func:`~tidemark.functions.clicks.parse_message`.

    Spark joins a parse of the bytes to the aggregate that removes copies, which works out every use of the parsed message
    anew.  A parse of this text stays a step of its own, and each message is parsed once.
    """
    return records.withColumn("value", C.message_text(F.col("value")))


def click_rows(records: DataFrame) -> DataFrame:
    """Stream of valid clicks: topic, partition, offset, timestamp, t, key_text, id, url, time, ts."""
    parsed = records.select(
        "topic", "partition", "offset", "timestamp", record_millis(F.col("timestamp")).alias("t"),
        F.col("key").cast("string").alias("key_text"), C.parse_message(F.col("value")).alias("v"),
    )
    fields = parsed.select(
        "topic", "partition", "offset", "timestamp", "t", "key_text", C.raw_click(F.col("v")).alias("c")
    )
    return fields.select(
        "topic", "partition", "offset", "timestamp", "t", "key_text", F.explode(C.only_clicks(F.col("c"))).alias("c")
    ).select("topic", "partition", "offset", "timestamp", "t", "key_text", "c.*")


def _archive_rows(records: DataFrame, zone: str) -> DataFrame:
    """Stream of archivable records: the message text, its day folder and the click in it, if any (``c``)."""
    parsed = records.select(
        "topic", "partition", "offset", C.message_text(F.col("value")).alias("value"), C.parse_message(F.col("value")).alias("v")
    )
    key = ["topic", "partition", "offset"]
    rows = parsed.select(*key, "value", C.raw_click(F.col("v")).alias("c"), C.json_ts(F.col("v")).alias("ts"))
    # A generator rather than a filter, so the message is parsed once (see clicks.only_clicks).
    kept = rows.select(
        *key, "value", F.when(C.is_click(F.col("c")), F.col("c")).alias("c"),
        F.explode(F.when(F.col("ts").isNotNull(), F.array("ts"))).alias("ts"),
    )
    return kept.withColumn("dt", day_bucket(F.col("ts"), zone))


# The page-view job.

_VIEWS = "window_start bigint, window_end bigint, id string, page string, cnt bigint"
_COUNTS = "window_start bigint, window_end bigint, id string, cnt bigint"


def pv_uv_job(spark: SparkSession, records: DataFrame, run: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Views by user and page, by user, by page, site views and unique visitors per 10 s window.

    ``records`` is a stream of topic records; windows follow the record time.  Each micro-batch writes its views by
    window, user and page, from which all other outputs follow.
    Returns ``output, window_start, window_end, id, page, cnt``.
    """

    def handle(clicks: DataFrame, batch_id: int, tables: BatchTables) -> None:
        tables.write(batch_id, views=traffic.user_page_views(clicks, "t", TEN_SECONDS))

    return pv_uv_result(spark, run_records(records, run or new_run_dir(spark, "pv_uv"), handle, trigger, click_rows))


def pv_uv_result(spark: SparkSession, tables: BatchTables) -> DataFrame:
    """The page-view job's five outputs, each derived from the one before."""
    w = ["window_start", "window_end"]
    upv = tables.read(spark, "views", _VIEWS).groupBy(*w, "id", "page").agg(F.sum("cnt").alias("cnt"))
    users = traffic.users_from_user_pages(upv)
    outputs = {
        "user_page": upv,
        "user": users,
        "page": traffic.pages_from_user_pages(upv),
        "pv": traffic.pv_from_users(users),
        "uv": users.groupBy(*w).agg(F.count(F.lit(1)).alias("cnt")),
    }
    none = F.lit(None).cast("string")
    named = [
        rows.select(F.lit(label).alias("output"), *w, *(name if name in rows.columns else none.alias(name) for name in ("id", "page")), "cnt")
        for label, rows in outputs.items()
    ]
    result = named[0]
    for rows in named[1:]:
        result = result.union(rows)
    return result


_LAST_DAY = 253_402_214_400_000  # 9999-12-31


def run_windows(
    spark: SparkSession, records: DataFrame, run: str, query: Callable[[DataFrame], DataStreamWriter],
    trigger: dict | None = None, close: bool = False,
) -> None:
    """Run a windowed ``query`` over a stream of topic records.

    Spark emits a window once the watermark has passed it, so the last windows of a bounded input would stay
    open.  With ``close`` the query runs to the end of the input and then once more, with one added
    click on the last day of the year 9999 that closes every window before it.  The run then takes no more records.
    """
    end = f"{run}/end"  # part of every run, since a query that resumes must have the sources it began with
    spark.createDataFrame([], ENVELOPE).write.mode("ignore").parquet(end)
    writer = query(records.unionByName(spark.readStream.schema(ENVELOPE).parquet(end)))
    run_stream(writer, f"{run}/checkpoint", None if close else trigger)
    if not close:
        return
    value = json.dumps({"id": "end", "url": "", "time": "", "ts": _LAST_DAY}).encode()
    last = spark.createDataFrame([(value,)], "value binary").select(
        F.lit(None).cast("binary").alias("key"), "value", F.lit("end").alias("topic"), F.lit(0).alias("partition"),
        F.lit(0).cast("long").alias("offset"), F.timestamp_millis(F.lit(_LAST_DAY)).alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    last.write.mode("append").parquet(end)
    run_stream(writer, f"{run}/checkpoint")


def pv_uv_windowed_job(
    spark: SparkSession, records: DataFrame, run: str | None = None, delay: str = "1 hour",
    trigger: dict | None = None, close: bool = False,
) -> DataFrame:
    """The page-view job with Spark's own event-time windows, for a job that runs for good.

    Views per (window, user, page) are the only stateful stage: a 10 s ``window`` over
    the record time with a watermark ``delay`` behind the newest record time, in
    ``append`` mode, so each micro-batch receives whole windows once they have closed
    and their state is dropped.  The user, page and site
    summaries follow from those closed windows with no further state.  Spark drops records later than
    the watermark, so ``delay`` must cover how far one topic partition can lag behind another.
    ``close`` also emits the windows still open when a bounded input ends (see :func:`run_windows`).  Returns the committed outputs like :func:`pv_uv_job`.
    """
    run = run or new_run_dir(spark, "pv_uv_windowed")

    def handle(closed: DataFrame, batch_id: int, tables: BatchTables) -> None:
        tables.write(batch_id, views=closed)

    def query(records: DataFrame) -> DataStreamWriter:
        # One watermark serves both stateful steps: copies of a record share its time.
        rows = click_rows(records).withWatermark("timestamp", delay).dropDuplicatesWithinWatermark(
            ["topic", "partition", "offset"]
        )
        upv = rows.groupBy(F.window("timestamp", "10 seconds").alias("w"), "id", C.page(F.col("url")).alias("page")).agg(
            F.count(F.lit(1)).alias("cnt")
        ).select(
            F.unix_millis(F.col("w.start")).alias("window_start"), F.unix_millis(F.col("w.end")).alias("window_end"),
            "id", "page", "cnt",
        )
        return upv.writeStream.outputMode("append").foreachBatch(batches(run, handle))

    run_windows(spark, records, run, query, trigger, close)
    return pv_uv_result(spark, BatchTables(f"{run}/out"))


def windowed_sql_stream(
    spark: SparkSession, records: DataFrame, run: str | None = None, delay: str = "10 seconds",
    trigger: dict | None = None, close: bool = False,
) -> DataFrame:
    """Windowed SQL run as a streaming query over the click stream's view, in append mode.

    The view ``click_stream`` carries a watermark on ``time_ltz``; Spark emits each
    (window, user) count once the watermark passes the window's end and drops
    clicks that arrive later.  Results go to Spark's exactly-once Parquet sink.
    ``close`` also emits the windows still open when a bounded input ends.
    """
    run = run or new_run_dir(spark, "windowed_sql")
    out = f"{run}/out"

    def query(records: DataFrame) -> DataStreamWriter:
        return _window_counts(spark, records, delay).writeStream.outputMode("append").format("parquet").option("path", out)

    run_windows(spark, records, run, query, trigger, close)
    return spark.read.schema(_COUNTS).parquet(out)


def _window_counts(spark: SparkSession, records: DataFrame, delay: str) -> DataFrame:
    """Clicks per event-time window and user, as SQL over the stream registered as ``click_stream``."""
    name = table.register_click_stream(click_rows(records), "click_stream", delay, once=True)
    return table.run(spark, "stream_window_counts", clicks=name)


def window_top_users_stream(
    spark: SparkSession, records: DataFrame, run: str | None = None, n: int = 3, delay: str = "10 seconds",
    trigger: dict | None = None, close: bool = False,
) -> DataFrame:
    """The n most active users of each closed 10 s event-time window, on a stream.

    Window counts run in ``append`` mode, so a micro-batch holds whole windows that
    the watermark has closed; ranking inside ``foreachBatch`` is then exact, and
    ranks are never revised.  ``close`` also ranks the windows still open when a bounded input
    ends.  Returns ``window_start, id, cnt, rn``.
    """
    run = run or new_run_dir(spark, "window_top_users")

    def handle(closed: DataFrame, batch_id: int, tables: BatchTables) -> None:
        ranked = top_n(closed, ["window_start"], [F.desc("cnt"), F.asc("id")], n)
        tables.write(batch_id, top=ranked.select("window_start", "id", "cnt", "rn"))

    def query(records: DataFrame) -> DataStreamWriter:
        return _window_counts(spark, records, delay).writeStream.outputMode("append").foreachBatch(batches(run, handle))

    run_windows(spark, records, run, query, trigger, close)
    return BatchTables(f"{run}/out").read(spark, "top", "window_start bigint, id string, cnt bigint, rn int").drop("batch_id")


# The raw archive job.


def raw_archive_job(
    spark: SparkSession,
    records: DataFrame,
    run: str | None = None,
    *,
    zone: str = "UTC",
    prefix: str = "clickEvent",
    suffix: str = ".txt",
    max_file_bytes: int = days.GIB,
    trigger: dict | None = None,
    decoded: bool = False,
    after_write: Callable[[int], None] | None = None,
) -> str:
    """Archive every message with a readable ts under ``<run>/archive/dt=yyyyMMdd``.

    With ``decoded`` the clicks in those messages are written to ``<run>/out/decoded`` as a second
    output.  For a stream that runs for good, :func:`~tidemark.sinks.archive.rolling_trigger` gives a ``trigger`` that
    bounds how long files stay open.  ``after_write`` is called when a batch's files are written and
    before Spark notes the batch as done.  Returns ``run``.
    """
    run = run or new_run_dir(spark, "raw_archive")

    def handle(lines: DataFrame, batch_id: int, tables: BatchTables) -> None:
        days.write_days(lines, batch_id, f"{run}/archive", prefix=prefix, suffix=suffix, max_file_bytes=max_file_bytes)
        if decoded:
            tables.write(batch_id, decoded=lines.where("c is not null").select("partition", "offset", "c.*"))
        if after_write is not None:
            after_write(batch_id)

    run_records(records, run, handle, trigger, lambda new: _archive_rows(new, zone))
    return run


def archive_lines(spark: SparkSession, run: str) -> DataFrame:
    """The archive a raw archive run wrote, as ``(value, dt)``."""
    return days.read_days(spark, f"{run}/archive")


# Windowed SQL over the click stream.

_SEEN = "seen_max bigint"


def _largest_ts(rows: DataFrame, before: DataFrame) -> tuple[int | None, int | None]:
    """The largest ``ts`` before a micro-batch, noted in ``before``, and after it."""
    carry = before.agg(F.max("seen_max")).first()[0]
    top = rows.agg(F.max("ts")).first()[0]
    return carry, max((ts for ts in (carry, top) if ts is not None), default=None)


def _seen(spark: SparkSession, seen: int | None) -> DataFrame:
    return spark.createDataFrame([(seen,)], _SEEN).coalesce(1)


def click_sql_job(
    spark: SparkSession, records: DataFrame, run: str | None = None, delay_ms: int = 10_000, trigger: dict | None = None
) -> DataFrame:
    """Per 10 s window and user, clicks counted by SQL over the click table, late clicks dropped.

    The stream is registered as view ``click_stream`` with an event-time column and its watermark, and the job reads
    that view.  In each micro-batch the arrival watermark of every click is computed row by row, starting from the largest
    ``ts`` of earlier batches, and the windowed count runs as SQL over the batch's clicks.  A window is written once no
    further click can count in it, so no row is ever revised; until then its counts wait in ``open``.

    Returns the insert-only changelog ``op, window_start, window_end, id, cnt``, with the windows still open as
    if the input ended here.
    """
    run = run or new_run_dir(spark, "click_sql")
    name = table.register_click_stream(click_rows(records), "click_stream", f"{delay_ms // 1000} seconds")

    def handle(clicks: DataFrame, batch_id: int, tables: BatchTables) -> None:
        session = clicks.sparkSession  # a micro-batch has a session of its own: views and SQL must go through it
        before = tables.of_batch(session, batch_id - 1, "seen", _SEEN)
        carry, seen = _largest_ts(clicks.where(has_instant(F.col("ts"))), before)
        view = f"clicks_of_batch_{batch_id}"
        table.with_arrival_watermark(clicks, delay_ms, ("id", "ts"), carry).createOrReplaceTempView(view)
        counts = table.run(session, "window_counts", clicks=view).union(tables.of_batch(session, batch_id - 1, "open", _COUNTS))
        counts = counts.groupBy("window_start", "window_end", "id").agg(F.sum("cnt").alias("cnt"))
        counts = counts.withColumn("closed", F.coalesce(F.col("window_end") + delay_ms <= F.lit(seen).cast("long"), F.lit(False))).persist()
        tables.write(
            batch_id, counts=counts.where("closed").drop("closed"), open=counts.where("not closed").drop("closed"), seen=_seen(session, seen)
        )
        counts.unpersist()
        session.catalog.dropTempView(view)

    tables = run_records(spark.table(name), run, handle, trigger)
    still_open = tables.of_batch(spark, tables.newest(spark, "offsets", "topic string"), "open", _COUNTS)
    counts = tables.read(spark, "counts", _COUNTS).drop("batch_id").union(still_open)
    return counts.select(F.lit("+I").alias("op"), "window_start", "window_end", "id", "cnt")


# Hourly site metrics with corrections.

_FIRINGS = "window_start bigint, firing int, pv bigint, uv bigint"
_LATE_CLICKS = "window_start bigint, partition int, offset bigint, id string, ts bigint"


def live_hourly_job(
    spark: SparkSession,
    records: DataFrame,
    run: str | None = None,
    *,
    size_ms: int = MS_PER_HOUR,
    delay_ms: int = 18 * 60_000,
    lateness_ms: int = 12 * 60_000,
    trigger: dict | None = None,
) -> DataFrame:
    """Page views and unique visitors per hour of ``ts``, published as hours close and corrected for late clicks.

    An hour is published once a click ``delay_ms`` past its end has arrived.  Each click that comes up to ``lateness_ms``
    later publishes it again; those still later go to the ``late`` output.  Every micro-batch writes what
    it publishes and the visitors of hours that can still change (``open``), which the next one starts from.
    Running the job again on the same ``run`` resumes where it stopped.

    Returns ``output, window_start, firing, pv, uv, partition, offset, id, ts``, with the hours still open as
    if the input ended here.
    """
    run = run or new_run_dir(spark, "live_hourly")
    order = ["timestamp", "partition", "offset"]
    closes = F.col("window_start") + F.lit(size_ms + delay_ms)

    def reached(at: int | None, time):
        return F.coalesce(time <= F.lit(at).cast("long"), F.lit(False))

    def handle(clicks: DataFrame, batch_id: int, tables: BatchTables) -> None:
        session = clicks.sparkSession
        carry, seen = _largest_ts(clicks, tables.of_batch(session, batch_id - 1, "seen", _SEEN))
        rows = lateness.classify(
            clicks.select(*order, "id", "ts"), size_ms=size_ms, delay_ms=delay_ms, lateness_ms=lateness_ms, order=order, initial=carry
        )
        before = tables.of_batch(session, batch_id - 1, "open", hourly.VISITORS)
        late = hourly.numbered_late(rows, before, order).persist()
        visitors = hourly.add_visitors(before, rows, late).persist()
        closing = visitors.where(reached(seen, closes) & ~reached(carry, closes))
        tables.write(
            batch_id,
            result=hourly.first_firings(closing).union(hourly.corrections(visitors, late)),
            late=rows.where(F.col("class") == lateness.TOO_LATE).select("window_start", "partition", "offset", "id", "ts"),
            open=visitors.where(~reached(seen, closes + F.lit(lateness_ms))),
            seen=_seen(session, seen),
        )
        visitors.unpersist()
        late.unpersist()

    tables = run_records(records, run, handle, trigger, click_rows)
    last = tables.newest(spark, "seen", _SEEN)
    ended = tables.of_batch(spark, last, "seen", _SEEN).agg(F.max("seen_max")).first()[0]
    still_open = tables.of_batch(spark, last, "open", hourly.VISITORS).where(~reached(ended, closes))
    result = tables.read(spark, "result", _FIRINGS).drop("batch_id").union(hourly.first_firings(still_open))
    both = result.withColumn("output", F.lit("result")).unionByName(
        tables.read(spark, "late", _LATE_CLICKS).drop("batch_id").withColumn("output", F.lit("late")), allowMissingColumns=True
    )
    return both.select("output", "window_start", "firing", "pv", "uv", "partition", "offset", "id", "ts")


# Late data on a line stream.

_CLASSIFIED = "seq bigint, id string, url string, ts bigint, window_start bigint, window_end bigint, seen_max bigint, class string"
_LABELLED = "output string, seq bigint, window_start bigint, window_end bigint, id string, cnt bigint, firing int"


def late_click_job(
    spark: SparkSession,
    lines: DataFrame,
    run: str | None = None,
    *,
    watched: tuple[str, ...] = ("wu",),
    size_ms: int = TEN_SECONDS,
    delay_ms: int = 3_000,
    lateness_ms: int = 2_000,
    trigger: dict | None = None,
) -> DataFrame:
    """Per-user window counts with a delay and allowed lateness, over a stream of click lines.

    Each micro-batch classes its good lines in arrival order, starting from the largest event time of
    earlier batches.  A window fires in the batch that closes it, and once more for each allowed-late line in the batch that
    brings the line.  A batch writes these firings (``fired``: ``result`` rows and the watched users' rows, ``warn``), their
    report text (``lines``), too-late lines (``late``) and bad ones (``bad``).  Lines of windows that can still
    fire wait in ``open`` for the next batch.

    Returns the union of result, late and warn, with the windows still open as if the input ended here.
    """
    run = run or new_run_dir(spark, "late_clicks")

    def closed(at: int | None, wait: int = delay_ms):
        return F.coalesce(F.col("window_end") + F.lit(wait) <= F.lit(at).cast("long"), F.lit(False))

    def fired(rows: DataFrame) -> DataFrame:
        return lateness.labelled_outputs(rows, watched, size_ms)

    def handle(batch: DataFrame, batch_id: int, tables: BatchTables) -> None:
        session = batch.sparkSession
        good = batch.where("reason is null").select("seq", "id", "url", "ts")
        carry, seen = _largest_ts(good, tables.of_batch(session, batch_id - 1, "seen", _SEEN))
        new = lateness.classify(good, size_ms=size_ms, delay_ms=delay_ms, lateness_ms=lateness_ms, initial=carry)
        new = new.select("seq", "id", "url", "ts", "window_start", "window_end", "seen_max", "class").persist()
        waiting = tables.of_batch(session, batch_id - 1, "open", _CLASSIFIED)
        rows = waiting.union(new.where(F.col("class") != lateness.TOO_LATE)).persist()
        before = fired(waiting.where(closed(carry))).select("output", "window_start", "id", "firing").distinct()
        now = fired(rows.where(closed(seen))).join(before, ["output", "window_start", "id", "firing"], "left_anti").persist()
        tables.write(
            batch_id,
            fired=now.select("output", "seq", "window_start", "window_end", "id", "cnt", "firing"),
            lines=lateness.render_report_lines(now.where("output = 'result'")),
            late=fired(new.where(F.col("class") == lateness.TOO_LATE)),
            bad=batch.where("reason is not null").select("seq", "line", "reason"),
            open=rows.where(~closed(seen, delay_ms + lateness_ms)),
            seen=_seen(session, seen),
        )
        for kept in (now, rows, new):
            kept.unpersist()

    run_stream(parsed_lines(lines).writeStream.foreachBatch(batches(run, handle)), f"{run}/checkpoint", trigger)
    tables = BatchTables(f"{run}/out")
    last = tables.newest(spark, "seen", _SEEN)
    ended = tables.of_batch(spark, last, "seen", _SEEN).agg(F.max("seen_max")).first()[0]
    result = fired(tables.of_batch(spark, last, "open", _CLASSIFIED).where(~closed(ended)))
    for name in ("fired", "late"):
        result = result.union(tables.read(spark, name, _LABELLED).drop("batch_id"))
    return result


# A running total.


def running_total_job(spark: SparkSession, records: DataFrame, run: str | None = None, trigger: dict | None = None) -> DataFrame:
    """One growing count of valid clicks: each micro-batch adds its own and writes the total so far.

    Returns the latest total.
    """

    def handle(clicks: DataFrame, batch_id: int, tables: BatchTables) -> None:
        before = tables.of_batch(clicks.sparkSession, batch_id - 1, "total", "cnt bigint")
        added = clicks.agg(F.count(F.lit(1)).alias("cnt"))
        tables.write(batch_id, total=added.union(before).agg(F.sum("cnt").alias("cnt")).coalesce(1))

    tables = run_records(records, run or new_run_dir(spark, "running_total"), handle, trigger, click_rows)
    return tables.read(spark, "total", "cnt bigint").agg(F.max("cnt").alias("cnt")).where("cnt > 0")


# Word counts on a stream.


def stream_word_count_job(spark: SparkSession, lines: DataFrame, run: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Running count per word; each micro-batch emits only the words whose count changed.

    The counts live in the streaming aggregation's state, restored from the checkpoint on restart.
    Returns the latest count per word.
    """
    run = run or new_run_dir(spark, "stream_word_count")
    counts = tokenize(lines).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))

    def handle(changed: DataFrame, batch_id: int, tables: BatchTables) -> None:
        tables.write(batch_id, changed=changed)

    run_stream(counts.writeStream.outputMode("update").foreachBatch(batches(run, handle)), f"{run}/checkpoint", trigger)
    return BatchTables(f"{run}/out").read(spark, "changed", "word string, cnt bigint").groupBy("word").agg(F.max("cnt").alias("cnt"))


# User code on the workers.

_RECEIVED = "seq bigint, id string, url string, ts bigint"


def deliver(lines: DataFrame, writer: RowWriter, run: str) -> BatchTables:
    """Hand every good click line of a stream to ``writer`` on the workers; its lines of text are kept in ``received``."""
    tables = BatchTables(f"{run}/out")

    def handle(batch: DataFrame, batch_id: int) -> None:
        tables.write(batch_id, received=batch.mapInArrow(handed_to(writer, batch_id), "line string"))

    run_stream(valid_lines(lines).writeStream.foreachBatch(handle), f"{run}/checkpoint")
    return tables


def custom_sink_job(spark: SparkSession, lines: DataFrame, run: str | None = None) -> DataFrame:
    """Deliver good click lines to a JSON-lines writer and return what it received, once per line."""
    tables = deliver(lines, JsonLinesWriter(), run or new_run_dir(spark, "custom_sink"))
    got = tables.read(spark, "received", "line string").select(F.from_json("line", _RECEIVED).alias("row"))
    return got.select("row.*").dropDuplicates(["seq"])


def delivery_job(
    spark: SparkSession, records: DataFrame, destination: Destination, run: str | None = None, tries: int = 3, trigger: dict | None = None
) -> str:
    """Deliver the valid clicks of a topic to a destination that takes each micro-batch whole or not at all.

    It gets ``partition, offset, id, url, ts``.  A batch that fails ``tries`` times stops the stream; run again on the same
    ``run``, it goes on with that batch.  Returns ``run``.
    """
    run = run or new_run_dir(spark, "delivery")

    def handle(clicks: DataFrame, batch_id: int, tables: BatchTables) -> None:
        deliver_whole(clicks.select("partition", "offset", "id", "url", "ts"), batch_id, destination, tries)

    run_records(records, run, handle, trigger, click_rows)
    return run


# Plain streams to files.


def to_files(spark: SparkSession, stream: DataFrame, run: str, trigger: dict | None = None) -> DataFrame:
    """Write a stream with Spark's exactly-once Parquet sink and read the result back."""
    out = f"{run}/out"
    run_stream(stream.writeStream.format("parquet").option("path", out), f"{run}/checkpoint", trigger)
    return spark.read.schema(stream.schema).parquet(out)


def topic_values_job(spark: SparkSession, records: DataFrame, run: str | None = None) -> DataFrame:
    """Each record of the topic once, with its value as text: ``partition, offset, value``."""
    values = records.select("topic", "partition", "offset", F.col("value").cast("string").alias("value"))

    def handle(new: DataFrame, batch_id: int, tables: BatchTables) -> None:
        tables.write(batch_id, values=new.drop("topic"))

    tables = run_records(values, run or new_run_dir(spark, "topic_values"), handle)
    return tables.read(spark, "values", "partition int, offset bigint, value string").drop("batch_id")


def line_stream_job(spark: SparkSession, lines: DataFrame, run: str | None = None) -> DataFrame:
    """Every line arriving on a line stream, unchanged: ``seq, line``."""
    run = run or new_run_dir(spark, "line_stream")
    return to_files(spark, lines.select("seq", "line"), run)


def stream_as_table_job(spark: SparkSession, lines: DataFrame, run: str | None = None, name: str = "lines") -> DataFrame:
    """Register a text stream as table ``name`` with its text column called ``line``; select all of it."""
    run = run or new_run_dir(spark, "stream_as_table")
    text_col = [c for c in lines.columns if c != "seq"][0]
    lines.withColumnRenamed(text_col, "line").createOrReplaceTempView(name)
    view = spark.sql(f"SELECT seq, line FROM {name}")
    print(view.schema.simpleString())
    return to_files(spark, view, run)


def processing_time_job(spark: SparkSession, lines: DataFrame, run: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Good lines per user in 10 s windows of arrival (processing) time, summed over windows.

    Arrival time only grows, so a zero-delay watermark on it closes old windows and
    drops their state without ever dropping a line.
    """
    run = run or new_run_dir(spark, "processing_time")
    good = valid_lines(lines).withColumn("arrival", F.current_timestamp()).withWatermark("arrival", "0 seconds")
    counts = good.groupBy(F.window("arrival", "10 seconds").alias("w"), "id").agg(F.count(F.lit(1)).alias("cnt"))
    flat = counts.select(F.unix_millis(F.col("w.start")).alias("window_start"), "id", "cnt")

    def handle(changed: DataFrame, batch_id: int, tables: BatchTables) -> None:
        tables.write(batch_id, changed=changed)

    run_stream(flat.writeStream.outputMode("update").foreachBatch(batches(run, handle)), f"{run}/checkpoint", trigger)
    changed = BatchTables(f"{run}/out").read(spark, "changed", "window_start bigint, id string, cnt bigint")
    return changed.groupBy("window_start", "id").agg(F.max("cnt").alias("cnt")).groupBy("id").agg(F.sum("cnt").alias("cnt"))


def labelled_fanout_job(spark: SparkSession, records: DataFrame, run: str | None = None, trigger: dict | None = None) -> DataFrame:
    """One read of the click stream feeds two tables: ``decoded`` clicks and ``raw`` archive lines.

    Returns their union with the label: ``output, partition, offset, id, url, ts, raw``.
    """

    def parse(records: DataFrame) -> DataFrame:
        key = ["topic", "partition", "offset"]
        parsed = records.select(*key, C.message_text(F.col("value")).alias("raw"), C.parse_message(F.col("value")).alias("v"))
        fields = parsed.select(*key, "raw", C.raw_click(F.col("v")).alias("c"), C.json_ts(F.col("v")).alias("archive_ts"))
        return fields.withColumn("c", F.when(C.is_click(F.col("c")), F.col("c")))

    def handle(new: DataFrame, batch_id: int, tables: BatchTables) -> None:
        tables.write(
            batch_id,
            decoded=new.where("c.ts is not null").select("partition", "offset", "c.id", "c.url", "c.ts"),
            raw=new.where("archive_ts is not null").select("partition", "offset", "raw"),
        )

    tables = run_records(records, run or new_run_dir(spark, "fanout"), handle, trigger, parse)
    decoded = tables.read(spark, "decoded", "partition int, offset bigint, id string, url string, ts bigint").withColumn("output", F.lit("decoded"))
    raw = tables.read(spark, "raw", "partition int, offset bigint, raw string").withColumn("output", F.lit("raw"))
    return decoded.unionByName(raw, allowMissingColumns=True).select("output", "partition", "offset", "id", "url", "ts", "raw")


# Entry points over a folder of replayable tables.


def replayed_records(spark: SparkSession, folder: str) -> DataFrame:
    return topics.envelope_stream(spark, folder, "click_records")


def replayed_lines(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return line_sources.line_stream(spark, folder, name)
