"""The streaming jobs run over a folder of tables replayed as streams.

Each function takes a SparkSession and a folder holding ``click_records``,
``click_lines`` or ``text_lines`` as Parquet, replays the table as a stream through
the job (``availableNow``), writes under a fresh folder of ``spark.checkpoint.dir``
and returns what the job wrote, read back.  On a cluster the same jobs take a
Kafka stream from :func:`tidemark.sources.topics.kafka_stream` instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.clicks import encode_click
from ..functions.times import format_time
from ..operators.lines import valid_lines
from ..sinks import archive as days
from ..sinks.topics import publish
from ..sources import tables
from ..workspace import new_run_dir
from . import carts, jobs, profiles, rankings, watches

ARCHIVE_PREFIX, ARCHIVE_SUFFIX = "clickEvent", ".txt"


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.replayed_records(spark, folder)


def pv_uv_job(spark: SparkSession, folder: str) -> DataFrame:
    """The page-view job over the replayed click topic."""
    return jobs.pv_uv_job(spark, _records(spark, folder))


def running_total(spark: SparkSession, folder: str) -> DataFrame:
    """The running count of valid clicks over the replayed click topic; its final value."""
    return jobs.running_total_job(spark, _records(spark, folder))


def pv_uv_windowed_job(spark: SparkSession, folder: str, delay: str = "1 hour") -> DataFrame:
    """The page-view job with Spark's event-time windows and watermark over the replayed topic.

    Every window is emitted; records over ``delay`` behind the newest one of earlier batches are dropped.
    """
    return jobs.pv_uv_windowed_job(spark, _records(spark, folder), delay=delay, close=True)


def windowed_sql_stream(spark: SparkSession, folder: str, delay: str = "10 seconds") -> DataFrame:
    """Windowed click counts per user as streaming SQL in append mode over the replayed topic."""
    return jobs.windowed_sql_stream(spark, _records(spark, folder), delay=delay, close=True)


def window_top_users_stream(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """The n most active users of each closed 10 s window, ranked on the replayed stream."""
    return jobs.window_top_users_stream(spark, _records(spark, folder), n=n, close=True)


def top_users_changelog(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """The n most active users per 10 s window as inserts and retractions, after each minute of the replayed topic."""
    return rankings.top_users_changelog_job(spark, _records(spark, folder), n=n, close=True)


def error_watchlist(spark: SparkSession, folder: str) -> DataFrame:
    """What users do in the ten minutes after an error page, over the replayed topic."""
    return watches.error_watchlist_job(spark, _records(spark, folder))


def user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """One current profile per user from the replayed topic, deleted by the topic's tombstones."""
    return profiles.user_profiles_job(spark, _records(spark, folder))


def abandoned_carts(spark: SparkSession, folder: str) -> DataFrame:
    """Shoppers who left their cart for 30 minutes, with the product they viewed last, over the replayed topic."""
    return carts.abandoned_carts_job(spark, _records(spark, folder))


def live_hourly_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly page views and unique visitors over the replayed topic, with corrections and too-late clicks."""
    return jobs.live_hourly_job(spark, _records(spark, folder))


def click_sql_job(spark: SparkSession, folder: str) -> DataFrame:
    """The windowed SQL job over the replayed click topic."""
    return jobs.click_sql_job(spark, _records(spark, folder))


def raw_click_archive_job(spark: SparkSession, folder: str) -> DataFrame:
    """The raw archive job over the replayed click topic; returns the archive as ``(value, dt)``."""
    run = jobs.raw_archive_job(spark, _records(spark, folder), decoded=True)
    return jobs.archive_lines(spark, run)


def daily_archive(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """Messages archived under the day of their ts, read back as ``(value, dt)``."""
    run = jobs.raw_archive_job(spark, _records(spark, folder), zone=zone)
    return jobs.archive_lines(spark, run)


def resumable_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The archive job, stopped between writing and committing its first batch and then restarted."""
    run, stopped = new_run_dir(spark, "resumable_ingest"), []

    def stop(batch_id: int) -> None:
        stopped.append(batch_id)
        raise InterruptedError(f"stopped before batch {batch_id} was noted as done")

    try:
        jobs.raw_archive_job(spark, _records(spark, folder), run, after_write=stop)
    except StreamingQueryException:
        if not stopped:
            raise
    jobs.raw_archive_job(spark, _records(spark, folder), run)
    return jobs.archive_lines(spark, run)


def archive_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """The archive table filed as text files under its days, each day then merged into few files."""
    root = f"{new_run_dir(spark, 'archive_compaction')}/archive"
    days.file_lines(tables.click_archive(spark, folder), root)
    days.compact_days(spark, root)
    return days.read_days(spark, root)


def user_erasure(spark: SparkSession, folder: str, users: Sequence[str] = ("u2626801993", "u1302111034")) -> DataFrame:
    """The archive table filed under its days, without the lines of users who asked for deletion."""
    root = f"{new_run_dir(spark, 'user_erasure')}/archive"
    days.file_lines(tables.click_archive(spark, folder), root)
    days.erase_users(spark, root, spark.createDataFrame([(user,) for user in users], "id string"))
    return days.read_days(spark, root)


def rolling_files(spark: SparkSession, folder: str, max_file_bytes: int = days.GIB) -> DataFrame:
    """Archived lines per day and whether every part file is within the size limit."""
    run = jobs.raw_archive_job(spark, _records(spark, folder), max_file_bytes=max_file_bytes)
    report = days.day_file_report(spark, f"{run}/archive", ARCHIVE_PREFIX, ARCHIVE_SUFFIX, max_file_bytes)
    return report.select("dt", "lines", F.col("small").alias("ok"))


def named_files(spark: SparkSession, folder: str, prefix: str = ARCHIVE_PREFIX, suffix: str = ARCHIVE_SUFFIX) -> DataFrame:
    """Archived lines per day and whether every part file carries the prefix and suffix."""
    run = jobs.raw_archive_job(spark, _records(spark, folder), prefix=prefix, suffix=suffix)
    report = days.day_file_report(spark, f"{run}/archive", prefix, suffix, days.GIB)
    return report.select("dt", "lines", F.col("named").alias("ok"))


def labelled_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded clicks and raw archive lines from one read of the replayed topic."""
    return jobs.labelled_fanout_job(spark, _records(spark, folder))


def topic_values(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's value as text, from the replayed topic."""
    return jobs.topic_values_job(spark, _records(spark, folder))


def late_click_job(spark: SparkSession, folder: str) -> DataFrame:
    """The late-data job over the click lines replayed as a stream."""
    return jobs.late_click_job(spark, jobs.replayed_lines(spark, folder, "click_lines"))


def stream_word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Running word counts over the text lines replayed as a stream."""
    return jobs.stream_word_count_job(spark, jobs.replayed_lines(spark, folder, "text_lines"))


def stream_as_table(spark: SparkSession, folder: str) -> DataFrame:
    """The text lines stream registered as a table with column ``line``."""
    return jobs.stream_as_table_job(spark, jobs.replayed_lines(spark, folder, "text_lines"))


def line_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The click lines read as a stream, unchanged."""
    return jobs.line_stream_job(spark, jobs.replayed_lines(spark, folder, "click_lines"))


def custom_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Good click lines handed to writer code on the workers; what the writer received."""
    return jobs.custom_sink_job(spark, jobs.replayed_lines(spark, folder, "click_lines"))


def processing_time_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Good lines per user counted in arrival-time windows, summed over windows."""
    return jobs.processing_time_job(spark, jobs.replayed_lines(spark, folder, "click_lines"))


def topic_publish(spark: SparkSession, folder: str, topic: str = "shop.click.raw", servers: str | None = None) -> DataFrame:
    """Good click lines published as records keyed by user with JSON values; read back as text."""
    good = valid_lines(tables.click_lines(spark, folder))
    records = good.select(
        F.col("id").alias("key"),
        encode_click(F.col("id"), F.col("url"), format_time(F.col("ts")), F.col("ts")).alias("value"),
    )
    if servers:
        publish(records, topic, servers=servers)
        from ..sources.topics import kafka_table

        back = kafka_table(spark, servers, topic)
    else:
        run = new_run_dir(spark, "topic_publish")
        publish(records, topic, folder=run)
        back = spark.read.parquet(f"{run}/{topic}")
    return back.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
