"""Batch jobs over the click tables, one function per report.

Each function takes a SparkSession and the folder holding the tables
(``click_records``, ``click_lines``, ``text_lines``, ``click_archive`` as Parquet)
and returns a lazy DataFrame; nothing is collected.  Stream jobs that write files
live in :mod:`tidemark.streaming` and :mod:`tidemark.sinks`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions import clicks as C
from .functions.times import MS_PER_HOUR, day_bucket as day_bucket_of, event_time as event_time_of
from .functions.times import format_time as format_time_of
from .functions.times import has_date, window_start
from .operators import approx, archive, changelog as changes, journeys, lateness, quality, robots, traffic, trends, visitors, words
from .operators.lines import parsed_lines, valid_lines
from .operators.records import archivable, click_rows, clicks, decoded, once
from .plans import click_table as table
from .sinks import history
from .sources import tables
from .workspace import new_run_dir, written

TEN_SECONDS = 10_000


def _clicks(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return clicks(tables.click_records(spark, folder), *columns)


def _classified(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return lateness.classify(valid_lines(tables.click_lines(spark, folder)), **kw)


# Windowed views by record time: the page-view cascade.


def user_page_views(spark: SparkSession, folder: str) -> DataFrame:
    """Views per 10-second record-time window, user and page."""
    return traffic.user_page_views(_clicks(spark, folder, "t", "id", "url"), "t", TEN_SECONDS)


def user_views(spark: SparkSession, folder: str) -> DataFrame:
    """Views per 10-second record-time window and user."""
    return traffic.user_views(_clicks(spark, folder, "t", "id"), "t", TEN_SECONDS)


def page_views(spark: SparkSession, folder: str) -> DataFrame:
    """Views per 10-second record-time window and page."""
    return traffic.page_views(_clicks(spark, folder, "t", "url"), "t", TEN_SECONDS)


def site_pv(spark: SparkSession, folder: str) -> DataFrame:
    """Site page views per 10-second record-time window."""
    return traffic.site_pv(_clicks(spark, folder, "t"), "t", TEN_SECONDS)


def site_uv(spark: SparkSession, folder: str) -> DataFrame:
    """Exact site unique visitors per 10-second record-time window."""
    return traffic.site_uv(_clicks(spark, folder, "t", "id"), "t", TEN_SECONDS)


# SQL over the click table (event time = ts, 10 s watermark).


def _click_view(spark: SparkSession, folder: str) -> str:
    return table.register_click_table(spark, tables.click_records(spark, folder), "timed_clicks", fields=("id", "ts"))


def sql_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per 10-second event-time window and user, in SQL, late clicks dropped."""
    return table.run(spark, "window_counts", clicks=_click_view(spark, folder))


def sql_group_window(spark: SparkSession, folder: str) -> DataFrame:
    """The grouped-window SQL form: window start, user, count."""
    return table.run(spark, "group_window", clicks=_click_view(spark, folder))


def window_top_users(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """The n most active users of each 10-second window, in SQL."""
    return table.run(spark, "window_top_users", clicks=_click_view(spark, folder), n=str(int(n)))


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every row and column of the click table, late clicks included."""
    name = "click_listing"
    table.click_listing(tables.click_records(spark, folder)).createOrReplaceTempView(name)
    return table.run(spark, "table_scan", clicks=name)


def json_stream_table(spark: SparkSession, folder: str) -> DataFrame:
    """The click table, registered as ``clicks`` with its watermark, listed with topic positions."""
    return table.run(spark, "table_listing", clicks=table.register_click_table(spark, tables.click_records(spark, folder)))


def running_total(spark: SparkSession, folder: str) -> DataFrame:
    """The final value of the running count of all valid clicks."""
    return _clicks(spark, folder, "ts").agg(F.count(F.lit(1)).alias("cnt"))


# Event-time summaries.


def hourly_pv_uv(spark: SparkSession, folder: str) -> DataFrame:
    """Page views and exact unique visitors per hour of event time."""
    return traffic.pv_uv(_clicks(spark, folder, "id", "ts"), MS_PER_HOUR, "ts")


def daily_pv_uv(spark: SparkSession, folder: str) -> DataFrame:
    """Page views and exact unique visitors per UTC day."""
    return traffic.daily_pv_uv(_clicks(spark, folder, "id", "ts"))


def page_unique_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Views and exact distinct users per hour and page."""
    return traffic.page_unique_visitors(_clicks(spark, folder, "id", "url", "ts"), MS_PER_HOUR)


def window_top_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The three most viewed pages of each hour."""
    return traffic.window_top_pages(_clicks(spark, folder, "url", "ts"), 3, MS_PER_HOUR)


def product_views(spark: SparkSession, folder: str) -> DataFrame:
    """Views and distinct viewers per product."""
    return traffic.product_views(_clicks(spark, folder, "id", "url"))


def daily_top_users(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most active users of each UTC day."""
    return traffic.daily_top_users(_clicks(spark, folder, "id", "ts"), 10)


def approx_site_uv(spark: SparkSession, folder: str) -> DataFrame:
    """Exact page views and approximate unique visitors per hour."""
    return approx.approx_site_uv(_clicks(spark, folder, "id", "ts"))


def approx_page_uv(spark: SparkSession, folder: str) -> DataFrame:
    """Exact views and approximate distinct users per hour and page."""
    return approx.approx_page_uv(_clicks(spark, folder, "id", "url", "ts"))


def approx_event_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of record time minus event time."""
    return approx.lag_quantiles(_clicks(spark, folder, "t", "ts"))


# What users do one click after another.


def session_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's sessions, split at 30 minutes without a click, with entry page, exit page and length."""
    return journeys.sessions(_clicks(spark, folder, "id", "url", "ts"))


def funnel_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour, the users who reach product page, cart and each checkout step in that order."""
    return journeys.funnel(click_rows(tables.click_records(spark, folder), "id", "url", "ts"))


def search_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Searches and users per search term, and how often a product view follows within 30 minutes."""
    return journeys.search_terms(click_rows(tables.click_records(spark, folder), "id", "url", "ts"))


def viewed_next_products(spark: SparkSession, folder: str) -> DataFrame:
    """For each product, the ten products that most users went on to view next."""
    return journeys.next_products(click_rows(tables.click_records(spark, folder), "id", "url", "ts"))


def daily_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Users by the day they were first seen, and how many return on each later day, over archive and topic."""
    live = click_rows(tables.click_records(spark, folder), "id", "ts").select("id", "ts")
    return journeys.retention(archive.archive_clicks(tables.click_archive(spark, folder)).select("id", "ts").union(live))


def rolling_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Exact unique visitors of the last hour, day and week at every hour, from stored hourly sets of archive and topic."""
    live = click_rows(tables.click_records(spark, folder), "id", "ts").select("id", "ts")
    seen = archive.archive_clicks(tables.click_archive(spark, folder)).select("id", "ts").union(live).where(has_date(F.col("ts")))
    hours = written(seen.select("id", window_start(F.col("ts"), MS_PER_HOUR).alias("ts")).distinct(), "visitor-hours")
    users = written(visitors.numbered(hours), "visitor-numbers")
    return visitors.rolling_visitors(written(visitors.hourly_sets(hours, users), "visitor-sets"))


def section_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated visitors that any two sections of the site share per UTC day, from stored hourly sketches."""
    seen = click_rows(tables.click_records(spark, folder), "id", "url", "ts")
    return visitors.daily_overlaps(written(visitors.hourly_sketches(seen), "section-sketches"))


def traffic_without_robots(spark: SparkSession, folder: str, rule: robots.Rule = robots.rapid) -> DataFrame:
    """Hourly views and visitors without robots, which a replaceable rule finds and a table of its own keeps."""
    seen = written(_clicks(spark, folder, "id", "url", "ts").select("id", "url", "ts"), "clicks")
    return robots.traffic_by_kind(seen, written(robots.find_robots(seen, rule), "robots"))


def trending_products(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The n trending products of each hour, by a replaceable score in which views fade."""
    return trends.trending_products(written(_clicks(spark, folder, "url", "ts").select("url", "ts"), "clicks"), n)


# Record-level views of the topic.


def click_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Each record once, with key and value as text."""
    rows = tables.click_records(spark, folder).select(
        "topic", "partition", "offset",
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"), "timestamp",
    )
    return once(rows)


def topic_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Every record with its key beside the decoded click (nulls when not a click)."""
    rows = decoded(tables.click_records(spark, folder)).select(
        "topic", "partition", "offset", F.col("key_text").alias("key"), "id", "url", "time", "ts"
    )
    return once(rows).drop("topic")


def parse_json_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Every record decoded, with ``bad`` set for messages that are not clicks."""
    rows = decoded(tables.click_records(spark, folder)).select("topic", "partition", "offset", "id", "url", "time", "ts")
    return once(rows).select("partition", "offset", "id", "url", "time", "ts", F.col("ts").isNull().alias("bad"))


def normalize_url(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid click's URL and its page (the URL without the query string)."""
    return _clicks(spark, folder, "url").select("partition", "offset", "url", C.page(F.col("url")).alias("page"))


def tumbling_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Valid clicks with their 10-second event-time window bounds."""
    ws = window_start(F.col("ts"), TEN_SECONDS)
    return _clicks(spark, folder, "id", "url", "ts").select(
        "id", "url", "ts", ws.alias("window_start"), (ws + F.lit(TEN_SECONDS)).alias("window_end"),
        (ws + F.lit(TEN_SECONDS - 1)).alias("window_time"),
    )


def day_bucket(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """Day folder ``yyyyMMdd`` of each archivable record."""
    rows = archivable(tables.click_records(spark, folder))
    return rows.select("partition", "offset", day_bucket_of(F.col("ts"), zone).alias("dt"))


def encode_json_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Valid clicks encoded back into compact JSON."""
    return _clicks(spark, folder, "id", "url", "time", "ts").select(
        "partition", "offset", C.encode_click(F.col("id"), F.col("url"), F.col("time"), F.col("ts")).alias("json")
    )


def record_time_watermark(spark: SparkSession, folder: str, delay_ms: int = 3_000) -> DataFrame:
    """Each record with the watermark from record times before it."""
    rows = once(tables.click_records(spark, folder).select(
        "topic", "partition", "offset", F.unix_millis("timestamp").alias("t")
    ))
    marked = lateness.watermarks(rows, delay_ms, order=("t", "partition", "offset"), value="t")
    return marked.select("partition", "offset", "t", "watermark")


# Quality reports.


def bad_click_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Records that are not valid clicks, with the reason, written to a table of their own."""
    return written(quality.bad_clicks(tables.click_records(spark, folder)), "bad_clicks")


def bad_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Click lines that do not parse, with the reason, written to a table of their own."""
    return written(quality.bad_lines(tables.click_lines(spark, folder)), "bad_lines")


def retry_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Messages the producer sent more than once."""
    return quality.retry_duplicates(tables.click_records(spark, folder))


def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Offset range, records and missing offsets per topic partition."""
    return quality.offset_gaps(tables.click_records(spark, folder))


def partition_watermark_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How far each partition's latest record time trails the topic's."""
    return quality.partition_lag(tables.click_records(spark, folder))


def time_mismatch_report(spark: SparkSession, folder: str) -> DataFrame:
    """Valid clicks whose time text disagrees with ts."""
    return quality.time_mismatches(tables.click_records(spark, folder))


def envelope_key_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Valid clicks whose record key is missing or differs from the id."""
    return quality.key_mismatches(tables.click_records(spark, folder))


# Click lines: parsing and lateness.


def parse_csv_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Every line split into id, url and ts, with ``bad`` set for lines that do not parse."""
    rows = parsed_lines(tables.click_lines(spark, folder))
    return rows.select("seq", "id", "url", "ts", F.col("reason").isNotNull().alias("bad"))


def event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each good line's ts as an instant."""
    return valid_lines(tables.click_lines(spark, folder)).select("seq", "ts", event_time_of(F.col("ts")).alias("event_time"))


def format_time(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """Each good line's ts as producer wall-clock text."""
    return valid_lines(tables.click_lines(spark, folder)).select("seq", "ts", format_time_of(F.col("ts"), zone).alias("time"))


def render_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Report lines of per-user 10-second window counts of all good lines."""
    rows = traffic.with_window(valid_lines(tables.click_lines(spark, folder)), "ts", TEN_SECONDS)
    counts = rows.groupBy("window_start", "window_end", "id").agg(F.count(F.lit(1)).alias("cnt"))
    return lateness.render_report_lines(counts)


def lateness_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Each good line classed on time, allowed late or too late."""
    return _classified(spark, folder).select("seq", "id", "window_start", "class")


def payload_watermark(spark: SparkSession, folder: str, delay_ms: int = 3_000) -> DataFrame:
    """Each good line with the watermark in force on arrival and whether it is behind."""
    marked = lateness.watermarks(valid_lines(tables.click_lines(spark, folder)), delay_ms)
    behind = F.coalesce(F.col("ts") <= F.col("watermark"), F.lit(False))
    return marked.select("seq", "ts", "watermark", behind.alias("behind"))


def window_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and 10-second window, clicks counted when the window closes (3 s delay)."""
    return lateness.window_report(_classified(spark, folder, lateness_ms=0))


def allowed_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Window firings per user with 3 s delay and 2 s allowed lateness."""
    return lateness.firings(_classified(spark, folder))


def late_events(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that missed their window's grace period, written to a table of their own."""
    return written(lateness.late_rows(_classified(spark, folder)), "late_events")


def watchlist_events(spark: SparkSession, folder: str, watched: tuple[str, ...] = ("wu",)) -> DataFrame:
    """Counted rows of a watched user's window, repeated at every firing, written to a table of their own."""
    return written(lateness.watched_rows(_classified(spark, folder), watched), "watchlist_events")


def late_rate_by_window(spark: SparkSession, folder: str) -> DataFrame:
    """Per window, on-time, allowed-late and too-late counts."""
    return lateness.late_rate(_classified(spark, folder))


def late_click_job(spark: SparkSession, folder: str, watched: tuple[str, ...] = ("wu",)) -> DataFrame:
    """Firings, too-late rows and watched-user rows as one labelled result (batch form)."""
    return lateness.labelled_outputs(_classified(spark, folder), watched)


def changelog(spark: SparkSession, folder: str, block_rows: int = 1000) -> DataFrame:
    """Per-user count changes between snapshots every ``block_rows`` good lines."""
    return changes.changelog(valid_lines(tables.click_lines(spark, folder)), block_rows)


# Text.


def bounded_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The text lines as a table, unchanged."""
    return tables.text_lines(spark, folder).select("seq", "line")


def tokenize_words(spark: SparkSession, folder: str) -> DataFrame:
    """One row per cleaned token with its line and position."""
    return words.tokenize(tables.text_lines(spark, folder))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Final count of each word."""
    return words.word_count(tables.text_lines(spark, folder))


def batch_word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """The batch word-count job over all text lines."""
    return words.word_count(tables.text_lines(spark, folder))


def running_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per token, the running count of its word."""
    return words.running_word_count(tables.text_lines(spark, folder))


def top_words(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The n most frequent words."""
    return words.top_words(tables.text_lines(spark, folder), n)


def approx_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words making up at least 0.1% of all tokens, found in bounded memory."""
    return words.frequent_words(tables.text_lines(spark, folder))


# The archive.


def archive_day_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, valid clicks, users and misfiled lines per archive day folder."""
    return archive.day_counts(tables.click_archive(spark, folder))


def archive_backfill_pv_uv(spark: SparkSession, folder: str, days: list[str] | None = None) -> DataFrame:
    """Hourly page views and unique visitors recomputed from the archive."""
    return archive.backfill_pv_uv(tables.click_archive(spark, folder), days)


def click_history(spark: SparkSession, folder: str) -> DataFrame:
    """Archived and live clicks merged into one clean table by day, each click once."""
    root = new_run_dir(spark, "click_history")
    history.merge_messages(spark, root, tables.click_archive(spark, folder))
    history.merge_messages(spark, root, tables.click_records(spark, folder))
    return history.read_history(spark, root)
