"""Page views and unique visitors per window, user, page, product and day.

Distinct visitors are exact and computed in two aggregation steps: first per
``(window, ..., id)``, then per window, counting those rows.  Both steps aggregate
partially before their shuffle, so a user holding a large share of all clicks is
combined inside each task instead of flooding one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.clicks import page, product_id
from ..functions.times import MS_PER_HOUR, day_text, utc_day_number, window_start
from .ranking import top_n

TEN_SECONDS = 10_000


def with_window(df: DataFrame, time_col: str, size_ms: int) -> DataFrame:
    """Add ``window_start`` and ``window_end`` (epoch ms) of ``time_col``."""
    ws = window_start(F.col(time_col), size_ms)
    return df.withColumn("window_start", ws).withColumn("window_end", ws + F.lit(size_ms))


def user_page_views(clicks: DataFrame, time_col: str = "t", size_ms: int = TEN_SECONDS) -> DataFrame:
    """Views per window, user and page (the URL without its query string)."""
    rows = with_window(clicks.withColumn("page", page(F.col("url"))), time_col, size_ms)
    return rows.groupBy("window_start", "window_end", "id", "page").agg(F.count(F.lit(1)).alias("cnt"))


def user_views(clicks: DataFrame, time_col: str = "t", size_ms: int = TEN_SECONDS) -> DataFrame:
    """Views per window and user."""
    rows = with_window(clicks, time_col, size_ms)
    return rows.groupBy("window_start", "window_end", "id").agg(F.count(F.lit(1)).alias("cnt"))


def page_views(clicks: DataFrame, time_col: str = "t", size_ms: int = TEN_SECONDS) -> DataFrame:
    """Views per window and page; views, not distinct users."""
    rows = with_window(clicks.withColumn("page", page(F.col("url"))), time_col, size_ms)
    return rows.groupBy("window_start", "window_end", "page").agg(F.count(F.lit(1)).alias("cnt"))


def site_pv(clicks: DataFrame, time_col: str = "t", size_ms: int = TEN_SECONDS) -> DataFrame:
    """Views of the whole site per window, labelled ``pv``."""
    rows = with_window(clicks, time_col, size_ms)
    out = rows.groupBy("window_start", "window_end").agg(F.count(F.lit(1)).alias("cnt"))
    return out.select("window_start", "window_end", F.lit("pv").alias("metric"), "cnt")


def site_uv(clicks: DataFrame, time_col: str = "t", size_ms: int = TEN_SECONDS) -> DataFrame:
    """Exact distinct users of the whole site per window, labelled ``uv``."""
    per_user = user_views(clicks, time_col, size_ms)
    out = per_user.groupBy("window_start", "window_end").agg(F.count(F.lit(1)).alias("cnt"))
    return out.select("window_start", "window_end", F.lit("uv").alias("metric"), "cnt")


# The cascade: each summary derived from the one before, as a streaming job emits them.


def users_from_user_pages(upv: DataFrame) -> DataFrame:
    return upv.groupBy("window_start", "window_end", "id").agg(F.sum("cnt").alias("cnt"))


def pages_from_user_pages(upv: DataFrame) -> DataFrame:
    return upv.groupBy("window_start", "window_end", "page").agg(F.sum("cnt").alias("cnt"))


def pv_from_users(uv: DataFrame) -> DataFrame:
    out = uv.groupBy("window_start", "window_end").agg(F.sum("cnt").alias("cnt"))
    return out.select("window_start", "window_end", F.lit("pv").alias("metric"), "cnt")


def pv_uv(clicks: DataFrame, size_ms: int = MS_PER_HOUR, time_col: str = "ts") -> DataFrame:
    """Page views and exact unique visitors per window: ``window_start, window_end, pv, uv``."""
    per_user = user_views(clicks, time_col, size_ms)
    return per_user.groupBy("window_start", "window_end").agg(
        F.sum("cnt").alias("pv"), F.count(F.lit(1)).alias("uv")
    )


def daily_pv_uv(clicks: DataFrame) -> DataFrame:
    """Page views and exact unique visitors per UTC day ``yyyyMMdd`` of ``ts``."""
    per_user = clicks.groupBy(utc_day_number(F.col("ts")).alias("d"), "id").agg(F.count(F.lit(1)).alias("cnt"))
    per_day = per_user.groupBy("d").agg(F.sum("cnt").alias("pv"), F.count(F.lit(1)).alias("uv"))
    return per_day.select(day_text(F.col("d")).alias("day"), "pv", "uv")


def page_unique_visitors(clicks: DataFrame, size_ms: int = MS_PER_HOUR) -> DataFrame:
    """Views and exact distinct users per window and page."""
    rows = with_window(clicks.withColumn("page", page(F.col("url"))), "ts", size_ms)
    per_user = rows.groupBy("window_start", "page", "id").agg(F.count(F.lit(1)).alias("cnt"))
    return per_user.groupBy("window_start", "page").agg(F.sum("cnt").alias("views"), F.count(F.lit(1)).alias("users"))


def window_top_pages(clicks: DataFrame, n: int = 3, size_ms: int = MS_PER_HOUR) -> DataFrame:
    """The n most viewed pages of each window; ties by page ascending."""
    rows = with_window(clicks.withColumn("page", page(F.col("url"))), "ts", size_ms)
    views = rows.groupBy("window_start", "page").agg(F.count(F.lit(1)).alias("views"))
    ranked = top_n(views, ["window_start"], [F.desc("views"), F.asc("page")], n)
    return ranked.select("window_start", "rn", "page", "views")


def product_views(clicks: DataFrame) -> DataFrame:
    """Views and exact distinct users per product id of product-page URLs."""
    rows = clicks.select(product_id(F.col("url")).alias("product_id"), "id").where(F.col("product_id").isNotNull())
    per_user = rows.groupBy("product_id", "id").agg(F.count(F.lit(1)).alias("cnt"))
    return per_user.groupBy("product_id").agg(F.sum("cnt").alias("views"), F.count(F.lit(1)).alias("users"))


def daily_top_users(clicks: DataFrame, n: int = 10) -> DataFrame:
    """The n most active users of each UTC day; ties by id ascending."""
    per_user = clicks.groupBy(utc_day_number(F.col("ts")).alias("d"), "id").agg(F.count(F.lit(1)).alias("cnt"))
    ranked = top_n(per_user, ["d"], [F.desc("cnt"), F.asc("id")], n)
    return ranked.select(day_text(F.col("d")).alias("day"), "rn", "id", "cnt")
