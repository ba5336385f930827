"""What users do one click after another: sessions, funnels, searches, next products, returning users.

A very active user may hold a large share of all clicks.  Each result is therefore built
from pieces that are combined inside the tasks, or that a user's clicks are cut into by time, so that no
task has to hold all clicks of one user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.clicks import form_text, is_product_page, page, parameter, query_parts, viewed_product
from ..functions.times import MS_PER_HOUR, day_text, has_date, utc_day_number, window_start
from .ranking import top_n
from .records import RECORD_KEY
from .scan import running_aggregate

HALF_HOUR = 1_800_000


def sessions(clicks: DataFrame, gap_ms: int = HALF_HOUR) -> DataFrame:
    """Each user's clicks split where more than ``gap_ms`` pass without one.

    Clicks of one user within the same ``gap_ms`` of the clock always share a session, so they are
    combined first, before the shuffle; sessions are then put together from those pieces.
    Returns ``id, session_start, session_end, duration_ms, clicks, entry_page, exit_page``.
    """
    at = F.struct("ts", "partition", "offset", "topic", page(F.col("url")).alias("page"))
    pieces = clicks.groupBy("id", window_start(F.col("ts"), gap_ms).alias("piece")).agg(
        F.min(at).alias("first"), F.max(at).alias("last"), F.count(F.lit(1)).alias("clicks")
    )
    by_time = Window.partitionBy("id").orderBy("piece")
    pause = F.col("first.ts") - F.lag("last.ts").over(by_time)
    numbered = pieces.withColumn("begins", F.coalesce(pause > gap_ms, F.lit(True)).cast("long"))
    numbered = numbered.withColumn("session", F.sum("begins").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
    whole = numbered.groupBy("id", "session").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("clicks").alias("clicks")
    )
    start, end = F.col("first.ts"), F.col("last.ts")
    return whole.select(
        "id", start.alias("session_start"), end.alias("session_end"), (end - start).alias("duration_ms"), "clicks",
        F.col("first.page").alias("entry_page"), F.col("last.page").alias("exit_page"),
    )


def purchase_stages(url: Column) -> Column:
    """The stages of a purchase that a URL stands for: 1 product, 2 cart, 3 to 5 the steps of the checkout."""
    steps = [
        F.when((page(url) == "/checkout") & F.array_contains(query_parts(url), f"step={step}"), F.lit(step + 2))
        for step in (1, 2, 3)
    ]
    return F.array_compact(F.array(F.when(is_product_page(url), F.lit(1)), F.when(page(url) == "/cart", F.lit(2)), *steps))


def funnel(clicks: DataFrame, size_ms: int = MS_PER_HOUR, stages: int = 5) -> DataFrame:
    """Per window, how many users reach each stage of a purchase after all stages before it.

    Every stage needs a later ``ts`` than the one before.  Repeated clicks change nothing, so a user has at
    most one row for each stage and millisecond of a window, however many clicks there are.
    Returns ``window_start, stage, users, conversion`` for windows with a user at the first stage.
    """
    rows = clicks.select(
        window_start(F.col("ts"), size_ms).alias("window_start"), "id", "ts", F.explode(purchase_stages(F.col("url"))).alias("stage")
    ).distinct()
    before = Window.partitionBy("window_start", "id").orderBy("ts").rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("reached", F.when(F.col("stage") == 1, 1))
    for stage in range(2, stages + 1):
        came = (F.col("stage") == stage) & (F.max("reached").over(before) >= stage - 1)
        rows = rows.withColumn("reached", F.when(came, stage).otherwise(F.col("reached")))
    depth = rows.groupBy("window_start", "id").agg(F.max("reached").alias("depth")).where("depth is not null")
    counts = depth.groupBy("window_start").agg(
        F.array(*(F.count_if(F.col("depth") >= stage) for stage in range(1, stages + 1))).alias("users")
    )
    counts = counts.select("window_start", F.col("users")[0].alias("first"), F.posexplode("users").alias("nth", "users"))
    return counts.select("window_start", (F.col("nth") + 1).alias("stage"), "users", (F.col("users") / F.col("first")).alias("conversion"))


def search_terms(clicks: DataFrame, within_ms: int = HALF_HOUR) -> DataFrame:
    """Per search term: searches, users, and searches that the user followed by a product view.

    ``clicks`` may hold copies of a record.  A view counts if it comes 1 to ``within_ms`` ms after the search.
    A user's clicks are cut into spans of that length; a view is looked for in its own span
    and in the one before.  Returns ``term, searches, users, followed``.
    """
    url = F.col("url")
    term = F.when(page(url) == "/search", parameter(url, "q"))
    rows = clicks.select(*RECORD_KEY, "id", "ts", term.alias("term"), is_product_page(url).alias("view"))
    span = window_start(F.col("ts"), within_ms)
    searches = rows.where("term is not null").distinct().groupBy("id", "ts", "term").agg(F.count(F.lit(1)).alias("searches"))
    views = rows.where("view").select("id", "ts", F.explode(F.array(span, span - within_ms)).alias("span")).distinct()
    both = searches.withColumn("span", span).unionByName(views, allowMissingColumns=True)
    later = Window.partitionBy("id", "span").orderBy(F.desc("ts")).rangeBetween(Window.unboundedPreceding, -1)
    next_view = F.min(F.when(F.col("term").isNull(), F.col("ts"))).over(later)
    found = both.withColumn("next_view", next_view).where("term is not null")
    followed = F.when(F.col("next_view") - F.col("ts") <= within_ms, F.col("searches")).otherwise(0)
    per_user = found.groupBy(form_text(F.col("term")).alias("term"), "id").agg(
        F.sum("searches").alias("searches"), F.sum(followed).alias("followed")
    )
    return per_user.groupBy("term").agg(
        F.sum("searches").alias("searches"), F.count(F.lit(1)).alias("users"), F.sum("followed").alias("followed")
    )


def next_products(clicks: DataFrame, n: int = 10, within_ms: int = HALF_HOUR) -> DataFrame:
    """For each product, the ``n`` products that most users viewed directly after it, within ``within_ms``.

    Returns ``product_id, rn, next_product_id, users``; ties go to the smaller product number.
    """
    views = clicks.select(*RECORD_KEY, "id", "ts", viewed_product(F.col("url")).alias("product_id")).where("product_id is not null").distinct()
    order = ["ts", "partition", "offset", "topic"]
    steps = running_aggregate(views, order, F.struct(*order, "product_id"), "max", "before", keys=["id"])
    steps = steps.where((F.col("ts") - F.col("before.ts") <= within_ms) & (F.col("before.product_id") != F.col("product_id")))
    steps = steps.select(F.col("before.product_id").alias("product_id"), F.col("product_id").alias("next_product_id"), "id").distinct()
    users = steps.groupBy("product_id", "next_product_id").agg(F.count(F.lit(1)).alias("users"))
    ranked = top_n(users, ["product_id"], [F.desc("users"), F.asc("next_product_id")], n)
    return ranked.select("product_id", "rn", "next_product_id", "users")


def retention(clicks: DataFrame) -> DataFrame:
    """How many of the users first seen on a day came back on each later day.

    Days are UTC days of ``ts``; clicks outside the years 1970 to 9999 are left out.  Returns ``cohort,
    day_number, users, retention``, with day 0 the day they were first seen.
    """
    days = clicks.where(has_date(F.col("ts"))).select("id", utc_day_number(F.col("ts")).alias("day")).distinct()
    cohort = F.min("day").over(Window.partitionBy("id"))
    users = days.withColumn("cohort", cohort).groupBy("cohort", (F.col("day") - F.col("cohort")).cast("int").alias("day_number"))
    users = users.agg(F.count(F.lit(1)).alias("users"))
    size = F.first("users").over(Window.partitionBy("cohort").orderBy("day_number"))
    return users.select(day_text(F.col("cohort")).alias("cohort"), "day_number", "users", (F.col("users") / size).alias("retention"))
