"""Tell robots from people by what a user does within an hour, and count traffic without them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.times import MS_PER_HOUR, window_start
from .user_code import apply_to_groups

Rule = Callable[[str, int, Iterator[pa.RecordBatch]], bool]


def rapid(user: str, window: int, clicks: Iterator[pa.RecordBatch], many: int = 10, within_ms: int = 60_000) -> bool:
    """Whether some ``many`` clicks lie within ``within_ms``; the clicks come in order of ``ts``."""
    last = np.zeros(0, dtype=np.int64)
    for batch in clicks:
        times = np.concatenate([last, batch["ts"].to_numpy()])
        if len(times) >= many and (times[many - 1 :] - times[: len(times) - many + 1]).min() <= within_ms:
            return True
        last = times[max(0, len(times) - many + 1) :]
    return False


def find_robots(clicks: DataFrame, rule: Rule = rapid, size_ms: int = MS_PER_HOUR) -> DataFrame:
    """Users whose clicks (``id, url, ts``) in a window the rule calls a robot's: ``window_start, id``."""

    def judged(key: tuple, batches: Iterator[pa.RecordBatch]) -> list[tuple]:
        return [(True,)] if rule(key[1], key[0], batches) else []

    rows = clicks.select(window_start(F.col("ts"), size_ms).alias("window_start"), "id", "url", "ts")
    return apply_to_groups(rows, ["window_start", "id"], judged, "robot boolean", order=["ts"]).drop("robot")


def traffic_by_kind(clicks: DataFrame, robots: DataFrame, size_ms: int = MS_PER_HOUR) -> DataFrame:
    """Views and users of each window, people and robots apart: ``window_start, pv, uv, robot_pv, robots``."""
    users = clicks.groupBy(window_start(F.col("ts"), size_ms).alias("window_start"), "id").agg(F.count(F.lit(1)).alias("views"))
    users = users.join(robots.withColumn("robot", F.lit(True)), ["window_start", "id"], "left")
    person, none = F.col("robot").isNull(), F.lit(0)
    return users.groupBy("window_start").agg(
        F.coalesce(F.sum(F.when(person, F.col("views"))), none).alias("pv"),
        F.count_if(person).alias("uv"),
        F.coalesce(F.sum(F.when(~person, F.col("views"))), none).alias("robot_pv"),
        F.count_if(~person).alias("robots"),
    )
