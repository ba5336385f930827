"""Where jobs keep checkpoints and written outputs.

Stream checkpoints and job outputs go under the folder the cluster
names in ``spark.checkpoint.dir`` (a shared file system, never a machine-local
temporary folder), one fresh sub-folder per run.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or the SparkContext's checkpoint folder).
    When neither is set and Spark runs in local mode, a fresh temporary folder is
    set as the checkpoint folder; on a cluster an unset folder is an error.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    try:
        context = spark.sparkContext
    except Exception:  # Spark Connect sessions have no SparkContext
        context = None
    if not folder and context is not None:
        folder = context.getCheckpointDir()
    if not folder:
        if context is None or not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        folder = context.getCheckpointDir()
    return folder.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and go on from the copy.

    Used where a later plan reads an intermediate result several times, or where a job
    leaves its result as a table of its own.  The copy cuts the lineage, so it is neither
    recomputed nor lost with an executor, and readers load only the columns they use.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
