"""The raw archive: text files under ``dt=yyyyMMdd``, one message a line.

A stream files each micro-batch under ``dt=yyyyMMdd/batch=N`` and replaces just those folders if the batch runs again,
so a restart loses and repeats nothing.  Files are closed at the end of every micro-batch: how long one stays
open, or waits without new lines, is bounded by the trigger interval (see :func:`rolling_trigger`).

JSON may hold line breaks between its fields.  Such a message would come back as several lines, so it is kept
in a Parquet table beside the archive (``<root>-multiline``) and added on reading.  Lines without a day (``dt`` is
null) go to the folder that Spark keeps for null partition values.

Stored lines are rewritten, to merge files or to erase users, from a finished copy beside the archive
(``<root>-rewrite``).  Spark removes a folder's old files just before it moves the new ones in; a file system has no
single step for both.  If a run stops in between, the next one completes it from the copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.clicks import json_id, parse_message
from .batches import stored

GIB = 1 << 30
LINES = "value string, dt string"
_TXT = ".txt"  # Spark's text writer ends file names with this


def rolling_trigger(roll_after: int = 3600, idle_after: int = 60) -> dict[str, str]:
    """The trigger of an archive stream whose files close within both times, given in seconds.

    ``roll_after`` bounds the age of a file that gets lines, ``idle_after`` how long a file waits for more of them.
    """
    return {"processingTime": f"{min(roll_after, idle_after)} seconds"}


def _several(line: str = "value"):
    return F.contains(line, F.lit("\n"))


def _file(lines: DataFrame, root: str, options: dict[str, object] | None = None) -> None:
    """Write lines under their folders, the columns beside ``value``; folders that get lines are replaced."""
    folders = [name for name in lines.columns if name != "value"]
    parts = [("text", root, ~_several())]
    if not lines.where(_several()).isEmpty():
        parts.append(("parquet", f"{root}-multiline", _several()))
    for form, path, kept in parts:
        writer = lines.where(kept).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**options or {})
        writer.partitionBy(*folders).format(form).save(path)


def write_days(
    batch: DataFrame, batch_id: int, root: str, *, prefix: str = "clickEvent", suffix: str = _TXT, max_file_bytes: int = GIB
) -> None:
    """File the ``(value, dt)`` rows of one micro-batch, in place of what an earlier try at it wrote.

    File names begin with ``prefix`` and the batch id and end with ``suffix``; one other than ``.txt`` costs a rename a file.
    No file exceeds ``max_file_bytes``, unless a single line does.
    """
    longest = batch.agg(F.max(F.octet_length("value"))).first()[0] or 0
    options = {"maxRecordsPerFile": max(1, max_file_bytes // (longest + 1)), "mapreduce.output.basename": f"{prefix}-{batch_id:08d}"}
    _file(batch.select("value", "dt", F.lit(batch_id).alias("batch")), root, options)
    if suffix != _TXT:
        spark = batch.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path
        files = path(root).getFileSystem(spark._jsc.hadoopConfiguration())
        for file in files.globStatus(path(f"{root}/dt=*/batch={batch_id}/*{_TXT}")) or []:
            old = file.getPath()
            if not files.rename(old, path(old.getParent(), old.getName().removesuffix(_TXT) + suffix)):
                raise RuntimeError(f"could not rename {old}")


def file_lines(lines: DataFrame, root: str) -> None:
    """File a table of ``(value, dt)`` under its days; a day that is there already is replaced."""
    _file(lines.select("value", "dt"), root)


def read_lines(spark: SparkSession, root: str, schema: str = LINES) -> DataFrame:
    """All lines with the folders they are filed by: ``dt``, and ``batch`` if a stream wrote them."""
    text, several = stored(spark, root, schema, "text"), stored(spark, f"{root}-multiline", schema)
    return text.unionByName(several, allowMissingColumns=True)


def read_days(spark: SparkSession, root: str) -> DataFrame:
    """The archive as ``(value, dt)``, with ``dt`` as a string."""
    return read_lines(spark, root).select("value", "dt")


def day_file_report(spark: SparkSession, root: str, prefix: str, suffix: str, max_file_bytes: int) -> DataFrame:
    """Per ``dt``: its lines, whether each text file is within the size limit, and whether each is well named."""
    text = stored(spark, root, LINES, "text")
    # Only tables of files have metadata; before the first batch there are none.
    file = F.col("_metadata") if text.inputFiles() else F.lit(None).cast("struct<file_name string, file_size bigint>")
    name, size = file["file_name"], file["file_size"]
    text = text.select("dt", (size <= max_file_bytes).alias("small"), (name.startswith(prefix) & name.endswith(suffix)).alias("named"))
    rows = text.unionByName(stored(spark, f"{root}-multiline", LINES).select("dt"), allowMissingColumns=True)
    ok = [F.coalesce(F.bool_and(flag), F.lit(True)).alias(flag) for flag in ("small", "named")]
    return rows.groupBy("dt").agg(F.count(F.lit(1)).alias("lines"), *ok)


# Rewriting what is stored.

_STEP = "step string, folder string"


def complete_rewrite(spark: SparkSession, root: str) -> None:
    """Put a finished copy in place, if there is one that a stopped run left."""
    steps = stored(spark, f"{root}-rewrite/step", _STEP).collect()  # one row, and one for each folder that loses all lines
    if not steps or steps[0]["step"] != "copied":
        return
    copy = spark.read.parquet(f"{root}-rewrite/copy")
    _file(copy.hint("rebalance", *(name for name in copy.columns if name != "value")), root)
    for row in steps:
        if row["folder"]:
            for form, path in (("text", root), ("parquet", f"{root}-multiline")):
                spark.createDataFrame([], "value string").write.mode("overwrite").format(form).save(f"{path}/{row['folder']}")
    spark.createDataFrame([("done", None)], _STEP).write.mode("overwrite").parquet(f"{root}-rewrite/step")


def _rewrite(spark: SparkSession, lines: DataFrame, root: str, emptied: list[str]) -> None:
    lines.write.mode("overwrite").parquet(f"{root}-rewrite/copy")
    steps = [("copied", None), *(("copied", folder) for folder in emptied)]
    spark.createDataFrame(steps, _STEP).coalesce(1).write.mode("overwrite").parquet(f"{root}-rewrite/step")
    complete_rewrite(spark, root)


def compact_days(spark: SparkSession, root: str) -> None:
    """Merge the files of each folder into as few as Spark's advisory partition size allows; no line changes."""
    complete_rewrite(spark, root)
    _rewrite(spark, read_lines(spark, root), root, [])


def erase_users(spark: SparkSession, root: str, users: DataFrame) -> None:
    """Remove the lines of users (column ``id``) from the stored files.

    A line is a user's if it is a JSON object with that ``id``, a string or an integer.  Only folders that hold such
    lines are rewritten; the files of all others stay as they are.  Erasing again changes nothing.
    """
    complete_rewrite(spark, root)
    lines = read_lines(spark, root)
    folders = [name for name in lines.columns if name != "value"]
    owner = lines.withColumn("id", json_id(parse_message(F.col("value"))))
    marked = owner.join(users.select("id").distinct().withColumn("erased", F.lit(True)), "id", "left").drop("id")
    counts = marked.groupBy(*folders).agg(F.count("erased").alias("gone"), F.count(F.lit(1)).alias("all")).where("gone > 0").collect()
    if not counts:
        return
    touched = spark.createDataFrame([tuple(row[name] for name in folders) for row in counts], lines.select(*folders).schema)
    same = [lines[name].eqNullSafe(touched[name]) for name in folders]
    none = "__HIVE_DEFAULT_PARTITION__"
    emptied = ["/".join(f"{name}={none if row[name] is None else row[name]}" for name in folders) for row in counts if row["gone"] == row["all"]]
    kept = marked.where("erased is null").select("value", *folders).alias("kept")
    same = [F.col(f"kept.{name}").eqNullSafe(touched[name]) for name in folders]
    _rewrite(spark, kept.join(F.broadcast(touched), same, "left_semi"), root, emptied)
