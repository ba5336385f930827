"""Run one job from the command line and write its result as Parquet.

    python -m tidemark hourly_pv_uv /data/clicks /data/out/hourly_pv_uv
    python -m tidemark --list

Batch reports come from :mod:`tidemark.reports`, stream jobs (replaying the
tables as streams) from :mod:`tidemark.streaming.replay`.  The session is the one
``spark-defaults.conf`` (or ``PYSPARK_SUBMIT_ARGS``) configures; stream jobs need
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys


def jobs() -> dict:
    from . import reports
    from .streaming import replay

    found = {}
    for module in (reports, replay):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidemark", description="Run a tidemark job and write its result as Parquet.")
    parser.add_argument("job", nargs="?", help="job name, e.g. hourly_pv_uv")
    parser.add_argument("folder", nargs="?", help="folder holding the input tables")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            print(f"{name:28s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in available or not (args.folder and args.output):
        parser.error("give a known job, the input folder and an output path")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tidemark {args.job}").getOrCreate()
    available[args.job](spark, args.folder).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
