"""Run one job over a data folder and write its result as Parquet.

    python -m ordertide JOB DATA_DIR OUT_DIR [--master local[8]] [--checkpoint-dir DIR]
    python -m ordertide --list

On a cluster, submit the package's ``__main__`` with ``spark-submit`` and point
``--checkpoint-dir`` (or ``spark.checkpoint.dir``) at shared storage.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from .plans import feed, table
from .session import build_session


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every ready-to-run job, by name."""
    found = {}
    for module in (feed, table):
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ordertide", description="Run an order-feed job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the feed's Parquet tables")
    parser.add_argument("out_dir", nargs="?", help="where to write the job's rows as Parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--master", default=None)
    parser.add_argument("--checkpoint-dir", default=None)
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        for name, fn in available.items():
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if not (args.job and args.data_dir and args.out_dir):
        parser.error("JOB, DATA_DIR and OUT_DIR are required")
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = build_session(f"ordertide-{args.job}", master=args.master)
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    available[args.job](spark, args.data_dir).write.mode("errorifexists").parquet(args.out_dir)
    return 0
