"""Run one job from the command line and write or show its result.

    spark-submit --py-files fitloom.zip fitloom/cli.py JOB --root /data/tables --output /data/out/JOB
    python -m fitloom.cli --list

Jobs are the public functions of ``fitloom.plans`` modules that take
``(spark, root)``. Without ``--output`` the first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fitloom.plans import (
    listings,
    members,
    passengers,
    profile,
    scans,
    sparse,
    streams,
    vectors,
    visits,
    wholesale,
)

MODULES = [listings, members, passengers, profile, scans, sparse, streams, vectors, visits, wholesale]


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Public ``(spark, root)`` functions of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"] and inspect.signature(fn).return_annotation in ("DataFrame", DataFrame):
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run one fitloom job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("--root", help="folder holding the <table>.parquet inputs")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --output")
    parser.add_argument("--list", action="store_true", help="list job names and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(registry))
        return
    if args.job not in registry or not args.root:
        parser.error(f"unknown job {args.job!r} or missing --root")
    spark = SparkSession.builder.appName(f"fitloom-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.root)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
