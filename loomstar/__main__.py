"""Run one named job from the command line.

    python -m loomstar JOB FOLDER [--rows N] [--output PATH]

JOB is any function of loomstar.plans.queries taking (spark, folder), e.g.
warehouse_build, monthly_trend or incremental_fact_append; FOLDER holds the raw
tables. The result is shown, or written as Parquet to PATH. Spark settings
(master, spark.checkpoint.dir, ...) come from the usual spark-submit options.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from loomstar.plans import queries


def jobs() -> dict:
    """Every job of (spark, folder) defined in loomstar.plans.queries."""
    found = {}
    for name, fn in inspect.getmembers(queries, inspect.isfunction):
        if fn.__module__ == queries.__name__ and not name.startswith("_"):
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    available = jobs()
    parser = argparse.ArgumentParser(prog="python -m loomstar", description="Run one loomstar job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("folder", help="folder holding the raw tables (<name>.parquet)")
    parser.add_argument("--rows", type=int, default=50, help="rows to show (default 50)")
    parser.add_argument("--output", help="write the result as Parquet here instead of showing it")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"loomstar-{args.job}").getOrCreate()
    result = available[args.job](spark, args.folder)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
