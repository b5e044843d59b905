"""Run one job over a folder of raw input tables and store its result.

    python -m tessera JOB TABLES_DIR OUTPUT [--format parquet|csv] [--list]

``JOB`` is a job name such as ``top_songs`` or ``flights_star``; every ``<name>_job``
function of the pipeline modules is a job.  With spark-submit, pass this module's file.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import flights, listeners, music, posts, products, recommendations, sessions, users
from tessera.session import configure
from tessera.streaming import incremental

_MODULES = (music, users, listeners, recommendations, sessions, flights, posts, products, incremental)


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    jobs = {}
    for module in _MODULES:
        for attr in dir(module):
            if attr.endswith("_job") and not attr.startswith("_"):
                jobs[attr[: -len("_job")]] = getattr(module, attr)
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tessera", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.tables_dir or not args.output:
        parser.error("need a known JOB, TABLES_DIR and OUTPUT (see --list)")
    spark = configure(SparkSession.builder.appName(f"tessera-{args.job}")
                      .config("spark.ui.enabled", "false").getOrCreate())
    result = jobs[args.job](spark, args.tables_dir)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", True).option("escape", '"').csv(args.output)
    else:
        writer.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
