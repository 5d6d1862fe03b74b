"""Run one job from the command line.

    python -m shiftlens list
    python -m shiftlens state_trends /data/tables --show 20
    python -m shiftlens county_table /data/tables --out /data/reports/county_table

The job reads the stored tables in the data folder; its result is shown or
written as Parquet (replacing what was at ``--out``).  The Spark session
comes from the environment (``spark-submit`` settings or defaults).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from shiftlens.plans import jobs


def job_names() -> list[str]:
    return sorted(n[len("run_"):] for n in dir(jobs) if n.startswith("run_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shiftlens", description="Run a shiftlens job.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder holding the stored tables")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    args = parser.parse_args(argv)
    if args.job == "list":
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.data_dir:
        parser.error(f"unknown job or missing data folder; known jobs: {', '.join(job_names())}")
    spark = SparkSession.builder.appName(f"shiftlens-{args.job}").getOrCreate()
    result = getattr(jobs, "run_" + args.job)(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
