"""Run one job from the command line.

    python -m cimeter slim_candidates /data/ci --show 20
    python -m cimeter monthly_trend /data/ci --out /reports/monthly_trend

The folder holds the landed tables (snapshot_jobs.parquet, run_pages.parquet, ...).
    python -m cimeter snapshot_folder_report /data/ci --set glob=2025-01* --set windows=0.012

With --out the result is written as Parquet; otherwise rows are printed.
"""

import argparse
import inspect

from cimeter import entrypoints
from cimeter.session import build_session


def jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(entrypoints, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == entrypoints.__name__}


def main(argv=None):
    available = jobs()
    parser = argparse.ArgumentParser(prog="cimeter", description="CI usage and cost analytics on Spark")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("data_dir", help="folder holding the landed tables")
    parser.add_argument("--out", help="write the result as Parquet here instead of printing it")
    parser.add_argument("--show", type=int, default=50, help="rows to print")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE",
                        help="a parameter of the job, such as glob=2025-01* or repo_pattern=acme/%%")
    parser.add_argument("--master", default=None, help="Spark master (default: as configured)")
    args = parser.parse_args(argv)
    spark = build_session(args.master) if args.master else build_session()
    result = available[args.job](spark, args.data_dir, **dict(pair.split("=", 1) for pair in args.set))
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
