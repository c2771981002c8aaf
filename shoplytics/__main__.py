"""Command line: ``python -m shoplytics list`` or ``python -m shoplytics run JOB --data DIR``.

``run`` executes one job on the tables in ``--data`` and writes its result as Parquet to
``--out`` (or prints the first rows with ``--show``).  Spark settings come from the
usual ``spark-submit`` / ``SparkSession`` configuration.
"""

from __future__ import annotations

import argparse
import sys

from shoplytics.plans.catalog import JOBS
from shoplytics.session import get_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shoplytics")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--data", required=True, help="folder holding the <table>.parquet files")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, fn in sorted(JOBS.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    spark = get_session()
    result = JOBS[args.job](spark, args.data)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
