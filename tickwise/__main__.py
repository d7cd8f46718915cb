"""Run one named job over a folder of tables and write its result as Parquet.

    python -m tickwise list
    python -m tickwise run hourly_statistics /data/tracker /data/out/hourly
    python -m tickwise explain spike_alerts /data/tracker
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tickwise")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named jobs")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job")
    run.add_argument("folder", help="folder holding <table>.parquet for each input table")
    run.add_argument("output", help="where to write the result (must not exist)")
    run.add_argument("--master", default=None)
    explain = sub.add_parser("explain", help="print a job's physical plan")
    explain.add_argument("job")
    explain.add_argument("folder")
    explain.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    from tickwise.plans.catalog import JOBS

    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name}: {job.purpose}")
        return 0
    from tickwise.session import builder

    spark = builder(args.master).getOrCreate()
    df = JOBS[args.job].run(spark, args.folder)
    if args.command == "explain":
        df.explain("formatted")
    else:
        df.write.mode("errorifexists").parquet(args.output)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
