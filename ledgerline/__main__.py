"""Run one named job from the command line.

    python -m ledgerline JOB DATA_DIR [--out PATH] [--format parquet|csv]
                         [--show N] [--master URL] [--list]

JOB is a function of ``ledgerline.plans.jobs`` (for example
``full_warehouse_refresh``, ``ap_aging_buckets`` or ``three_way_match``);
DATA_DIR holds one ``<table>.parquet`` per extract.  The result is shown,
or written to PATH when ``--out`` is given.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from ledgerline.plans import jobs
from ledgerline.session import build_session


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ledgerline", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.data_dir:
        parser.error(f"unknown job or missing data folder: {args.job}")
    spark = build_session(args.master)
    df = getattr(jobs, args.job)(spark, args.data_dir)
    if args.out:
        if args.format == "csv":
            from ledgerline.sources.delimited import write_delimited
            write_delimited(df, args.out)
        else:
            df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
