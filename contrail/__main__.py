"""Run one job from the command line and write its result.

    python -m contrail training_rows /data/landed /data/out/training_rows
    python -m contrail --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from contrail import jobs
from contrail.session import build_session


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == jobs.__name__}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m contrail", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("root", nargs="?", help="folder holding the landed tables")
    parser.add_argument("out", nargs="?", help="output folder (must not exist)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    names = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(names.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in names or not (args.root and args.out):
        parser.error("give a known job, the landed-tables folder and an output folder")
    spark = build_session(args.master)
    df = names[args.job](spark, args.root)
    writer = df.write.format(args.format)
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
