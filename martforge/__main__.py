"""Run one job from the command line and write its result as Parquet.

    python -m martforge gold_sales /data/feeds /data/out/gold_sales
    python -m martforge --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from martforge import jobs
from martforge.session import build_session


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_")
                  and list(inspect.signature(fn).parameters) == ["spark", "data_dir"])


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m martforge", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("data_dir", nargs="?", help="folder holding the feed tables")
    parser.add_argument("output", nargs="?", help="folder to write the result to")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    names = job_names()
    if args.list:
        for name in names:
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()[0]
            print(f"{name:40s} {doc}")
        return 0
    if not (args.job and args.data_dir and args.output):
        parser.error("give a job, a data folder and an output folder (or --list)")
    if args.job not in names:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = build_session(f"martforge-{args.job}", args.master)
    getattr(jobs, args.job)(spark, args.data_dir).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
