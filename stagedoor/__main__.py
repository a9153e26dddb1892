"""Command line: ``python -m stagedoor JOB FOLDER [--out PATH] [--as-of TS] [--show N]``.

Runs one job of :mod:`stagedoor.jobs` over the tables in FOLDER and prints the
first rows of its result (or writes them with ``--save PATH`` as Parquet).
"""

from __future__ import annotations

import argparse
import inspect

from stagedoor import jobs
from stagedoor.session import venue_session


def job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="stagedoor", description=__doc__)
    parser.add_argument("job", choices=job_names())
    parser.add_argument("folder", help="folder holding <table>.parquet for each table")
    parser.add_argument("--out", help="output location for jobs that write")
    parser.add_argument("--as-of", dest="as_of", help="reporting instant, e.g. '2025-06-01 00:00:00'")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--save", help="write the result as Parquet to this new location")
    args = parser.parse_args(argv)

    spark = venue_session(args.master)
    fn = getattr(jobs, args.job)
    params = inspect.signature(fn).parameters
    kwargs = {}
    if args.out and "out" in params:
        kwargs["out"] = args.out
    if args.as_of and "as_of" in params:
        kwargs["as_of"] = args.as_of
    result = fn(spark, args.folder, **kwargs)
    if args.save:
        result.write.mode("errorifexists").parquet(args.save)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
