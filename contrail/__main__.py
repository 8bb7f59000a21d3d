"""Command line: run the nightly build or any single job.

    python -m contrail build ROOT TARGET        rebuild tables and views, then run the checks
    python -m contrail check TARGET             run the checks over the current build in TARGET
    python -m contrail run JOB ROOT [--out DIR] run one job and print (or store) its result
    python -m contrail list                     list the available jobs

``ROOT`` holds the raw inputs as ``<table>.parquet``. Without a cluster
session the jobs run on a local session.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from contrail.plans import bookings, build, catalog, quality, revenue
from contrail.session import local_session
from contrail.sources import write_table

MODULES = [bookings, revenue, catalog, quality, build]


def jobs() -> dict[str, object]:
    """Every public ``job(spark, root)`` of the plans modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(fn)
            params = list(signature.parameters)
            returns_frame = signature.return_annotation in ("DataFrame", DataFrame)
            if (fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "root"]
                    and returns_frame):
                found[name] = fn
    return found


def _session() -> SparkSession:
    active = SparkSession.getActiveSession()
    return active or local_session()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="contrail")
    sub = parser.add_subparsers(dest="command", required=True)
    b = sub.add_parser("build", help="rebuild all tables and views, then run the data checks")
    b.add_argument("root")
    b.add_argument("target")
    c = sub.add_parser("check", help="run the data checks over the current build")
    c.add_argument("target")
    r = sub.add_parser("run", help="run one job")
    r.add_argument("job")
    r.add_argument("root")
    r.add_argument("--out", help="store the result as a new table version under this folder")
    r.add_argument("--show", type=int, default=20, help="rows to print when not storing")
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(jobs()):
            print(name)
        return 0
    spark = _session()
    if args.command == "build":
        summary, quality_report = build.run_build(spark, args.root, args.target)
        summary.show(truncate=False)
        quality_report.where("NOT passed").show(50, truncate=False)
        return 0
    if args.command == "check":
        quality.check_build(spark, args.target).show(50, truncate=False)
        return 0
    job = jobs().get(args.job)
    if job is None:
        print(f"unknown job {args.job!r}; see 'python -m contrail list'", file=sys.stderr)
        return 2
    result = job(spark, args.root)
    if args.out:
        print(write_table(result, args.out))
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
