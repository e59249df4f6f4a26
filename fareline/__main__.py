"""Command line: list the jobs, run one on a folder of tables, or build the
warehouse (failing when a declared data test fails).

    python -m fareline list
    python -m fareline run monthly_zone_revenue /data/taxi --show 20
    python -m fareline run fact_trips /data/taxi --out /data/exports/fact_trips
    python -m fareline build /data/taxi
    python -m fareline build /data/taxi --full-refresh
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

MODULES = ["fareline.plans.warehouse", "fareline.plans.reports", "fareline.plans.interval",
           "fareline.plans.layouts", "fareline.plans.documents", "fareline.plans.models",
           "fareline.plans.profiles", "fareline.streaming.jobs"]


def jobs() -> dict:
    """Every ``<name>_job(spark, folder)`` function of the job modules."""
    found = {}
    for name in MODULES:
        mod = importlib.import_module(name)
        for attr, fn in inspect.getmembers(mod, inspect.isfunction):
            if attr.endswith("_job") and fn.__module__ == name:
                found[attr[:-4]] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fareline")
    parser.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("source_dir")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--out", default=None, help="write the result as Parquet here")
    build = sub.add_parser("build")
    build.add_argument("source_dir")
    build.add_argument("--full-refresh", action="store_true", help="rebuild the stored trip fact from all feeds")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            doc = (inspect.getdoc(registry[name]) or "").split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0

    from fareline.session import build_session

    spark = build_session(args.master)
    if args.command == "build":
        from fareline.operators.quality import DataCheckFailed
        from fareline.plans.warehouse import run_build

        try:
            run_build(spark, args.source_dir, args.full_refresh).show(truncate=False)
        except DataCheckFailed as failed:
            print(f"data tests failed: {failed}", file=sys.stderr)
            return 1
        return 0
    if args.job not in registry:
        print(f"unknown job {args.job!r}; see `python -m fareline list`", file=sys.stderr)
        return 2
    result = registry[args.job](spark, args.source_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
