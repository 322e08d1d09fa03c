"""Command-line runner: list the jobs, or run one and write its result.

    python -m storepulse list
    python -m storepulse run pair_rules --tables /data/tables --out /data/out/pair_rules

Under ``spark-submit`` the cluster's master and settings apply.  A job is a
public function of ``storepulse.plans`` taking ``(spark, tables_dir)``; its
result replaces whatever is at ``--out`` (Parquet, or CSV with a header).
Jobs that keep their own tables (reading table, dashboard, forecasts) also
write those under ``spark.checkpoint.dir`` as usual.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from storepulse.plans import (
    activity, baskets, conversion, events, footfall, holidays, sectors, traffic_series, wastage, weekly_sheets,
)

MODULES = (footfall, conversion, activity, baskets, weekly_sheets, wastage, sectors, holidays, traffic_series,
           events)


def jobs() -> dict[str, Callable]:
    """Job name -> function, for every public plan function of (spark, tables_dir)."""
    found: dict[str, Callable] = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def _summary(fn: Callable) -> str:
    doc = inspect.getdoc(fn) or ""
    return doc.splitlines()[0] if doc else ""


def main(argv: list[str] | None = None, spark=None) -> int:
    parser = argparse.ArgumentParser(prog="storepulse", description="Retail and footfall jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--out", required=True, help="where the result is written (replaced)")
    run.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name, fn in available.items():
            print(f"{name:32s} {_summary(fn)}")
        return 0
    if args.job not in available:
        print(f"unknown job {args.job!r}; see 'list'", file=sys.stderr)
        return 2
    if spark is None:
        from storepulse.session import build_session

        spark = build_session(f"storepulse-{args.job}")
    result = available[args.job](spark, args.tables)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", True).csv(args.out)
    else:
        writer.parquet(args.out)
    return 0
