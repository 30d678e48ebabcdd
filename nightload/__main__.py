"""Command line: run the nightly refresh or print one report.

    python -m nightload refresh --tables DIR --out DIR [--run-time 2026-01-01T01:45:00]
    python -m nightload night --warehouse DIR --tables DIR --run-time 2026-01-01T01:45:00
    python -m nightload report NAME --tables DIR [--rows 20]

``--tables`` holds the source and warehouse tables as ``<name>.parquet``
folders.  The refresh writes the three new tables, their quarantines and
staging under ``--out`` and prints the quality report; it exits non-zero
when a load or a check fails.  A night does the same in a lasting warehouse
folder, whose tables it creates or carries on from the night before.
"""

from __future__ import annotations

import argparse
import inspect
import datetime as dt
import sys

from nightload.operators import quality
from nightload.plans import customers, loads, products, sales, warehouse
from nightload.session import local_session

REPORT_MODULES = (products, sales, customers, warehouse, loads)


def _report(name: str):
    """The report function ``name`` of (spark, base_dir), from the plans modules."""
    for module in REPORT_MODULES:
        fn = getattr(module, name, None)
        if name.startswith("_") or not inspect.isfunction(fn):
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "base_dir"]:
            return fn
    raise SystemExit(f"unknown report {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="nightload")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="load sales, customers and products, then check")
    refresh.add_argument("--tables", required=True)
    refresh.add_argument("--out", required=True)
    refresh.add_argument("--run-time", default=loads.REFRESH_RUN_TIME.isoformat())
    night = sub.add_parser("night", help="refresh a lasting warehouse")
    night.add_argument("--warehouse", required=True)
    night.add_argument("--tables", required=True)
    night.add_argument("--run-time", required=True)
    report = sub.add_parser("report", help="print one report")
    report.add_argument("name")
    report.add_argument("--tables", required=True)
    report.add_argument("--rows", type=int, default=20)
    for p in (refresh, night, report):
        p.add_argument("--cores", type=int, default=8)
    args = parser.parse_args(argv)

    spark = local_session(cores=args.cores)
    if args.command == "refresh":
        run_time = dt.datetime.fromisoformat(args.run_time)
        results, report_df = loads.run_nightly_refresh(spark, args.tables, run_time, args.out)
        for name, r in results.items():
            print(f"{name}: {r.submitted} rows submitted, table at {r.table}")
        report_df.show(truncate=False)
        return 0
    if args.command == "night":
        run_time = dt.datetime.fromisoformat(args.run_time)
        results, report_df = loads.run_warehouse_night(
            spark, args.warehouse, loads.recorded_sources(spark, args.tables), run_time
        )
        for name, r in results.items():
            print(f"{name}: {r.submitted} rows submitted, current table at {r.table}")
        quality.enforce(report_df)
        report_df.show(truncate=False)
        return 0
    _report(args.name)(spark, args.tables).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
