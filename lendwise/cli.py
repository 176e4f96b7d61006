"""Command line: run one lendwise job over a folder of tables.

    python -m lendwise.cli lost_loans /data/lending --master local[8]
    python -m lendwise.cli circulation_report /data/lending \\
        --conf spark.checkpoint.dir=/shared/lendwise-work --out /shared/reports/counts

The result is shown, or written as Parquet to a new folder with ``--out``. ``--as-of`` and
``--threshold-days`` set the report day and the lost-loan threshold of jobs that take them. Any job of
``lendwise.plans`` that takes a session and a tables folder can be named.
"""

from __future__ import annotations

import argparse
import datetime
import inspect
import sys

from lendwise.plans import circulation, feeds, forecasting, planning, report, risk, streams, summaries
from lendwise.session import build_session

PLAN_MODULES = [circulation, feeds, forecasting, planning, report, risk, streams, summaries]


def available_jobs() -> dict:
    """Jobs by name: public functions of (spark, tables_dir) with only optional extras."""
    jobs = {}
    for module in PLAN_MODULES:
        for name, func in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or func.__module__ != module.__name__:
                continue
            params = list(inspect.signature(func).parameters.values())
            names = [p.name for p in params]
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if names[:2] == ["spark", "tables_dir"] and rest_optional:
                jobs[name] = func
    return jobs


def main(argv: list[str] | None = None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="lendwise", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs), metavar="JOB", help="job to run")
    parser.add_argument("tables", help="folder holding the Parquet tables")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--as-of", type=datetime.date.fromisoformat, metavar="DAY", help="report day, e.g. 2026-04-13")
    parser.add_argument("--threshold-days", type=int, metavar="DAYS", help="days past the allowance after which a loan is lost")
    parser.add_argument("--rows", type=int, default=20, help="rows to show (default 20)")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument(
        "--conf", action="append", default=[], metavar="KEY=VALUE", help="extra Spark setting"
    )
    args = parser.parse_args(argv)
    chosen = {"as_of": args.as_of, "threshold_days": args.threshold_days}
    chosen = {name: value for name, value in chosen.items() if value is not None}
    unknown = chosen.keys() - inspect.signature(jobs[args.job]).parameters.keys()
    if unknown:
        parser.error(f"{args.job} takes no {', '.join(sorted(unknown))}")
    extra = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(master=args.master, extra_conf=extra)
    result = jobs[args.job](spark, args.tables, **chosen)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
