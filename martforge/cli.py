"""Command line: run one job over a source folder and write its result as Parquet.

    spark-submit -m martforge run mart_customer_ltv --source /data/extracts --output /data/marts/ltv
    python -m martforge list
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from martforge.plans.hospital import jobs as hospital
from martforge.plans.lakehouse import jobs as lakehouse
from martforge.plans.params import RunDates
from martforge.plans.quality import jobs as quality
from martforge.plans.shop import jobs as shop
from martforge.plans.star import jobs as star

DOMAINS = {"shop": shop, "hospital": hospital, "lakehouse": lakehouse, "star": star, "quality": quality}


def available_jobs() -> dict[str, object]:
    """Every public job function taking (spark, root, ...) in the domain job modules."""
    found = {}
    for module in DOMAINS.values():
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            takes_folder = list(sig.parameters)[:2] == ["spark", "root"]
            if (fn.__module__ == module.__name__ and not name.startswith("_") and takes_folder
                    and sig.return_annotation in ("DataFrame", "DataFrame | None")):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="martforge")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("--source", required=True, help="folder of <table>.parquet source files")
    run.add_argument("--output", required=True, help="folder the result is written to (replaced)")
    run.add_argument("--as-of", type=dt.date.fromisoformat)
    run.add_argument("--load-ts", type=dt.datetime.fromisoformat)
    run.add_argument("--start-date", type=dt.date.fromisoformat)
    run.add_argument("--ds", type=dt.date.fromisoformat)
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.command == "list":
        for name in sorted(jobs):
            print(name)
        return 0
    from martforge.session import build_session

    defaults = RunDates()
    dates = RunDates(as_of=args.as_of or defaults.as_of, load_ts=args.load_ts or defaults.load_ts,
                     start_date=args.start_date or defaults.start_date, ds=args.ds or defaults.ds)
    spark = build_session(app_name=f"martforge-{args.job}")
    jobs[args.job](spark, args.source, dates).write.mode("overwrite").parquet(args.output)
    return 0
