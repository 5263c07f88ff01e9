"""Command line: run one job over a folder of raw tables.

    python -m wagescope salary_by_industry /data/raw --show 20
    python -m wagescope overview_kpis /data/raw --industry Tech --level Senior
    python -m wagescope curation_job /data/raw --output /shared/curation_report --format json
    python -m wagescope list_postings /data/raw --param date_from=2024-01-01 --param date_to=2024-03-31
    python -m wagescope --list

The result is shown, or written (Parquet, JSON or CSV) when --output is given.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from .operators.filters import Filters
from .plans import analytics, curation, modelling, predictions
from .session import build_session
from .sources.curated import export_json, write_table
from .streaming import curation as stream_curation
from .streaming import offers as stream_offers
from .streaming import trends as stream_trends
from .streaming import upsert


def jobs() -> dict:
    """Every public ``(spark, data_dir, ...)`` job of the plans and streaming modules."""
    found = {}
    for module in (curation, analytics, modelling, predictions):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and params[:2] == ["spark", "data_dir"]):
                found[name] = fn
    found.update({
        "stream_curate_postings": stream_curation.stream_curate_postings,
        "stream_salary_trends": stream_trends.stream_salary_trends,
        "stream_offer_benchmarks": stream_offers.stream_offer_benchmarks,
        "upsert_postings": upsert.upsert_postings,
    })
    return found


def main(argv: list[str] | None = None) -> int:
    registry = jobs()
    parser = argparse.ArgumentParser(prog="python -m wagescope", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding one <table>.parquet per raw table")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--industry"), parser.add_argument("--level"), parser.add_argument("--pay-type")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE",
                        help="job parameter, e.g. date_from=2024-01-01, posting_id=42, n=15")
    parser.add_argument("--output", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--show", type=int, default=20, help="rows to show")
    parser.add_argument("--master", help="Spark master, e.g. local[*]")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.data_dir:
        parser.error(f"unknown job or missing data_dir: {args.job}")
    fn = registry[args.job]
    kwargs = {}
    accepted = inspect.signature(fn).parameters
    if "f" in accepted:
        kwargs["f"] = Filters(args.industry, args.level, args.pay_type)
    for item in args.param:
        name, _, value = item.partition("=")
        if name not in accepted:
            parser.error(f"{args.job} takes no parameter {name}")
        kwargs[name] = int(value) if value.lstrip("-").isdigit() else value
    spark = build_session(f"wagescope-{args.job}", master=args.master)
    result = fn(spark, args.data_dir, **kwargs)
    if args.output and args.format == "json":
        export_json(result, args.output)
    elif args.output:
        write_table(result, args.output, fmt=args.format)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
