"""Command line: run one job over a folder of raw tables and show or save its result.

    spark-submit tillroll/cli.py daily_refresh s3a://bucket/raw-tables
    python -m tillroll category_report /data/raw --show 20
    python -m tillroll volume_anomalies /data/raw --output /data/reports/volume
    python -m tillroll daily_refresh_from /data/landing/raw --layout snapshots
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from tillroll.plans import approx, daily, history, incremental, landing, loads, ml, monitoring, quality, reports, selling, tables
from tillroll.sources.raw import LAYOUTS

MODULES = (tables, quality, reports, monitoring, landing, approx, incremental, ml, history, selling, loads, daily)


def jobs() -> dict[str, object]:
    """Every job of (spark, folder) defined in the plans modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                signature = inspect.signature(fn)
                params = list(signature.parameters.values())
                takes_folder = [p.name for p in params[:2]] == ["spark", "folder"]
                optional_rest = all(p.default is not inspect.Parameter.empty for p in params[2:])
                if takes_folder and optional_rest and signature.return_annotation == "DataFrame":
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    available = jobs()
    parser = argparse.ArgumentParser(prog="tillroll", description="Run a tillroll job over a folder of raw tables.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("folder", help="folder holding raw_products, raw_users, raw_carts and landed_files")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--output", help="write the result as Parquet to this path instead of printing it")
    parser.add_argument(
        "--layout", choices=LAYOUTS, help="layout of the feeds, for jobs that read more than the record tables"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tillroll-{args.job}").getOrCreate()
    job = available[args.job]
    options = {"layout": args.layout} if args.layout and "layout" in inspect.signature(job).parameters else {}
    result = job(spark, args.folder, **options)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    elif args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
