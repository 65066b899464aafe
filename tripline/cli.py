"""Command-line entry points, for ``spark-submit`` or ``python -m tripline``.

``transform OUTPUT PATH [PATH ...]`` rolls up monthly trip files and
publishes the result at OUTPUT.  ``run`` performs one whole run: fetch,
rollup, publish, export and load.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tripline.plans.pipeline import run_pipeline, transform_files
from tripline.sinks.tables import Target
from tripline.sources.host import FileHost


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tripline", description=__doc__)
    sub = parser.add_subparsers(dest="command", required=True)

    transform = sub.add_parser("transform", help="roll up monthly trip files into one output path")
    transform.add_argument("output")
    transform.add_argument("paths", nargs="*")

    run = sub.add_parser("run", help="fetch, roll up, publish, export and load one date range")
    run.add_argument("--start", default=None)
    run.add_argument("--end", default=None)
    run.add_argument("--provider", default=None)
    run.add_argument("--base-url", required=True)
    run.add_argument("--landing", required=True)
    run.add_argument("--publish", required=True)
    run.add_argument("--bucket", required=True)
    run.add_argument("--table", required=True, help="catalog table name, or a folder with --table-is-path")
    run.add_argument("--table-is-path", action="store_true")
    run.add_argument("--table-root", default=None, help="folder for new versions of a catalog table")
    run.add_argument("--keys", default=None, help="comma-separated upsert keys for the Amazon load")
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> str:
    """Run one command; returns the path written (transform) or the published path (run)."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "run" and not (args.table_is_path or args.table_root):
        parser.error("a catalog table needs --table-root")
    spark = spark or SparkSession.builder.appName(f"tripline-{args.command}").getOrCreate()
    if args.command == "transform":
        return transform_files(spark, args.paths, args.output)
    target = Target.path(args.table) if args.table_is_path else Target.table(args.table, args.table_root)
    keys = args.keys.split(",") if args.keys else None
    result = run_pipeline(spark, FileHost(spark, args.landing), args.start, args.end, args.provider,
                          args.base_url, args.publish, args.bucket, target, keys=keys)
    return result.published
