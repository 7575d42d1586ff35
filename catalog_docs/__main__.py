"""Command line for the scheduled jobs.

    spark-submit --py-files catalog_docs.zip submit_job.py publish --source /data/catalog --root /warehouse/detail
    python -m catalog_docs backfill --source /data/catalog --root /warehouse/detail --first 2024-03-01
    python -m catalog_docs republish-late --source /data/catalog --root /warehouse/detail --delay-hours 6

``--source`` is a folder of Parquet snapshots; ``--db-table``,
``--table-table`` and ``--column-table`` read catalog tables instead.  The
publish day defaults to today in the session time zone.  ``--registry``
defaults to ``<root>/_partitions`` and starts with the partitions in
``--known-partitions`` (by default the source folder's own list, if it has
one), so that days registered earlier keep their locations.
``--catalog-table`` also registers each day in that (existing) table.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="catalog_docs", description="Publish the resource detail table.")
    sub = parser.add_subparsers(dest="job", required=True)
    for name in ("publish", "backfill", "republish-late"):
        job = sub.add_parser(name)
        job.add_argument("--source", help="folder holding meta_db.parquet, meta_table.parquet, meta_column.parquet")
        job.add_argument("--db-table")
        job.add_argument("--table-table")
        job.add_argument("--column-table")
        job.add_argument("--root", required=True, help="output root of the detail table")
        job.add_argument("--registry", help="partition registry folder (default: <root>/_partitions)")
        job.add_argument("--known-partitions", help="Parquet list of partitions registered earlier")
        job.add_argument("--catalog-table", help="existing catalog table to register partitions in")
        if name == "publish":
            job.add_argument("--day", help="run day yyyy-MM-dd (default: today in the session time zone)")
        if name == "backfill":
            job.add_argument("--first")
            job.add_argument("--last")
        if name == "republish-late":
            job.add_argument("--delay-hours", type=float, default=6)
    return parser


def _source(spark: SparkSession, args):
    from catalog_docs.sources.snapshots import COLUMN, DB, TABLE

    tables = (args.db_table, args.table_table, args.column_table)
    if all(tables):
        return {DB: spark.table(args.db_table), TABLE: spark.table(args.table_table), COLUMN: spark.table(args.column_table)}
    if args.source:
        return args.source
    raise SystemExit("give --source, or all of --db-table, --table-table and --column-table")


def _registry(spark: SparkSession, args):
    from catalog_docs.plans.publish import PartitionRegistry
    from catalog_docs.sources.snapshots import REGISTRY
    from catalog_docs.workspace import path_exists

    path = args.registry or f"{args.root.rstrip('/')}/_partitions"
    known = args.known_partitions
    if known is None and args.source:
        listed = f"{args.source.rstrip('/')}/{REGISTRY}.parquet"
        known = listed if path_exists(spark, listed) else None
    if known is None:
        return PartitionRegistry(spark, path, args.catalog_table)
    return PartitionRegistry.seeded(spark, path, spark.read.parquet(known), args.catalog_table)


def main(argv: list[str] | None = None) -> int:
    from catalog_docs.functions.days import today, validate_day
    from catalog_docs.plans import publish

    args = _parser().parse_args(argv)
    if getattr(args, "day", None):
        validate_day(args.day)
    builder = SparkSession.builder.appName(f"catalog_docs {args.job}")
    if args.catalog_table or not args.source:
        builder = builder.enableHiveSupport()
    spark = builder.getOrCreate()
    source = _source(spark, args)
    registry = _registry(spark, args)
    if args.job == "publish":
        day = args.day or today(spark)
        rows = publish.publish_resource_detail(spark, source, day, root=args.root, registry=registry)
    elif args.job == "backfill":
        rows = publish.backfill_resource_detail(spark, source, args.first, args.last, root=args.root, registry=registry)
    else:
        rows = publish.republish_late_days(spark, source, args.delay_hours, root=args.root, registry=registry)
    for row in rows.groupBy("p_day", "resource_type").count().orderBy("p_day", "resource_type").collect():
        print(f"{row['p_day']}\t{row['resource_type']}\t{row['count']}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
