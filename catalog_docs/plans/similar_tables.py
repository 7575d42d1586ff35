"""Tables that hold largely the same columns: copies and backups within a day, and renames between days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_docs.functions.days import validate_day
from catalog_docs.functions.text import trim_white_space
from catalog_docs.operators.latest import latest_rows
from catalog_docs.operators.overlaps import overlap_groups, overlapping_pairs
from catalog_docs.plans.detail import resolve_day
from catalog_docs.sources.snapshots import open_snapshots
from catalog_docs.workspace import new_work_dir, staged


def column_names(columns: DataFrame, tables: DataFrame) -> DataFrame:
    """Distinct column names of each table: ``id`` and ``member``; case and outer white space don't matter.

    ``tables`` has the ``gdid`` of the tables wanted.
    """
    names = columns.where(F.col("column_name").isNotNull()).select(
        F.col("table_gdid").alias("gdid"), F.lower(trim_white_space(F.col("column_name"))).alias("member"))
    return names.distinct().join(tables.select("gdid").distinct(), "gdid", "left_semi").withColumnRenamed("gdid", "id")


def duplicate_table_groups(spark: SparkSession, source, day: str | None = None, overlap: float = 0.6) -> DataFrame:
    """Groups of tables of ``day`` that hold largely the same columns, such as copies and backups that could go.

    Two tables belong together if the column names they share are at least
    ``overlap`` of all names in both, and so do tables linked through others.
    Returns ``gdid``, ``group_id`` (the first gdid of the group) and ``names``.
    """
    snaps = open_snapshots(spark, source)
    day = resolve_day(snaps, day)
    on_day = F.col("p_day") == day
    groups = overlap_groups(column_names(snaps.column.where(on_day), snaps.table.where(on_day)), overlap)
    return groups.select(F.col("id").alias("gdid"), "group_id", F.col("size").alias("names"))


def best_matches(pairs: DataFrame) -> DataFrame:
    """Match ``pairs`` (first, second, overlap) one to one, best pair first; ties go by first, then second.

    A pair that is the best one left for both its members is a match whatever
    happens elsewhere, so each round settles all such pairs at once.
    """
    spark = pairs.sparkSession
    root = new_work_dir(spark, "matches")
    pairs, number = staged(pairs.select("first", "second", "overlap"), "pairs"), 0
    pairs.limit(0).write.parquet(f"{root}/round=0")
    order = F.struct(-F.col("overlap"), "first", "second")
    while not pairs.isEmpty():
        number += 1
        path = f"{root}/round={number}"
        best = [pairs.groupBy(side).agg(F.min(order).alias("best")).select("best.first", "best.second") for side in ("first", "second")]
        pairs.join(best[0].intersect(best[1]), ["first", "second"], "left_semi").select(*pairs.columns).write.parquet(path)
        matched = spark.read.schema(pairs.schema).parquet(path)
        for side in ("first", "second"):
            pairs = pairs.join(matched.select(side), side, "left_anti")
        pairs = staged(pairs.select("first", "second", "overlap"), "pairs")
    return spark.read.schema(pairs.schema).parquet(f"{root}/*")


def renamed_tables(spark: SparkSession, source, before: str | None = None, after: str | None = None, overlap: float = 0.5) -> DataFrame:
    """Tables that went between two days, matched one to one with new tables of largely the same columns.

    The days default to the first and the last of the table snapshot.
    """
    snaps = open_snapshots(spark, source)
    if before is None or after is None:
        first, last = snaps.table.agg(F.min("p_day"), F.max("p_day")).first()
        before, after = before or first, after or last
    before, after = validate_day(before), validate_day(after)
    fields = snaps.table.select("p_day", "gdid", "etl_time", "table_name")
    tables = {day: latest_rows(fields.where(F.col("p_day") == day), keys=["gdid"]) for day in (before, after)}
    gone = staged(tables[before].join(tables[after].select("gdid"), "gdid", "left_anti"), "gone-tables")
    new = staged(tables[after].join(tables[before].select("gdid"), "gdid", "left_anti"), "new-tables")
    members = [column_names(snaps.column.where(F.col("p_day") == day), found) for day, found in ((before, gone), (after, new))]
    matches = best_matches(overlapping_pairs(*members, overlap)).withColumnsRenamed({"first": "old_gdid", "second": "new_gdid"})
    names = lambda found, side: found.select(F.col("gdid").alias(f"{side}_gdid"), F.col("table_name").alias(f"{side}_name"))
    return matches.join(names(gone, "old"), "old_gdid").join(names(new, "new"), "new_gdid").select(
        "old_gdid", "new_gdid", "old_name", "new_name", "overlap")
