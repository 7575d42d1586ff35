"""The steps of the detail build, each as a query of its own for one day.

These expose the intermediate results (documents per kind, positions, sizes,
descriptors and nested lists) so a catalog team can inspect any step of a
published day.  Every function takes the session, the snapshot source and
the day (default: the latest snapshot day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_docs.functions.text import text_of
from catalog_docs.operators import documents, fields, nesting
from catalog_docs.plans.detail import day_snapshots, detail_rows


def db_documents(spark: SparkSession, source, day: str | None = None) -> DataFrame:
    """Detail rows of every database snapshot row of the day."""
    snaps, _ = day_snapshots(spark, source, day)
    return documents.db_documents(snaps.db)


def column_documents(spark: SparkSession, source, day: str | None = None) -> DataFrame:
    """Detail rows of every column snapshot row of the day, orphans included."""
    snaps, _ = day_snapshots(spark, source, day)
    return documents.column_documents(snaps.column)


def table_documents(spark: SparkSession, source, day: str | None = None) -> DataFrame:
    """Detail rows of every table snapshot row of the day, with its column lists embedded."""
    snaps, _ = day_snapshots(spark, source, day)
    lists = nesting.lists_for_tables(nesting.column_descriptors(snaps.column), snaps.table)
    return documents.table_documents(nesting.attach_columns(snaps.table, lists))


def column_position(spark: SparkSession, source, day: str | None = None) -> DataFrame:
    """Position text of every column row, by the column row's own engine."""
    snaps, _ = day_snapshots(spark, source, day)
    return fields.column_position(snaps.column)


def table_space_used(spark: SparkSession, source, day: str | None = None) -> DataFrame:
    """Space-used text of every table row, by the table row's own engine."""
    snaps, _ = day_snapshots(spark, source, day)
    return fields.table_space_used(snaps.table)


def column_descriptors(spark: SparkSession, source, day: str | None = None) -> DataFrame:
    """Table key, four-field descriptor and partition flag of every column row."""
    snaps, _ = day_snapshots(spark, source, day)
    return nesting.column_descriptors(snaps.column).drop("p_day")


def collect_table_columns(spark: SparkSession, source, day: str | None = None) -> DataFrame:
    """Ordered column list of every table key of the day, orphans and the ``NULL`` key included."""
    snaps, _ = day_snapshots(spark, source, day)
    return nesting.collect_table_columns(nesting.column_descriptors(snaps.column)).drop("p_day")


def collect_partition_columns(spark: SparkSession, source, day: str | None = None) -> DataFrame:
    """Ordered partition-column list of every table key of the day (possibly empty)."""
    snaps, _ = day_snapshots(spark, source, day)
    return nesting.collect_partition_columns(nesting.column_descriptors(snaps.column)).drop("p_day")


def column_lists_json(spark: SparkSession, source, day: str | None = None) -> DataFrame:
    """Both lists of every table key of the day as JSON array text."""
    snaps, _ = day_snapshots(spark, source, day)
    return nesting.column_lists_json(nesting.column_descriptors(snaps.column)).drop("p_day")


def table_column_lists(spark: SparkSession, source, day: str | None = None) -> DataFrame:
    """Every table row of the day with its lists as JSON text (``[]`` when it has no columns)."""
    snaps, _ = day_snapshots(spark, source, day)
    lists = nesting.lists_for_tables(nesting.column_descriptors(snaps.column), snaps.table)
    attached = nesting.attach_columns(snaps.table, lists)
    return attached.select(text_of(attached, "gdid").alias("gdid"), "columns", "partitions")


def resource_name_search(spark: SparkSession, source, term: str = "order", day: str | None = None) -> DataFrame:
    """Detail rows of the day whose resource name contains ``term``, ignoring letter case."""
    if not term:
        raise ValueError("search term must be non-empty")
    snaps, _ = day_snapshots(spark, source, day)
    detail = detail_rows(snaps)
    hit = F.lower(detail["resource_name"]).contains(F.lower(F.lit(term)))
    return detail.where(hit).select("gdid", "resource_type", "resource_name")
