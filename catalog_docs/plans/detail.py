"""The resource detail table: one JSON document per database, table and column row of a day.

The plan reads three day-filtered snapshots, groups column rows per table key
once, joins the lists onto the table rows and unions the three kinds.  It is
one lazy Catalyst plan: two pruned scans of the column snapshot (one for the
nested lists, one for the column documents), one of each other snapshot, no
Python in the data path and no caching.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_docs.functions.days import publish_time, validate_day, wall_clock
from catalog_docs.operators.documents import column_documents, db_documents, table_documents
from catalog_docs.operators.nesting import attach_columns, column_descriptors, lists_for_tables
from catalog_docs.sources.snapshots import Snapshots, latest_day, open_snapshots


def union_resources(dbs: DataFrame, tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Bag union of the three kinds of detail rows; nothing is deduplicated."""
    return dbs.unionByName(tables).unionByName(columns)


def detail_rows(snaps: Snapshots, extra: tuple[str, ...] = (), day: str | None = None) -> DataFrame:
    """Detail rows of already day-filtered, field-checked snapshots.

    Works for one day or many: tables and columns only meet on equal
    ``p_day``, so every row's document uses its own day's snapshots.
    ``extra`` input columns present in all three snapshots (such as
    ``etl_time``) are carried after the seven detail columns.  With ``day``
    (snapshots of that one day), ``p_day`` is stamped with the run day.
    """
    descriptors = column_descriptors(snaps.column)
    lists = lists_for_tables(descriptors, snaps.table)
    tables = table_documents(attach_columns(snaps.table, lists), extra, day)
    return union_resources(db_documents(snaps.db, extra, day), tables, column_documents(snaps.column, extra, day))


def resolve_day(snaps: Snapshots, day: str | None) -> str:
    """``day`` validated, or the latest snapshot day when it is ``None``."""
    if day is None:
        day = latest_day(snaps)
        if day is None:
            raise ValueError("no snapshot rows, so there is no latest day to default to")
    return validate_day(day)


def day_snapshots(spark: SparkSession, source, day: str | None = None,
                  loaded_by=None) -> tuple[Snapshots, str]:
    """Open the snapshots, resolve the run day, check fields and filter to that day.

    With ``loaded_by`` (a timestamp), only rows whose ``etl_time`` is at or
    before it are kept: the day as it stood at that moment.
    """
    checked = open_snapshots(spark, source).checked()
    day = resolve_day(checked, day)
    checked = checked.on_day(day)
    if loaded_by is not None:
        checked = checked.where(F.col("etl_time") <= wall_clock(loaded_by))
    return checked, day


def resource_detail(spark: SparkSession, source, day: str | None = None, loaded_by=None) -> DataFrame:
    """The seven-column detail table of ``day`` (default: the latest snapshot day).

    Fails before any work when a snapshot lacks a required field.  With
    ``loaded_by``, the day is rebuilt from the rows loaded by that time.
    """
    snaps, day = day_snapshots(spark, source, day, loaded_by)
    return detail_rows(snaps, day=day)


def resource_detail_at_publish_time(spark: SparkSession, source, day: str | None = None,
                                    delay_hours: float = 6) -> DataFrame:
    """The detail rows of ``day`` as they stood at its scheduled publish time.

    Only rows loaded by midnight after the day plus ``delay_hours`` count, so
    this is what the daily job published on schedule, before late rows.
    """
    snaps = open_snapshots(spark, source).checked()
    day = resolve_day(snaps, day)
    return resource_detail(spark, snaps, day, loaded_by=publish_time(day, delay_hours))
