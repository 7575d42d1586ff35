"""Publishing days: folders replaced whole, other days untouched, partitions registered once."""

import os

import pytest
from pyspark.sql import functions as F
from catalog_docs.plans.detail import resource_detail
from catalog_docs.sources.snapshots import MissingFieldError, Snapshots, open_snapshots

DETAIL = ["gdid", "gdid_md5", "resource_name", "resource_type", "category", "json_detail", "p_day"]


def _snaps(spark, sf001, day_filter=None):
    snaps = open_snapshots(spark, sf001)
    if day_filter is not None:
        snaps = snaps.where(day_filter)
    return snaps


def test_position_field_of_absent_engine_is_optional(spark, sf001):
    snaps = open_snapshots(spark, sf001)
    mysql_only = snaps.column.where(F.col("db_engine") == "mysql").drop("column_index")
    rows = resource_detail(spark, Snapshots(snaps.db, snaps.table, mysql_only), "2024-03-01").collect()
    assert rows
    hive_too = snaps.column.drop("column_index")
    with pytest.raises(Exception, match="column_index"):
        resource_detail(spark, Snapshots(snaps.db, snaps.table, hive_too), "2024-03-01").collect()


def test_missing_field_fails_before_the_default_day_is_looked_up(spark, sf001):
    snaps = open_snapshots(spark, sf001)
    broken = Snapshots(snaps.db, snaps.table.drop("table_cols"), snaps.column)
    jobs_before = spark.sparkContext.statusTracker().getJobIdsForGroup()
    with pytest.raises(MissingFieldError, match="table_cols"):
        resource_detail(spark, broken)
    assert spark.sparkContext.statusTracker().getJobIdsForGroup() == jobs_before
