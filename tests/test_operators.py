"""Operators on their own: scans, field rendering, flag typing, and plan-independent invariants."""

import json

import pytest
from pyspark.sql import functions as F

from catalog_docs.operators import fields, nesting
from catalog_docs.plans.detail import resource_detail
from catalog_docs.sources.snapshots import (
    MissingFieldError, Snapshots, open_snapshots, scan_column_snapshot, scan_db_snapshot, scan_table_snapshot,
)
from tests.oracle import rows_of


def test_scans_filter_one_day_and_check_fields(spark, sf001):
    for scan, name in ((scan_db_snapshot, "meta_db"), (scan_table_snapshot, "meta_table"), (scan_column_snapshot, "meta_column")):
        df = scan(spark, sf001, "2024-03-02")
        assert {r.p_day for r in df.select("p_day").distinct().collect()} == {"2024-03-02"}
        raw = spark.read.parquet(f"{sf001}/{name}.parquet")
        assert df.count() == raw.where("p_day = '2024-03-02'").count()
        assert scan(spark, raw, "2024-03-02").count() == df.count()
    with pytest.raises(MissingFieldError, match="db_level"):
        scan_db_snapshot(spark, spark.read.parquet(f"{sf001}/meta_db.parquet").drop("db_level"), "2024-03-02")


def test_stringify_fields_renders_null_and_numbers(spark):
    df = spark.createDataFrame([(None, 7, "")], "a string, b int, c string")
    assert fields.stringify_fields(df, ["a", "b", "c"]).first() == ("NULL", "7", "")


@pytest.mark.parametrize("value,dtype,flag", [(True, "boolean", False), (1.0, "double", False), (1, "bigint", True),
                                              ("1", "string", True), (" 1", "string", False)])
def test_partition_flag_is_text_equality_with_one(spark, value, dtype, flag):
    df = spark.createDataFrame([("t", value)], f"table_gdid string, is_partition_column {dtype}")
    df = df.select("table_gdid", "is_partition_column", *[F.lit(None).cast("string").alias(c) for c in (
        "column_name", "column_type", "column_comment", "db_engine")], F.lit("d").alias("p_day"),
        F.lit(None).cast("int").alias("column_index"), F.lit(None).cast("int").alias("ordinal_position"))
    assert nesting.column_descriptors(df).first()["is_partition"] is flag


def test_partitions_are_a_sub_list_of_columns(spark, data_root):
    root = str(data_root / "odd")
    tables = [r for r in resource_detail(spark, root).collect() if r.resource_type == "table"]
    assert tables
    for r in tables:
        data = json.loads(r.json_detail)["data"]
        cols, parts = json.loads(data["columns"]), json.loads(data["partitions"])
        it = iter(cols)
        assert all(any(p == c for c in it) for p in parts)


def test_repartitioned_inputs_give_the_same_rows(spark, data_root):
    root = str(data_root / "odd")
    snaps = open_snapshots(spark, root)
    shuffled = Snapshots(snaps.db.repartition(3), snaps.table.repartition(5, "db_name"), snaps.column.repartition(7))
    assert rows_of(resource_detail(spark, shuffled)) == rows_of(resource_detail(spark, snaps))


def test_no_output_value_is_null(spark, data_root):
    df = resource_detail(spark, str(data_root / "odd"))
    assert df.where(" OR ".join(f"{c} IS NULL" for c in df.columns)).count() == 0


def test_snapshots_from_catalog_table_names(spark, sf001):
    names = {}
    for name in ("meta_db", "meta_table", "meta_column"):
        view = f"catalog_{name}"
        spark.read.parquet(f"{sf001}/{name}.parquet").createOrReplaceTempView(view)
        names[name] = view
    assert rows_of(resource_detail(spark, names, "2024-03-02")) == rows_of(resource_detail(spark, sf001, "2024-03-02"))
