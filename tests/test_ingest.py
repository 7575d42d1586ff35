"""Loading exports under the declared schema, and the field check that guards every load."""

import os

import pytest

from catalog_docs.plans import expected_sql, ingest
from catalog_docs.plans.detail import resource_detail
from catalog_docs.sources.snapshots import MissingFieldError, SCHEMAS
from tests.oracle import assert_same


def test_schema_check_matches_expected_sql(spark, data_root):
    for sf in ("sf0.001", "odd"):
        root = str(data_root / sf)
        assert_same(ingest.snapshot_schema_check(spark, root), root, expected_sql("snapshot_schema_check"),
                    ["source", "field", "present", "data_type"])


def test_ingest_writes_every_row_partitioned_by_day(spark, data_root, scratch):
    root = str(data_root / "odd")
    out = f"{scratch}/tables"
    summary = ingest.ingest_snapshots(spark, root, out)
    assert_same(summary, root, expected_sql("ingest_snapshots"), ["source", "p_day", "rows", "distinct_gdids", "repeated_rows"])
    for name in ("meta_db", "meta_table", "meta_column"):
        assert any(d.startswith("p_day=") for d in os.listdir(f"{out}/{name}"))
        written = spark.read.schema(SCHEMAS[name]).parquet(f"{out}/{name}")
        original = spark.read.parquet(f"{root}/{name}.parquet")
        assert written.select(*original.columns).exceptAll(original).count() == 0
        assert original.exceptAll(written.select(*original.columns)).count() == 0


def test_ingest_refuses_an_export_without_a_required_field(spark, data_root, scratch):
    src = f"{scratch}/exports"
    root = str(data_root / "sf0.001")
    for name in ("meta_db", "meta_table", "meta_column"):
        df = spark.read.parquet(f"{root}/{name}.parquet")
        if name == "meta_table":
            df = df.drop("table_cols")
        df.write.parquet(f"{src}/{name}.parquet")
    out = f"{scratch}/tables"
    with pytest.raises(MissingFieldError, match="table_cols"):
        ingest.ingest_snapshots(spark, src, out)
    assert not os.path.exists(out)
    check = {(r.source, r.field): r.present for r in ingest.snapshot_schema_check(spark, src).collect()}
    assert check[("meta_table", "table_cols")] is False and check[("meta_db", "gdid")] is True


def test_field_names_resolve_case_insensitively(spark, data_root, scratch):
    src = f"{scratch}/exports"
    root = str(data_root / "sf0.001")
    for name in ("meta_db", "meta_table", "meta_column"):
        df = spark.read.parquet(f"{root}/{name}.parquet")
        df.withColumnRenamed("gdid", "GDID").write.parquet(f"{src}/{name}.parquet")
    check = ingest.snapshot_schema_check(spark, src).collect()
    assert all(r.present for r in check)
