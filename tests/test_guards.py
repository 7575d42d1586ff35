"""Checks that must hold before data is written, kept or reported as good."""

import json

import pytest

from catalog_docs.plans.audits import check_detail_rows
from catalog_docs.plans.changes import ResourceIndex, resource_index_upsert
from catalog_docs.plans.detail import resource_detail
from catalog_docs.plans.ingest import ingest_snapshots

ENTRY = {"col_index": "1", "name": "a", "data_type": "int", "description": ""}


def _copy_without(spark, source, target, field):
    for name in ("meta_db", "meta_table", "meta_column"):
        spark.read.parquet(f"{source}/{name}.parquet").drop(field).write.parquet(f"{target}/{name}.parquet")


@pytest.mark.parametrize("wrong", [{"name": "a"}, ENTRY | {"name": None}, None])
def test_one_wrong_list_entry_makes_a_document_bad(spark, sf001, wrong):
    # The wrong entries are made up for the test.
    detail = resource_detail(spark, sf001).where("resource_type = 'table'")
    row = detail.first().asDict()

    def bad_rows(entries):
        document = json.loads(row["json_detail"])
        document["data"]["columns"] = json.dumps(entries)
        changed = row | {"json_detail": json.dumps(document)}
        return check_detail_rows(spark.createDataFrame([changed], detail.schema)).first().bad_rows

    assert bad_rows([ENTRY, ENTRY]) == 0 and bad_rows([]) == 0
    assert bad_rows([ENTRY, wrong]) == 1


def test_index_survives_a_stopped_merge(spark, sf001, scratch):
    first = resource_index_upsert(spark, sf001, scratch, ["2024-03-01"])
    before = {(r.resource_type, r.gdid) for r in first.collect()}
    # What a merge leaves behind that stopped while writing.
    first.limit(1).write.parquet(f"{scratch}/version=2")
    index = ResourceIndex(spark, scratch)
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{scratch}/version=2/_SUCCESS")
    marker.getFileSystem(spark._jsc.hadoopConfiguration()).delete(marker, False)
    assert index.current().count() == len(before)
    after = resource_index_upsert(spark, sf001, scratch, ["2024-03-02"])
    assert before <= {(r.resource_type, r.gdid) for r in after.collect()}
