"""Plan shape of the detail table: pushed-down day filter, pruned scans, no Python, few shuffles."""

import re

import pytest

from catalog_docs.plans import audits, reports
from catalog_docs.plans.changes import newest_documents
from catalog_docs.plans.detail import resource_detail
from catalog_docs.plans.listings import columns_from_documents
from catalog_docs.sources.snapshots import open_snapshots


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def no_broadcast(spark):
    old_threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    old_aqe = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old_threshold)
    spark.conf.set("spark.sql.adaptive.enabled", old_aqe)


def test_detail_plan_scales(spark, sf001, no_broadcast):
    plan = _plan(resource_detail(spark, sf001, "2024-03-03"))
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line]
    assert len(scans) == 5
    assert all("EqualTo(p_day,2024-03-03)" in s for s in scans)
    assert "etl_time" not in plan
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in plan
    # Column rows shuffle by range of positions; only finished texts and table rows shuffle by table key.
    by_key = re.findall(r" Exchange hashpartitioning\(p_day#\d+, _?table_key#\d+([^)]*)", plan)
    assert len(by_key) == 3 and sum("_groupingexpression#" in rest for rest in by_key) == 1
    # The days on which a table has the key of rows without a table: one row a day.
    assert plan.count("BroadcastExchange") == 1 and len(re.findall(r" Exchange ", plan)) == 4


def test_listed_columns_carry_no_document_text(spark, sf001):
    plan = _plan(columns_from_documents(spark, sf001, "2024-03-03"))
    carried = re.search(r"Generate explode\(.*\), \[([^\]]*)\], false", plan)[1]
    assert re.sub(r"#\d+L?", "", carried) == "table_gdid, table_name, db_name, document"
    assert "array_distinct" not in plan


def test_index_rows_are_chosen_before_documents_are_built(spark, sf001, no_broadcast):
    plan = _plan(newest_documents(open_snapshots(spark, sf001).checked()))
    chosen = [line for line in plan.split("\n") if "max_by" in line]
    assert chosen and not any("to_json" in line or "json_detail" in line for line in chosen)
    assert plan.count("LeftSemi") == 1


def test_representing_row_is_an_aggregate_not_a_window(spark, sf001, no_broadcast):
    plan = _plan(reports.storage_by_database(spark, sf001, "2024-03-03"))
    assert "Window" not in plan and "max_by" in plan.lower()
    assert "table_comment" not in plan


def test_audits_aggregate_before_joining(spark, sf001, no_broadcast):
    plan = _plan(audits.column_table_engine_mismatch(spark, sf001, "2024-03-03"))
    join_at = plan.index("SortMergeJoin")
    assert "HashAggregate" in plan[join_at:]
