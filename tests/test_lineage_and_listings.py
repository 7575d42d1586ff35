"""Lineage documents, the reach of dropped tables, column listings and suggested comments."""

import datetime as dt
import json

import pytest

from catalog_docs.plans import expected_sql, lineage, listings
from tests.oracle import assert_same, duck

DAY, BEFORE = "2024-03-02", "2024-03-01"
T0 = dt.datetime(2024, 3, 1, 1)

WITH_SQL = {
    "dropped_table_impact": (lineage.dropped_table_impact, ["gdid", "table_name", "owner_name", "hops"]),
    "removable_tables": (lineage.removable_tables, ["gdid", "table_name", "owner_name", "bytes"]),
    "lineage_as_of_load": (lineage.lineage_as_of_load,
                           ["downstream_gdid", "upstream_gdid", "p_day", "etl_time", "downstream_name", "downstream_loaded",
                            "upstream_name", "upstream_loaded"]),
    "columns_from_documents": (listings.columns_from_documents,
                               ["table_gdid", "table_name", "db_name", "position", "col_index", "name", "data_type",
                                "description", "is_partition"]),
    "suggest_column_comments": (listings.suggest_column_comments,
                                ["gdid", "table_gdid", "column_name", "suggested_comment", "support"]),
}


@pytest.mark.parametrize("name", sorted(WITH_SQL))
def test_matches_expected_sql(spark, data_root, name):
    fn, columns = WITH_SQL[name]
    for sf in ("sf0.001", "sf0.01", "odd"):
        root = str(data_root / sf)
        assert_same(fn(spark, root), root, expected_sql(name), columns)


def test_lineage_documents_match_expected_sql(spark, data_root):
    for sf in ("sf0.001", "sf0.01", "odd"):
        root = str(data_root / sf)
        want = {g: (json.loads(d), p) for g, d, p in duck(root).execute(expected_sql("lineage_documents")).fetchall()}
        rows = lineage.lineage_documents(spark, root).collect()
        assert len(rows) == len(want)
        assert {r.gdid: (json.loads(r.json_detail), r.p_day) for r in rows} == want


def _catalog(spark, tables, links):
    return {
        "meta_db": spark.createDataFrame([], "p_day string"),
        "meta_column": spark.createDataFrame([], "p_day string"),
        "meta_table": spark.createDataFrame(
            [(day, gdid, T0, name, "owner of " + gdid) for day, gdid, name in tables],
            "p_day string, gdid string, etl_time timestamp_ntz, table_name string, owner_name string"),
        "meta_lineage": spark.createDataFrame(
            links, "p_day string, upstream_gdid string, downstream_gdid string"),
    }


def test_impact_passes_through_circles_and_missing_tables(spark):
    tables = [(BEFORE, "gone", "g"), (BEFORE, "a", "a"), (DAY, "a", "a"), (DAY, "b", None), (DAY, "c", "c"), (DAY, "apart", "x")]
    links = [(BEFORE, "gone", "a"), (BEFORE, "gone", "a"), (BEFORE, "a", "a"), (BEFORE, "a", "unknown"), (BEFORE, "unknown", "b"),
             (BEFORE, "b", "a"), (BEFORE, "b", "gone"), (DAY, "a", "c"), (BEFORE, None, "apart")]
    rows = lineage.dropped_table_impact(spark, _catalog(spark, tables, links), DAY).collect()
    assert sorted(map(tuple, rows)) == [("a", "a", "owner of a", 1), ("b", None, "owner of b", 3)]


def test_no_dropped_table_means_no_impact(spark):
    tables = [(BEFORE, "a", "a"), (DAY, "a", "a"), (DAY, "b", "b")]
    assert lineage.dropped_table_impact(spark, _catalog(spark, tables, [(BEFORE, "a", "b")]), DAY).isEmpty()


def test_lineage_document_lists_both_directions(spark):
    tables = [(DAY, "a", "first"), (DAY, "b", None), (DAY, "c", "alone")]
    links = [(DAY, "a", "b"), (DAY, "a", "b"), (DAY, "a", "a"), (DAY, "far", "a"), (DAY, None, "c"), (BEFORE, "a", "c")]
    found = {r.gdid: json.loads(r.json_detail)["data"] for r in lineage.lineage_documents(spark, _catalog(spark, tables, links), DAY).collect()}
    a, b, far = ({"gdid": "a", "name": "first"}, {"gdid": "b", "name": "NULL"}, {"gdid": "far", "name": "NULL"})
    assert found == {
        "a": {**a, "upstream": [a, far], "downstream": [a, b]},
        "b": {**b, "upstream": [a], "downstream": []},
        "c": {"gdid": "c", "name": "alone", "upstream": [], "downstream": []},
    }


def test_suggested_comment_is_the_most_common_one(spark):
    rows = [("1", "id", "key"), ("2", "id", "key"), ("3", "id", "a key"), ("4", "id", "　 "), ("5", "id", None),
            ("6", "ID", None), ("7", None, None), ("8", None, "text"), ("9", "n", "b"), ("10", "n", "a"), ("11", "n", "")]
    columns = spark.createDataFrame(
        [(DAY, g, T0, "t", n, c) for g, n, c in rows],
        "p_day string, gdid string, etl_time timestamp_ntz, table_gdid string, column_name string, column_comment string")
    none = spark.createDataFrame([], "p_day string")
    found = listings.suggest_column_comments(spark, {"meta_db": none, "meta_table": none, "meta_column": columns}, DAY)
    assert {r.gdid: (r.suggested_comment, r.support) for r in found.collect()} == {"4": ("key", 2), "5": ("key", 2), "11": ("a", 1)}


def test_a_version_loaded_later_is_not_held_yet(spark):
    at = lambda hour: dt.datetime(2024, 3, 1, hour)
    tables = [("a", BEFORE, at(3), "first"), ("a", BEFORE, at(3), "first"), ("a", DAY, at(3), None), ("a", DAY, at(9), "late"), ("b", DAY, at(5), "b")]
    links = [("a", "b", DAY, at(5)), ("a", "b", DAY, at(5)), ("a", None, DAY, at(9)), ("b", "a", BEFORE, at(2)), ("far", "a", DAY, at(23))]
    source = {
        "meta_table": spark.createDataFrame(tables, "gdid string, p_day string, etl_time timestamp_ntz, table_name string"),
        "meta_lineage": spark.createDataFrame(links, "downstream_gdid string, upstream_gdid string, p_day string, etl_time timestamp_ntz"),
    }
    found = [tuple(r)[:2] + tuple(r)[4:] for r in lineage.lineage_as_of_load(spark, source).collect()]
    twice = ("a", "b", None, at(3), "b", at(5))
    want = [twice, twice, ("a", None, "late", at(9), None, None), ("b", "a", None, None, None, None), ("far", "a", None, None, "late", at(9))]
    assert sorted(found, key=str) == sorted(want, key=str)
