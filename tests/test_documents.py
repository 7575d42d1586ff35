"""Documents built from small hand-made snapshots: the golden case and its edge cases."""

import datetime as dt
import json

import pytest

from catalog_docs.plans.audits import check_detail_rows
from catalog_docs.plans.detail import resource_detail
from catalog_docs.sources.snapshots import COLUMN, DB, SCHEMAS, TABLE, Snapshots

DAY = "2024-01-02"
T0 = dt.datetime(2024, 1, 2, 1, 0, 0)


def _row(name, **values):
    return tuple(values.get(f.name) for f in SCHEMAS[name].fields)


def db(**v):
    base = dict(gdid="d1", gdid_md5="m1", db_name="shop", category="sales", db_engine="hive", status="1",
                table_number=9, p_day=DAY, etl_time=T0)
    base.update(v)
    return _row(DB, **base)


def table(**v):
    base = dict(gdid="t1", gdid_md5="m2", table_name="orders", category="sales", db_engine="hive", db_name="shop",
                total_size=100, data_length=7, create_time=dt.datetime(2024, 1, 1, 8, 0, 0), table_cols=5,
                p_day=DAY, etl_time=T0)
    base.update(v)
    return _row(TABLE, **base)


def column(**v):
    base = dict(gdid="c1", gdid_md5="m3", table_gdid="t1", column_name="dt", column_type="string",
                is_partition_column=1, db_engine="hive", column_index=0, ordinal_position=1, db_name="shop",
                table_name="orders", p_day=DAY, etl_time=T0)
    base.update(v)
    return _row(COLUMN, **base)


def build(spark, dbs=(), tables=(), columns=()):
    snaps = Snapshots(
        spark.createDataFrame(list(dbs), SCHEMAS[DB]),
        spark.createDataFrame(list(tables), SCHEMAS[TABLE]),
        spark.createDataFrame(list(columns), SCHEMAS[COLUMN]),
    )
    return resource_detail(spark, snaps, DAY).collect()


def docs(rows, kind):
    return [json.loads(r.json_detail)["data"] for r in rows if r.resource_type == kind]


def lists(doc):
    return json.loads(doc["columns"]), json.loads(doc["partitions"])


GOLDEN = [
    '{"data":{"gdid":"d1","name":"shop","tags":["sales"],"type":"database","store_engine":"hive","database":"shop",'
    '"online_status":"1","level":"NULL","description":"NULL","creator_name":"NULL","owner_name":"NULL",'
    '"updater_name":"NULL","create_time":"NULL","update_time":"NULL","space_used":"NULL","table_count":"9"}}',
    '{"data":{"gdid":"t1","name":"orders","tags":["sales"],"type":"table","store_engine":"hive","database":"shop",'
    '"online_status":"NULL","level":"NULL","description":"NULL","creator_name":"NULL","owner_name":"NULL",'
    '"updater_name":"NULL","create_time":"2024-01-01 08:00:00.0","update_time":"NULL","space_used":"100",'
    '"column_count":"5","columns":"[{\\"col_index\\":\\"0\\",\\"name\\":\\"dt\\",\\"data_type\\":\\"string\\",'
    '\\"description\\":\\"NULL\\"}]","partitions":"[{\\"col_index\\":\\"0\\",\\"name\\":\\"dt\\",'
    '\\"data_type\\":\\"string\\",\\"description\\":\\"NULL\\"}]"}}',
    '{"data":{"gdid":"c1","name":"dt","tags":["NULL"],"type":"field","store_engine":"hive","database":"shop",'
    '"table":"orders","online_status":"NULL","level":"NULL","description":"NULL","creator_name":"NULL",'
    '"owner_name":"NULL","updater_name":"NULL","create_time":"NULL","update_time":"NULL"}}',
]


def test_golden_case(spark):
    rows = build(spark, [db()], [table()], [column()])
    got = sorted((r.gdid, r.gdid_md5, r.resource_name, r.resource_type, r.category, r.json_detail, r.p_day) for r in rows)
    assert got == sorted([
        ("d1", "m1", "shop", "db", "sales", GOLDEN[0], DAY),
        ("t1", "m2", "orders", "table", "sales", GOLDEN[1], DAY),
        ("c1", "m3", "dt", "column", "NULL", GOLDEN[2], DAY),
    ])


def test_table_without_columns_gets_empty_lists(spark):
    (doc,) = docs(build(spark, tables=[table()]), "table")
    assert doc["columns"] == "[]" and doc["partitions"] == "[]"


def test_orphan_column_keeps_its_row_and_invents_no_table(spark):
    rows = build(spark, columns=[column(table_gdid="nowhere")])
    assert [r.resource_type for r in rows] == ["column"]


@pytest.mark.parametrize("flag", [0, 2, None])
def test_only_text_one_marks_a_partition_column(spark, flag):
    (doc,) = docs(build(spark, tables=[table()], columns=[column(is_partition_column=flag)]), "table")
    cols, parts = lists(doc)
    assert len(cols) == 1 and parts == []


def test_engine_picks_position_and_size(spark):
    rows = build(spark, tables=[table(db_engine="mysql")], columns=[column(db_engine="mysql")])
    (doc,) = docs(rows, "table")
    assert doc["space_used"] == "7" and lists(doc)[0][0]["col_index"] == "1"


@pytest.mark.parametrize("engine", ["Hive", "hbase", None, " hive"])
def test_unrecognised_engine_gives_null_text(spark, engine):
    rows = build(spark, tables=[table(db_engine=engine)], columns=[column(db_engine=engine)])
    (doc,) = docs(rows, "table")
    assert doc["space_used"] == "NULL" and lists(doc)[0][0]["col_index"] == "NULL"


def test_column_engine_and_table_engine_are_independent(spark):
    (doc,) = docs(build(spark, tables=[table(db_engine="hive")], columns=[column(db_engine="mysql")]), "table")
    assert doc["space_used"] == "100" and lists(doc)[0][0]["col_index"] == "1"


def test_null_keys_join_as_null_text(spark):
    (doc,) = docs(build(spark, tables=[table(gdid=None)], columns=[column(table_gdid=None)]), "table")
    assert len(lists(doc)[0]) == 1 and doc["gdid"] == "NULL"


def test_repeats_are_kept_everywhere(spark):
    rows = build(spark, tables=[table(), table()], columns=[column(), column()])
    assert [r.resource_type for r in rows].count("column") == 2
    tables = docs(rows, "table")
    assert len(tables) == 2 and all(len(lists(d)[0]) == 2 for d in tables)


def test_text_survives_escaping(spark):
    # Made-up comment text with quotes, backslash, tab, newline, '#', CJK and emoji.
    comment = 'say "hi" \\ tab\tnew\nline # 字段 😀'
    rows = build(spark, dbs=[db(db_comment="")], tables=[table(table_comment=comment)],
                 columns=[column(column_comment=comment, column_name="a#b\tc")])
    assert docs(rows, "db")[0]["description"] == ""
    (tdoc,) = docs(rows, "table")
    assert tdoc["description"] == comment
    entry = lists(tdoc)[0][0]
    assert entry["description"] == comment and entry["name"] == "a#b\tc"
    assert docs(rows, "column")[0]["description"] == comment


def test_positions_sort_numerically_then_the_rest(spark):
    cols = [column(gdid="a", column_index=10), column(gdid="b", column_index=None, column_name="z"),
            column(gdid="c", column_index=2)]
    (doc,) = docs(build(spark, tables=[table()], columns=cols), "table")
    assert [e["col_index"] for e in lists(doc)[0]] == ["2", "10", "NULL"]


def test_timestamps_keep_one_fraction_digit(spark):
    rows = build(spark, tables=[table(create_time=dt.datetime(2024, 1, 1, 8, 0, 0, 120000),
                                      update_time=dt.datetime(2024, 1, 1, 8, 0, 0))])
    (doc,) = docs(rows, "table")
    assert doc["create_time"] == "2024-01-01 08:00:00.12" and doc["update_time"] == "2024-01-01 08:00:00.0"


def test_other_days_do_not_leak(spark):
    rows = build(spark, [db(), db(gdid="d2", p_day="2024-01-01")], [table(p_day="2024-01-01")],
                 [column(), column(gdid="c2", p_day="2024-01-01")])
    assert sorted(r.gdid for r in rows) == ["c1", "d1"]


def test_document_check_flags_bad_rows(spark):
    rows = build(spark, [db()], [table()], [column()])
    good = spark.createDataFrame(rows)
    assert {r.resource_type: r.bad_rows for r in check_detail_rows(good).collect()} == {"db": 0, "table": 0, "column": 0}
    broken = [r.asDict() for r in rows]
    for r in broken:
        if r["resource_type"] == "db":
            r["json_detail"] = r["json_detail"].replace('"table_count":"9"', '"table_count":9')
        if r["resource_type"] == "table":
            r["json_detail"] = r["json_detail"].replace('\\"name\\":\\"dt\\",', "")
        if r["resource_type"] == "column":
            r["resource_name"] = "other"
    bad = spark.createDataFrame(broken, good.schema)
    assert {r.resource_type: r.bad_rows for r in check_detail_rows(bad).collect()} == {"db": 1, "table": 1, "column": 1}


def test_database_of_tables_marks_each_resolution(spark):
    from catalog_docs.plans.audits import database_of_tables

    snaps = Snapshots(
        spark.createDataFrame([db(gdid="d1", db_name="shop"), db(gdid="d2", db_name="shop"), db(gdid="d3", db_name="crm")],
                              SCHEMAS[DB]),
        spark.createDataFrame([table(gdid="t1", db_name="shop"), table(gdid="t2", db_name="crm"),
                               table(gdid="t3", db_name="gone"), table(gdid="t4", db_name=None), table(gdid="t5", db_name="CRM")],
                              SCHEMAS[TABLE]),
        spark.createDataFrame([column()], SCHEMAS[COLUMN]),
    )
    got = {r.gdid: (r.database_ids, r.resolution) for r in database_of_tables(spark, snaps, DAY).collect()}
    assert got == {
        "t1": (["d1", "d2"], "ambiguous"),
        "t2": (["d3"], "unique"),
        "t3": ([], "unresolved"),
        "t4": ([], "unresolved"),
        "t5": ([], "unresolved"),
    }
