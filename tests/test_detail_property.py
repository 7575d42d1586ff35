"""The detail table against a brute-force build in plain Python, on generated dirty snapshots."""

import collections
import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from catalog_docs.plans.detail import resource_detail
from catalog_docs.sources.snapshots import COLUMN, DB, SCHEMAS, TABLE, Snapshots

DAY = "2024-01-02"

# Generated values are made up for the test; they cover nulls, the text NULL,
# engine spellings the documents do not recognise, and awkward characters.
texts = st.one_of(st.none(), st.sampled_from(["", "NULL", "a", "b", 'q"t', "back\\slash", "tab\tnew\nline", "库 😀", "#"]))
keys = st.one_of(st.none(), st.sampled_from(["t1", "t2", "NULL"]))
engines = st.one_of(st.none(), st.sampled_from(["hive", "mysql", "Hive", " hive", "hbase"]))
ints = st.one_of(st.none(), st.integers(min_value=-1, max_value=14))
times = st.one_of(st.none(), st.datetimes(min_value=dt.datetime(2020, 1, 1), max_value=dt.datetime(2030, 1, 1)))
days = st.sampled_from([DAY, DAY, DAY, "2024-01-01"])
etl = st.just(dt.datetime(2024, 1, 2, 3, 0, 0))


def _rows(name, **fields):
    names = SCHEMAS[name].fieldNames()
    return st.lists(st.fixed_dictionaries({n: fields.get(n, texts) for n in names}), max_size=6).map(
        lambda ds: [tuple(d[n] for n in names) for d in ds]
    )


db_rows = _rows(DB, gdid=st.sampled_from(["d1", "d2"]), db_engine=engines, db_level=ints, table_number=ints, p_day=days, etl_time=etl)
table_rows = _rows(TABLE, gdid=keys, db_engine=engines, total_size=ints, data_length=ints, create_time=times,
                   update_time=times, table_cols=ints, p_day=days, etl_time=etl)
column_rows = _rows(COLUMN, gdid=st.sampled_from(["c1", "c2", "c3"]), table_gdid=keys, db_engine=engines,
                    is_partition_column=st.one_of(st.none(), st.sampled_from([0, 1, 2])), column_index=ints,
                    ordinal_position=ints, p_day=days, etl_time=etl)


def s(v):
    if v is None:
        return "NULL"
    if isinstance(v, dt.datetime):
        frac = f"{v.microsecond:06d}".rstrip("0") or "0"
        return v.strftime("%Y-%m-%d %H:%M:%S") + "." + frac
    return str(v)


def by_engine(engine, hive, mysql):
    return s(hive) if engine == "hive" else s(mysql) if engine == "mysql" else "NULL"


def brute(dbs, tables, columns):
    f = lambda name, row: dict(zip(SCHEMAS[name].fieldNames(), row))
    dbs = [f(DB, r) for r in dbs if r[-2] == DAY]
    tables = [f(TABLE, r) for r in tables if r[-2] == DAY]
    columns = [f(COLUMN, r) for r in columns if r[-2] == DAY]
    out = []
    for d in dbs:
        data = dict(gdid=s(d["gdid"]), name=s(d["db_name"]), tags=[s(d["category"])], type="database",
                    store_engine=s(d["db_engine"]), database=s(d["db_name"]), online_status=s(d["status"]),
                    level=s(d["db_level"]), description=s(d["db_comment"]), creator_name="NULL",
                    owner_name=s(d["owner_name"]), updater_name="NULL", create_time="NULL", update_time="NULL",
                    space_used="NULL", table_count=s(d["table_number"]))
        out.append((s(d["gdid"]), s(d["gdid_md5"]), s(d["db_name"]), "db", s(d["category"]), {"data": data}))
    for t in tables:
        entries = []
        for c in columns:
            if s(c["table_gdid"]) != s(t["gdid"]):
                continue
            pos = by_engine(c["db_engine"], c["column_index"], c["ordinal_position"])
            desc = {"col_index": pos, "name": s(c["column_name"]), "data_type": s(c["column_type"]),
                    "description": s(c["column_comment"])}
            number = int(pos) if pos.lstrip("-").isdigit() else None
            key = (number is None, number or 0, pos, desc["name"], desc["data_type"], desc["description"])
            entries.append((key, desc, s(c["is_partition_column"]) == "1"))
        entries.sort(key=lambda e: e[0])
        data = dict(gdid=s(t["gdid"]), name=s(t["table_name"]), tags=[s(t["category"])], type="table",
                    store_engine=s(t["db_engine"]), database=s(t["db_name"]), online_status=s(t["status"]),
                    level="NULL", description=s(t["table_comment"]), creator_name="NULL", owner_name=s(t["owner_name"]),
                    updater_name="NULL", create_time=s(t["create_time"]), update_time=s(t["update_time"]),
                    space_used=by_engine(t["db_engine"], t["total_size"], t["data_length"]), column_count=s(t["table_cols"]),
                    columns=[e[1] for e in entries], partitions=[e[1] for e in entries if e[2]])
        out.append((s(t["gdid"]), s(t["gdid_md5"]), s(t["table_name"]), "table", s(t["category"]), {"data": data}))
    for c in columns:
        data = dict(gdid=s(c["gdid"]), name=s(c["column_name"]), tags=[s(c["category"])], type="field",
                    store_engine=s(c["db_engine"]), database=s(c["db_name"]), table=s(c["table_name"]),
                    online_status="NULL", level="NULL", description=s(c["column_comment"]), creator_name="NULL",
                    owner_name="NULL", updater_name="NULL", create_time="NULL", update_time="NULL")
        out.append((s(c["gdid"]), s(c["gdid_md5"]), s(c["column_name"]), "column", s(c["category"]), {"data": data}))
    return collections.Counter((*r[:5], json.dumps(r[5], sort_keys=True), DAY) for r in out)


def parsed(json_detail):
    doc = json.loads(json_detail)
    data = doc["data"]
    for key in ("columns", "partitions"):
        if key in data:
            data[key] = json.loads(data[key])
    return json.dumps(doc, sort_keys=True)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(dbs=db_rows, tables=table_rows, columns=column_rows)
def test_matches_brute_force(spark, dbs, tables, columns):
    snaps = Snapshots(*(spark.createDataFrame(rows, SCHEMAS[n]) for n, rows in ((DB, dbs), (TABLE, tables), (COLUMN, columns))))
    got = collections.Counter(
        (r.gdid, r.gdid_md5, r.resource_name, r.resource_type, r.category, parsed(r.json_detail), r.p_day)
        for r in resource_detail(spark, snaps, DAY).collect()
    )
    assert got == brute(dbs, tables, columns)
