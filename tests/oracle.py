"""Compare a Spark result with a DuckDB statement over the same Parquet snapshots."""

from __future__ import annotations

import collections
import datetime as dt
import decimal

import duckdb

VIEWS = ("meta_db", "meta_table", "meta_column", "meta_lineage", "detail_partition_registry")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in VIEWS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def norm(v):
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=True)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df) -> collections.Counter:
    return collections.Counter(tuple(norm(x) for x in r) for r in df.collect())


def sql_rows(root: str, sql: str) -> collections.Counter:
    return collections.Counter(tuple(norm(x) for x in r) for r in duck(root).execute(sql).fetchall())


def assert_same(df, root: str, sql: str, columns=None):
    if columns is not None:
        assert list(df.columns) == list(columns)
    got, want = rows_of(df), sql_rows(root, sql)
    extra, missing = got - want, want - got
    assert not extra and not missing, (
        f"spark={sum(got.values())} duckdb={sum(want.values())}\n"
        f"only in spark: {list(extra.elements())[:3]}\nonly in duckdb: {list(missing.elements())[:3]}"
    )
