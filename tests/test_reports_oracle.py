"""Reports against their DuckDB statements, and the two sketches against exact answers."""

import math

import pytest

from catalog_docs.plans import reports
from tests.oracle import duck

REPORTS = {
    "daily_catalog_summary": (reports.daily_catalog_summary, ["p_day", "resource_type", "engine", "rows", "distinct_gdids"]),
    "storage_by_database": (reports.storage_by_database, ["db_name", "tables", "sized_tables", "bytes"]),
    "top_tables_by_space": (reports.top_tables_by_space, ["rank", "gdid", "table_name", "db_name", "space"]),
    "table_growth": (reports.table_growth, ["rank", "gdid", "space_before", "space_after", "growth"]),
    "owner_summary": (reports.owner_summary, ["owner_name", "databases", "tables", "bytes"]),
    "partition_key_usage": (reports.partition_key_usage, ["column_name", "tables", "column_rows"]),
    "column_type_profile": (reports.column_type_profile, ["engine", "base_type", "column_rows", "distinct_columns"]),
    "widest_tables": (reports.widest_tables, ["rank", "table_key", "column_rows", "distinct_columns", "share"]),
    "stale_tables": (reports.stale_tables, ["gdid", "table_name", "owner_name", "last_change", "idle_days"]),
    "comment_coverage": (reports.comment_coverage, ["resource_type", "db_name", "rows", "documented", "share"]),
}


def test_distinct_name_estimate_within_five_percent(spark, data_root):
    root = str(data_root / "sf0.01")
    got = {r["engine"]: (r["rows"], r["estimate"]) for r in reports.approx_distinct_column_names(spark, root).collect()}
    exact = duck(root).execute(
        "SELECT db_engine, count(*), count(DISTINCT column_name) FROM meta_column "
        "WHERE p_day = (SELECT max(p_day) FROM meta_column) GROUP BY 1"
    ).fetchall()
    assert len(got) == len(exact)
    for engine, rows, distinct in exact:
        assert got[engine][0] == rows
        assert abs(got[engine][1] - distinct) <= 0.05 * distinct


def test_space_quantiles_within_rank_tolerance(spark, data_root):
    root = str(data_root / "odd")
    got = reports.approx_space_quantiles(spark, root).collect()
    sizes = {}
    con = duck(root)
    for engine, space in con.execute(
        """WITH rep AS (SELECT gdid, arg_max(t, etl_time) AS r FROM meta_table t
                        WHERE p_day = (SELECT max(p_day) FROM meta_column) GROUP BY gdid)
           SELECT r.db_engine, CASE WHEN r.db_engine = 'hive' THEN r.total_size ELSE r.data_length END
           FROM rep WHERE r.db_engine IN ('hive', 'mysql')"""
    ).fetchall():
        if space is not None and space >= 0:
            sizes.setdefault(engine, []).append(space)
    assert {(r["engine"], r["q"]) for r in got} == {(e, q) for e in sizes for q in reports.QUANTILES}
    for r in got:
        ordered = sorted(sizes[r["engine"]])
        n = len(ordered)
        assert r["n_tables"] == n
        # 1-based ranks within q*n plus or minus 1% of n, rounded outward.
        lo_rank = math.floor(r["q"] * n - 0.01 * n)
        hi_rank = math.ceil(r["q"] * n + 0.01 * n)
        allowed = {ordered[i - 1] for i in range(max(lo_rank, 1), min(hi_rank, n) + 1)}
        assert r["value"] in allowed
