"""Groups of similar tables and renamed tables against a comparison of all pairs."""

import datetime as dt
import random

import pytest

from catalog_docs.operators.overlaps import meeting_points, overlap_groups
from catalog_docs.plans import expected_sql, similar_tables
from tests.oracle import assert_same, duck

T0 = dt.datetime(2024, 3, 1, 1)


@pytest.mark.parametrize("size", ["odd", "sf0.01"])
def test_groups_match_expected_sql(spark, data_root, size):
    root = str(data_root / size)
    found = similar_tables.duplicate_table_groups(spark, root)
    assert_same(found, root, expected_sql("duplicate_table_groups"), ["gdid", "group_id", "names"])


def _overlap(a, b):
    return len(a & b) / len(a | b)


def _plain_groups(sets, least):
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if _overlap(sets[a], sets[b]) >= least:
                    root[a] = root[b] = min(root[a], root[b])
    members = list(root.values())
    return {(i, r, len(sets[i])) for i, r in root.items() if members.count(r) > 1}


@pytest.mark.parametrize("least", [0.5, 0.6, 1.0])
def test_groups_of_random_sets(spark, least):
    pick = random.Random(4)
    # Some members are in most sets, and some sets are equal.
    pool = ["id"] * 30 + ["day"] * 12 + [f"c{i}" for i in range(25)]
    sets = {f"s{i:02}": {pick.choice(pool) for _ in range(pick.randrange(1, 9))} for i in range(60)}
    rows = [(i, m) for i, members in sets.items() for m in members]
    found = overlap_groups(spark.createDataFrame(rows, "id string, member string"), least)
    assert {tuple(r) for r in found.collect()} == _plain_groups(sets, least)


def test_groups_of_small_and_large_sets(spark):
    # Sizes around the one from which sets meet in single members.
    pick = random.Random(5)
    base = [f"m{i:02}" for i in range(70)]
    sets = {f"s{i:02}": set(pick.sample(base[:size], size - pick.randrange(9))) | {f"own{i}"}
            for i, size in enumerate([10, 14, 20, 26, 30, 34, 40, 46, 48, 50, 54, 60, 70] * 2)}
    rows = [(i, m) for i, members in sets.items() for m in members]
    found = overlap_groups(spark.createDataFrame(rows, "id string, member string"), 0.9)
    assert {tuple(r) for r in found.collect()} == _plain_groups(sets, 0.9)


def test_sets_that_share_one_rare_member_do_not_meet(spark):
    # Each name is in 20 sets, and no two sets share more than one.
    rows = [(f"s{a}-{b}", f"{a * k + b * (k > 0) + (k == 0) * a}/{k}") for a in range(20) for b in range(20) for k in range(6)]
    members = spark.createDataFrame(rows, "id string, member string").distinct()
    sizes = members.groupBy("id").count().withColumnRenamed("count", "size")
    assert meeting_points(members, sizes, 0.6).groupBy("point").count().where("count > 1").isEmpty()


def _plain_matches(old, new, least):
    pairs = sorted((-_overlap(a, b), i, j) for i, a in old.items() for j, b in new.items() if _overlap(a, b) >= least)
    matched, taken = set(), set()
    for overlap, i, j in pairs:
        if not {i, j} & taken:
            taken |= {i, j}
            matched.add((i, j, -overlap))
    return matched


def test_renamed_tables_of_a_catalog(spark, data_root):
    root = str(data_root / "odd")
    con = duck(root)
    days = con.execute("SELECT min(p_day), max(p_day) FROM meta_table").fetchone()
    tables = [{t for t, in con.execute("SELECT gdid FROM meta_table WHERE p_day = ?", [d]).fetchall()} for d in days]

    def sets(day, wanted):
        found = {}
        for table, name in con.execute("SELECT table_gdid, column_name FROM meta_column WHERE p_day = ? AND column_name IS NOT NULL", [day]).fetchall():
            if table in wanted:
                found.setdefault(table, set()).add(name.strip().lower())
        return found

    want = _plain_matches(sets(days[0], tables[0] - tables[1]), sets(days[1], tables[1] - tables[0]), 0.5)
    rows = similar_tables.renamed_tables(spark, root).collect()
    assert {(r.old_gdid, r.new_gdid, r.overlap) for r in rows} == want and len(rows) == len(want)


def test_a_better_pair_elsewhere_comes_first(spark):
    columns = {("2024-03-01", "a"): "kvwxyz", ("2024-03-01", "b"): "vwxyz", ("2024-03-02", "c"): "vwxyz", ("2024-03-02", "d"): "kvwx"}
    tables = [(day, t, T0, t.upper()) for day, t in columns]
    rows = [(day, t, c) for (day, t), names in columns.items() for c in names]
    source = {
        "meta_db": spark.createDataFrame([], "p_day string"),
        "meta_table": spark.createDataFrame(tables * 2, "p_day string, gdid string, etl_time timestamp_ntz, table_name string"),
        "meta_column": spark.createDataFrame(rows, "p_day string, table_gdid string, column_name string"),
    }
    found = similar_tables.renamed_tables(spark, source)
    assert sorted(map(tuple, found.collect())) == [("a", "d", "A", "D", 4 / 6), ("b", "c", "B", "C", 1.0)]
