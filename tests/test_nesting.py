"""Lists of wide tables are built in ranges of positions and joined in order."""

import json
import random

from catalog_docs.operators.nesting import RANGE_POSITIONS, column_lists_json, lists_for_tables

SCHEMA = "p_day string, table_key string, col_index string, name string, data_type string, description string, is_partition boolean"


def _rows(key, positions):
    return [("2024-03-01", key, p, f"é{i % 7}", "int", 'a "b", [c]', i % 5 == 0) for i, p in enumerate(positions)]


def test_ranges_join_in_order(spark):
    positions = [str(p) for p in range(-3, 3 * RANGE_POSITIONS, 7)] + ["NULL", "x", "NULL", "1.5", "4"] * 3
    rows = _rows("t", positions) + [("2024-03-01", "u", "1", "a", "int", "", False)]
    random.Random(1).shuffle(rows)
    found = {r.table_key: r for r in column_lists_json(spark.createDataFrame(rows, SCHEMA)).collect()}

    def number(text):
        return int(text) if text.lstrip("-").isdigit() else None

    def expected(only_partitions):
        mine = [r for r in rows if r[1] == "t" and (r[6] or not only_partitions)]
        mine.sort(key=lambda r: (number(r[2]) is None, number(r[2]) or 0, *r[2:]))
        return [dict(zip(("col_index", "name", "data_type", "description"), r[2:6])) for r in mine]

    assert json.loads(found["t"].columns_json) == expected(False)
    assert json.loads(found["t"].partitions_json) == expected(True)
    assert found["u"].partitions_json == "[]" and len(json.loads(found["u"].columns_json)) == 1


def test_rows_without_a_table_are_kept_only_for_a_table_with_their_key(spark):
    columns = spark.createDataFrame(_rows("NULL", ["1", "2"]) + _rows("t", ["1"]), SCHEMA)
    for ids, keys in ((["t"], {"t"}), (["t", None, None], {"t", "NULL"})):
        tables = spark.createDataFrame([("2024-03-01", i) for i in ids], "p_day string, gdid string")
        assert {r.table_key for r in lists_for_tables(columns, tables).collect()} == keys
