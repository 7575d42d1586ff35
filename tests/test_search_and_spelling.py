"""Catalog search against SQL, and misspelled names against a comparison of all pairs."""

import random

import pytest

from catalog_docs.plans import expected_sql, search, spelling
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("size", ["odd", "sf0.01"])
def test_search_matches_expected_sql(spark, data_root, size):
    root = str(data_root / size)
    found = search.catalog_search(spark, root)
    assert_same(found, root, expected_sql("catalog_search"), ["rank", "resource_type", "gdid", "resource_name", "score"])


def test_a_written_index_answers_later_searches(spark, data_root, scratch):
    search.write_word_index(spark, str(data_root / "odd"), scratch)
    found = [[tuple(r) for r in search.search_index(spark, scratch, text, 20).collect()] for text in ("支付 Order", "order 付支 ORDER")]
    assert found[0] == found[1] and len(found[0]) == 20
    assert search.search_index(spark, scratch, "?! ").isEmpty()
    with pytest.raises(ValueError, match="no word index"):
        search.search_index(spark, f"{scratch}/elsewhere", "order")


def test_words(spark):
    text = spark.createDataFrame([("Ab_c9 支付x٣-É々",)], "text string")
    assert text.select(search.words_of(text.text)).first()[0] == ["ab", "c9", "支", "付", "x٣", "é", "々"]


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def _plain_suggestions(names, factor):
    digits = lambda name: [c for c in name if c in "0123456789"]
    found = set()
    for name, n in names.items():
        near = [(_edits(name, other), -m, other) for other, m in names.items()
                if other != name and m >= factor * n and abs(len(name) - len(other)) < 3 and digits(name) == digits(other)]
        near = [x for x in near if x[0] <= 2]
        if near:
            edits, less, other = min(near)
            found.add((name, n, other, -less, edits))
    return found


@pytest.mark.parametrize("factor", [1, 3])
def test_suggestions_match_a_comparison_of_all_pairs(spark, factor):
    draw = random.Random(5)
    names = {"a": 9, "b": 1, "ab": 2, "中文名": 30, "中国名": 1, "p1": 50, "p2": 1, "q1": 1}
    for length in (3, 6, 12, 62, 63, 64, 65, 66, 67, 68, 90, 200):
        stem = "".join(draw.choice("abcdé_1") for _ in range(length))
        names[stem] = draw.randrange(5, 40)
        for _ in range(12):
            name = list(stem)
            for _ in range(draw.randrange(1, 4)):
                at = draw.randrange(len(name))
                name[at : at + draw.randrange(2)] = draw.choice(["", "x", "y"])
            names["".join(name) or "z"] = draw.randrange(1, 6)
    found = spelling.near_names(spark.createDataFrame(list(names.items()), "name string, columns long"), factor)
    rows = [tuple(r) for r in found.collect()]
    want = _plain_suggestions(names, factor)
    assert set(rows) == want and len(rows) == len(want) > 20


def test_misspelled_names_of_a_catalog(spark, data_root):
    root = str(data_root / "odd")
    latest = duck(root).execute(
        "SELECT arg_max({'n': column_name}, etl_time).n FROM meta_column WHERE p_day = (SELECT max(p_day) FROM meta_column) GROUP BY gdid").fetchall()
    names = {}
    for name, in latest:
        if name and name.strip():
            names[name.strip().lower()] = names.get(name.strip().lower(), 0) + 1
    rows = spelling.misspelled_column_names(spark, root).collect()
    assert {tuple(r) for r in rows} == _plain_suggestions(names, 10)
