"""Searches in graphs against plain Python on random graphs with circles."""

import random
from collections import defaultdict

import pytest

from catalog_docs.operators import graphs
from catalog_docs.plans import expected_sql, lineage
from catalog_docs.workspace import staged
from tests.oracle import assert_same, duck


def reachable(links):
    """What each node leads to in one or more steps."""
    below = defaultdict(set)
    for a, b in links:
        below[a].add(b)
    found = {}
    for start in {x for link in links for x in link}:
        seen, waiting = set(), [start]
        while waiting:
            for node in below[waiting.pop()] - seen:
                seen.add(node)
                waiting.append(node)
        found[start] = seen
    return found


def _random_links(seed, nodes=40, links=60):
    pick = random.Random(seed)
    return [(f"t{pick.randrange(nodes):02}", f"t{pick.randrange(nodes):02}") for _ in range(links)]


def _frame(spark, links):
    return spark.createDataFrame(links, "upstream string, downstream string")


CHAIN = [(f"t{i:02}", f"t{i + 1:02}") for i in range(15)]
GRAPHS = {"random": _random_links(1), "two circles": [*CHAIN, ("t04", "t01"), ("t12", "t09"), ("t06", "t06")], "nothing": []}


@pytest.mark.parametrize("name", sorted(GRAPHS))
def test_circles_and_waves(spark, name):
    links = GRAPHS[name]
    leads = reachable(links)
    want = {}
    for node, seen in leads.items():
        group = {x for x in seen if node in leads[x]} | {node}
        if len(group) > 1:
            want[node] = min(group)
    groups = graphs.circles(_frame(spark, links + links[:5]))
    assert sorted(map(tuple, groups.collect())) == sorted(want.items())

    between = {(want.get(a, a), want.get(b, b)) for a, b in links}
    between = {(a, b) for a, b in between if a != b}
    condensed = graphs.without_circles(_frame(spark, links), groups)
    assert sorted(map(tuple, condensed.collect())) == sorted(between)
    waves = defaultdict(lambda: 1)
    for _ in between:
        for a, b in between:
            waves[b] = max(waves[b], waves[a] + 1)
    assert {r.node: r.wave for r in graphs.waves(condensed).collect()} == {n: w for n, w in waves.items() if w > 1}


def test_long_circle_takes_few_rounds(spark, monkeypatch):
    order = [f"t{i:02}" for i in range(90)]
    random.Random(3).shuffle(order)
    writes = []
    monkeypatch.setattr(graphs, "staged", lambda df, purpose: writes.append(purpose) or staged(df, purpose))
    found = graphs.circles(_frame(spark, list(zip(order, order[1:] + order[:1], strict=True))))
    assert sorted(map(tuple, found.collect())) == [(node, "t00") for node in sorted(order)]
    assert len(writes) < 30


def test_components_ignore_direction(spark):
    links = [("b", "a"), ("b", "c"), ("c", "b"), ("e", "d"), ("f", "f")]
    found = graphs.connected_components(_frame(spark, links))
    assert sorted(map(tuple, found.collect())) == [("a", "a"), ("b", "a"), ("c", "a"), ("d", "d"), ("e", "d")]


@pytest.mark.parametrize("name", ["lineage_circles", "table_load_order"])
@pytest.mark.parametrize("size", ["odd"])
def test_lineage_matches_expected_sql(spark, data_root, name, size):
    root = str(data_root / size)
    columns = {"lineage_circles": ["gdid", "group_id", "tables"], "table_load_order": ["gdid", "wave"]}[name]
    assert_same(getattr(lineage, name)(spark, root), root, expected_sql(name), columns)


def test_sketches_are_not_copied_to_every_machine(spark):
    below = staged(spark.createDataFrame([("a", "b"), ("a", "c")], "at string, unit string"), "below")
    known = staged(spark.createDataFrame([("b", b"1"), ("c", b"2"), ("d", b"3")], "unit string, sketch binary"), "known")
    found = lineage.sketches_below(below, known)
    assert sorted((r.unit, bytes(r.sketch)) for r in found.collect()) == [("a", b"1"), ("a", b"2")]
    joins = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Join" in line]
    assert joins and not [line for line in joins if "Broadcast" in line and "LeftSemi" not in line]


def test_reach_is_within_a_tenth(spark, data_root):
    root = str(data_root / "sf0.01")
    run = "p_day = (SELECT max(p_day) FROM meta_table)"
    con = duck(root)
    links = con.execute(f"SELECT DISTINCT upstream_gdid, downstream_gdid FROM meta_lineage WHERE {run} AND upstream_gdid IS NOT NULL").fetchall()
    tables = {t for t, in con.execute(f"SELECT DISTINCT gdid FROM meta_table WHERE {run}").fetchall()}
    leads = reachable(links)
    found = dict(map(tuple, lineage.downstream_reach(spark, root).collect()))
    assert found.keys() == tables
    for table, reach in found.items():
        exact = len((leads.get(table, set()) & tables) - {table})
        assert 0.9 * exact - 1 < reach < 1.1 * exact + 1
        assert (reach == 0) == (exact == 0)
