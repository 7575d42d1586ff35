"""Hard negatives against a comparison of all rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from catalog_docs.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, embedding array<float>, score string"


def _plain(rows, anchors, positives=5, negatives=10, low=30, high=90):
    rows = {r[0]: r for r in rows}
    ids = np.array(sorted(rows))
    labels = np.array([rows[i][1] for i in ids])
    vectors = np.floor(256 * np.array([rows[i][2] for i in ids], dtype=np.float32).astype(float)).astype(int)
    found = set()
    for a in np.flatnonzero(np.isin(ids, anchors)):
        scores = vectors @ vectors[a]
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:positives]:
            fits = [i for i in order if labels[i] != labels[a] and low * scores[p] <= 100 * scores[i] <= high * scores[p]]
            found |= {(ids[a], ids[p], n, ids[i], scores[p], scores[i]) for n, i in enumerate(fits[:negatives], 1)}
    return found


def _clusters(count, width=6, seed=3):
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(9, width))
    rows = centres[draw.integers(9, size=count)] + 0.3 * draw.normal(size=(count, width))
    return [(i, int(draw.integers(4)), [float(x) for x in row], "other") for i, row in enumerate(rows)]


@pytest.mark.parametrize("limits", [{}, {"SAMPLE_ROWS": 60, "CELL_ROWS": 20, "SPLIT_POINTS": 3, "BLOCK_SCORES": 100}])
def test_equals_comparison_of_all_rows(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(hn, name, value)
    rows = _clusters(700)
    # Many equal vectors, with ties in score, and rows that repeat.
    rows += [(i, i % 3, [0.5] * 6, "other") for i in range(1000, 1200)]
    odd = [(None, 1, [1.0] * 6, ""), (2001, None, [1.0] * 6, ""), (2002, 1, None, ""), (2003, 1, [1.0] * 5 + [None], ""),
           (2004, 1, [float("nan")] * 6, ""), (2005, 1, [float("inf")] * 6, ""), (2006, 1, [], ""), (2007, 1, [1.0] * 5, "")]
    found = hn.hard_negatives(spark.createDataFrame(rows + rows[:50] + odd, SCHEMA), F.col("vec_id") % 25 == 0).collect()
    want = _plain(rows, [r[0] for r in rows if r[0] % 25 == 0])
    assert len(found) == len(want) and set(map(tuple, found)) == want


def test_subtrees_outside_all_windows_are_left_out():
    """Clusters far apart: an anchor needs few leaves for the scores around its own."""
    rows = np.floor(256 * np.array([r[2] for r in _clusters(2000)]))
    nodes = hn.split_tree(rows, 50)
    import pandas as pd

    for frame in hn._ranges(nodes, 6)([pd.DataFrame({"vector": list(rows)})]):
        for r in frame.itertuples():
            nodes[r.node].least[r.point, r.child], nodes[r.node].most[r.point, r.child] = r.least, r.most
    leaves = hn.leaves_of(nodes, rows)
    anchors = rows[:40]
    scores = anchors @ rows.T
    low = np.sort(scores, axis=1)[:, -10:-9]
    high = np.full_like(low, np.inf)
    reached = {(a, leaf) for leaf, at in hn.reached_leaves(nodes, anchors, low, high) for a in at}
    needed = {(a, leaves[i]) for a, i in zip(*np.nonzero(scores >= low))}
    assert needed <= reached
    assert len(reached) < 0.5 * len(anchors) * len(np.unique(leaves))


@pytest.mark.parametrize("rows", [[], [(0, 1, [1.0], "")], [(0, 1, [1.0], ""), (1, 1, [1.0], "")]])
def test_too_few_rows_give_no_negatives(spark, rows):
    assert hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).isEmpty()
