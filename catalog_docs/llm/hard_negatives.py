"""Hard negatives for training embeddings: rows of other labels that score nearly as high as a positive.

Rows are indexed by a tree of split points (a geometric near-neighbour access
tree).  Each node has several split points, a row belongs to the nearest one,
and for every pair of split points the node stores the range of distances from
the one to all rows below the other.  A window of scores around an anchor is an
annulus of distances.  A subtree goes if, for any split point, the distances that
the annulus allows do not meet the stored range.  What is left is compared
exactly, row by row.

Split points come from a bounded sample; ranges cover all rows.  The sample also
gives every search its first bound: of the best rows wanted, none scores lower
than the last of the sample's best.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_docs.workspace import staged

SAMPLE_ROWS = 4096
SPLIT_POINTS = 8
#: Rows that a task compares at a time; a fuller leaf is divided into cells.
CELL_ROWS = 65_536
#: Cells wanted at least, so that small tables use many tasks as well.
LEAST_CELLS = 32
#: Scores worked out at a time.
BLOCK_SCORES = 1 << 22
#: Rows handed back at a time.
BATCH_ROWS = 10_000
#: Room for rounding in distances.
SLACK = 1e-6

_ROW = "cell int, is_query boolean, vec_id long, label int, vector array<double>, low array<double>, high array<double>"
_RANGE = "node int, point int, child int, least double, most double"


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    return np.concatenate([np.empty(0), *vectors]).reshape(-1, width)


def _scores(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Inner products of vectors of whole numbers, exact as long as they stay below 2**53."""
    return first @ second.T


def _distances(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    squares = (first**2).sum(axis=1)[:, None] + (second**2).sum(axis=1) - 2 * _scores(first, second)
    return np.sqrt(np.maximum(squares, 0))


@dataclass
class SplitNode:
    """Split points and, for each, the number of its child node, or of its leaf if ``to_leaf``."""

    points: np.ndarray
    children: np.ndarray
    to_leaf: np.ndarray
    #: Distances from point i to the rows below point j, and lengths of the rows below point j.
    least: np.ndarray = field(init=False)
    most: np.ndarray = field(init=False)

    def __post_init__(self):
        self.least = np.full((len(self.points) + 1, len(self.points)), np.inf)
        self.most = np.full((len(self.points) + 1, len(self.points)), -np.inf)


def _far_apart(rows: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` different rows, each the farthest from those before it."""
    chosen = [0]
    nearest = _distances(rows, rows[:1])[:, 0]
    while len(chosen) < count and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, _distances(rows, rows[chosen[-1:]])[:, 0])
    return rows[chosen]


def split_tree(sample: np.ndarray, leaf_rows: float) -> list[SplitNode]:
    """Nodes of a tree whose leaves hold about ``leaf_rows`` rows of ``sample`` or fewer; the first node is the root."""
    nodes: list[SplitNode] = []
    leaves = 0
    waiting = [(sample, None, 0)]
    while waiting:
        rows, parent, place = waiting.pop(0)
        points = _far_apart(rows, SPLIT_POINTS) if parent is None or len(rows) > leaf_rows else rows[:1]
        if parent is not None and len(points) < 2:
            parent.children[place], parent.to_leaf[place] = leaves, True
            leaves += 1
            continue
        node = SplitNode(points, np.zeros(len(points), dtype=int), np.zeros(len(points), dtype=bool))
        if parent is not None:
            parent.children[place] = len(nodes)
        nodes.append(node)
        nearest = _distances(rows, points).argmin(axis=1)
        # A single point cannot split; all rows go to one leaf.
        waiting += [(rows[nearest == i] if len(points) > 1 else rows[:1], node, i) for i in range(len(points))]
    return nodes


def _descend(nodes: list[SplitNode], rows: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each node that ``rows`` reach: its number, their places, distances to its points, and the nearest point."""
    waiting = [(0, np.arange(len(rows)))]
    while waiting:
        number, at = waiting.pop()
        node = nodes[number]
        distances = _distances(rows[at], node.points)
        nearest = distances.argmin(axis=1)
        yield number, at, distances, nearest
        for i in np.unique(nearest):
            if not node.to_leaf[i]:
                waiting.append((int(node.children[i]), at[nearest == i]))


def leaves_of(nodes: list[SplitNode], rows: np.ndarray) -> np.ndarray:
    found = np.zeros(len(rows), dtype=np.int32)
    for number, at, _, nearest in _descend(nodes, rows):
        ends = nodes[number].to_leaf[nearest]
        found[at[ends]] = nodes[number].children[nearest[ends]]
    return found


def _ranges(nodes: list[SplitNode], width: int):
    """Rows to the ranges of distances and lengths that they need, once for each task."""

    def measure(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = [(node.least.copy(), node.most.copy()) for node in nodes]
        for frame in frames:
            rows = _matrix(frame["vector"], width)
            lengths = np.sqrt((rows**2).sum(axis=1))
            for number, at, distances, nearest in _descend(nodes, rows):
                measured = np.column_stack([distances, lengths[at]])
                least, most = own[number]
                for j in np.unique(nearest):
                    below = measured[nearest == j]
                    least[:, j] = np.minimum(least[:, j], below.min(axis=0))
                    most[:, j] = np.maximum(most[:, j], below.max(axis=0))
        for number, (least, most) in enumerate(own):
            point, child = np.nonzero(np.isfinite(least))
            yield pd.DataFrame({"node": number, "point": point, "child": child, "least": least[point, child], "most": most[point, child]})

    return measure


def reached_leaves(nodes: list[SplitNode], anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each leaf with the places of the anchors for which it can hold a row that scores between ``low`` and ``high``.

    Both have one column for each window of an anchor; a leaf must meet one of them.
    """
    squares = (anchors**2).sum(axis=1)
    waiting = [(0, np.arange(len(anchors)))]
    while waiting:
        number, at = waiting.pop()
        node = nodes[number]
        least, most = node.least[:-1], node.most[:-1]
        to_points = _distances(anchors[at], node.points)
        for j in np.flatnonzero(np.isfinite(node.least[-1])):
            lengths = node.least[-1, j] ** 2, node.most[-1, j] ** 2
            far = squares[at][:, None] + lengths[1] - 2 * low[at]
            inner = np.sqrt(np.maximum(squares[at][:, None] + lengths[0] - 2 * high[at], 0))
            outer = np.sqrt(np.maximum(far, 0))
            meets = (low[at] <= high[at]) & (far >= -SLACK)
            for i in range(len(node.points)):
                to_point = to_points[:, i, None]
                nearer = np.maximum(to_point - outer, inner - to_point)
                meets &= (nearer <= most[i, j] + SLACK) & (to_point + outer >= least[i, j] - SLACK)
            found = at[meets.any(axis=1)]
            if len(found) and node.to_leaf[j]:
                yield int(node.children[j]), found
            elif len(found):
                waiting.append((int(node.children[j]), found))


def _best(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and rank from 0 of the first ``count`` allowed scores of each row, ties by id."""
    row, column = np.nonzero(allowed)
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    return row[rank < count], column[rank < count], rank[rank < count]


def _gathered(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of ``frames`` in fewer, larger ones."""
    held, size = [], 0
    for frame in frames:
        held.append(frame)
        size += len(frame)
        if size >= BATCH_ROWS:
            yield pd.concat(held)
            held, size = [], 0
    if held:
        yield pd.concat(held)


class Vectors:
    """Ids, labels and vectors of some rows, each id once."""

    def __init__(self, frame: pd.DataFrame, width: int):
        frame = frame.drop_duplicates("vec_id")
        self.ids = frame["vec_id"].to_numpy(dtype=np.int64)
        self.labels = frame["label"].to_numpy(dtype=np.int64)
        self.rows = _matrix(frame["vector"], width)

    def best_in(self, ids, labels, anchors, low, high, count: int, same_label: bool) -> Iterator[tuple]:
        """Arrays of anchor, window, row, rank and score of the best rows in each window of each anchor."""
        step = max(1, BLOCK_SCORES // max(1, len(self.ids)))
        for start in range(0, len(anchors), step):
            part = slice(start, start + step)
            scores = _scores(anchors[part], self.rows)
            fits = (labels[part, None] == self.labels) == same_label
            fits &= ids[part, None] != self.ids
            for w in range(low.shape[1]):
                inside = fits & (scores >= low[part, w, None]) & (scores <= high[part, w, None])
                row, column, rank = _best(scores, inside, self.ids, count)
                yield row + start, w, column, rank, scores[row, column]


def _search_cells(width: int, count: int, same_label: bool):
    """Sorted cells, rows before queries, to the best rows that each query finds in each cell."""

    def search(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cell, held, known = None, [], None
        for frame in frames:
            for number, rows in frame.groupby("cell", sort=True):
                if number != cell:
                    cell, held, known = number, [], None
                stored, queries = rows[~rows["is_query"]], rows[rows["is_query"]]
                if len(stored):
                    held.append(stored[["vec_id", "label", "vector"]])
                if not len(queries) or not held:
                    continue
                known = known or Vectors(pd.concat(held), width)
                ids, labels = (queries[c].to_numpy(dtype=np.int64) for c in ("vec_id", "label"))
                low, high = np.stack(queries["low"]), np.stack(queries["high"])
                for row, w, column, _, scores in known.best_in(ids, labels, _matrix(queries["vector"], width), low, high, count, same_label):
                    yield pd.DataFrame({"anchor_id": ids[row], "window": w, "vec_id": known.ids[column], "score": scores.astype(np.int64)})

    return lambda frames: _gathered(search(frames))


class VectorIndex:
    """A tree over all rows of ``vectors`` (vec_id, label, vector, is_anchor), which it keeps in the shared folder."""

    def __init__(self, vectors: DataFrame):
        spark = vectors.sparkSession
        key = F.xxhash64("vec_id")
        sample = vectors.select("vec_id", "label", "vector", key.alias("key")).orderBy("key").limit(SAMPLE_ROWS).toPandas()
        sizes = sample["vector"].map(len)
        self.width = int(sizes.mode().iloc[0]) if len(sample) else 1
        # Hashes are spread evenly: the share of them that the sample covers tells how many rows there are.
        covered = (int(sample["key"].iloc[-1]) + 2**63) / 2**64 if len(sample) == SAMPLE_ROWS else 1
        total = len(sample) / max(covered, 2**-64)
        self.sample = Vectors(sample[sizes == self.width], self.width)
        cell_rows = min(CELL_ROWS, total / LEAST_CELLS)
        nodes = split_tree(self.sample.rows, cell_rows * covered) if len(sample) else []
        width = self.width

        @F.pandas_udf("int")
        def leaf(rows: pd.Series) -> pd.Series:
            return pd.Series(leaves_of(nodes, _matrix(rows, width)))

        fitting = vectors.where(F.size("vector") == width) if nodes else vectors.where(F.lit(False))
        self.rows = staged(fitting.withColumn("leaf", leaf("vector")), "vector-leaves")
        ranges = self.rows.select("vector").mapInPandas(_ranges(nodes, width), _RANGE)
        for r in ranges.groupBy("node", "point", "child").agg(F.min("least").alias("least"), F.max("most").alias("most")).collect():
            nodes[r.node].least[r.point, r.child], nodes[r.node].most[r.point, r.child] = r.least, r.most
        self.nodes = nodes
        sizes = {r["leaf"]: r["count"] for r in self.rows.groupBy("leaf").count().collect()}
        self.cells, first = {}, 0
        for number, size in sorted(sizes.items()):
            pieces = int(-(-size // max(1, cell_rows)))
            self.cells[number] = range(first, first + pieces)
            first += pieces
        places = staged(spark.createDataFrame(
            [(number, cells.start, len(cells)) for number, cells in self.cells.items()], "leaf int, first int, pieces int"), "vector-cells")
        piece = F.pmod(F.xxhash64("vec_id"), F.col("pieces")).cast("int")
        self.stored = self.rows.join(F.broadcast(places), "leaf").select(
            (F.col("first") + piece).alias("cell"), F.lit(False).alias("is_query"), "vec_id", "label", "vector",
            F.lit(None).cast("array<double>").alias("low"), F.lit(None).cast("array<double>").alias("high"))

    def best(self, anchors: DataFrame, count: int, same_label: bool) -> DataFrame:
        """The ``count`` best rows for each window of each anchor: ``anchor_id``, ``window``, ``vec_id``, ``score``, ``rank``.

        ``anchors`` has vec_id, label, vector, and the ends of the windows in arrays ``low`` and ``high``.
        """
        nodes, sample, width, cells = self.nodes, self.sample, self.width, self.cells

        def route(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                if not len(frame):
                    continue
                rows = _matrix(frame["vector"], width)
                low, high = np.stack(frame["low"]), np.stack(frame["high"])
                ids, labels = (frame[c].to_numpy(dtype=np.int64) for c in ("vec_id", "label"))
                bounds = low.copy()
                for row, w, _, rank, scores in sample.best_in(ids, labels, rows, low, high, count, same_label):
                    bounds[row[rank == count - 1], w] = scores[rank == count - 1]
                frame["low"], frame["is_query"] = list(bounds), True
                for leaf, found in reached_leaves(nodes, rows, bounds, high):
                    for cell in cells.get(leaf, ()):
                        yield frame.iloc[found].assign(cell=cell)[[c.split()[0] for c in _ROW.split(", ")]]

        queries = anchors.select("vec_id", "label", "vector", "low", "high").mapInPandas(lambda frames: _gathered(route(frames)), _ROW)
        found = (
            self.stored.unionByName(queries).repartition("cell").sortWithinPartitions("cell", "is_query")
            .mapInPandas(_search_cells(width, count, same_label), "anchor_id long, window int, vec_id long, score long")
        )
        rank = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id"))
        return found.withColumn("rank", rank).where(F.col("rank") <= count)


def hard_negatives(embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   low_percent: int = 30, high_percent: int = 90, scale: int = 256) -> DataFrame:
    """Hard negatives for each positive of each anchor.

    ``embeddings`` has ``vec_id``, ``label`` and ``embedding``.  Components are
    multiplied by ``scale`` and rounded down, and a score is an inner product, so
    all scores are whole numbers.  An anchor's positives are the first
    ``positives`` other rows of its label, by score and then vec_id; a negative
    has another label and scores from ``low_percent`` to ``high_percent`` of the
    positive.  Fewer are returned where there are no more.

    Rows without an id, a label or a vector, with a null or non-finite component,
    or with a vector of another length than most take no part.  Rows that repeat
    count once.  Returns ``anchor_id``, ``positive_id``, ``rank`` from 1,
    ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    vectors = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & (F.size("embedding") > 0)).select(
        "vec_id", F.col("label").cast("int").alias("label"), whole.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    index = VectorIndex(vectors)
    anchors = index.rows.where("is_anchor").select("vec_id", "label", "vector").dropDuplicates(["vec_id"])
    everything = anchors.select("*", F.array(F.lit(float("-inf"))).alias("low"), F.array(F.lit(float("inf"))).alias("high"))
    best = index.best(everything, positives, same_label=True)
    chosen = staged(best.groupBy("anchor_id").agg(F.array_sort(F.collect_list(
        F.struct("rank", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))).alias("chosen")), "positives")
    score = lambda x: x["positive_score"]
    # Arrays of one length let a batch of anchors be one table; unused windows are empty.
    padded = lambda ends, empty: F.slice(F.concat(ends, F.array_repeat(F.lit(empty), positives)), 1, positives)
    low = F.transform("chosen", lambda x: F.ceil(score(x) * low_percent / 100).cast("double"))
    high = F.transform("chosen", lambda x: F.floor(score(x) * high_percent / 100).cast("double"))
    windows = anchors.join(chosen, anchors["vec_id"] == chosen["anchor_id"]).select(
        "vec_id", "label", "vector", padded(low, float("inf")).alias("low"), padded(high, float("-inf")).alias("high"))
    found = index.best(windows, negatives, same_label=False)
    return found.join(chosen, "anchor_id").withColumn("positive", F.element_at("chosen", F.col("window") + 1)).select(
        "anchor_id", "positive.positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive.positive_score",
        F.col("score").alias("negative_score"))
