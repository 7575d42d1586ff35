"""The prefix tree of conversations: which turns do conversations share from their start?

Every distinct sequence of first turns is a node.  The tree is never built in
one place:

1. A conversation becomes one short path, ``TOKEN`` bytes for each turn.
2. Paths are dealt out in sorted ranges.  The paths at the borders of the ranges,
   a bounded sample, go to every task.  Their prefixes are the skeleton: the
   only nodes whose conversations can lie in more than one range.
3. Each task reads its range in order and finishes all other nodes.  Of skeleton
   nodes it gives partial sums, which are added up for each node, and then
   from the tips of the skeleton to the root.
"""

from __future__ import annotations

import hashlib
import struct
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from os.path import commonprefix

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_docs.workspace import staged

#: Bytes for each turn of a path: an MD5 digest of role and text, and the length of the text.
TOKEN = 24
#: Sampled paths for each range.
SAMPLES = 20
#: Bytes of sampled paths in all; longer ones are cut, which only makes ranges less even.
SAMPLE_BYTES = 1 << 26
BATCH_ROWS = 10_000

_NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
#: Partial sums of a skeleton node, or a finished node whose parent is one.  A border and a depth name a skeleton node.
_SWEPT = f"{_NODE}, border int, border_depth int, shard int, ends string"
_COLUMNS = [field.split()[0] for field in _SWEPT.split(", ")]
#: A finished node that waits for its parent: five numbers and a digest.
_WAITING = struct.Struct("<5q32s")


def _token() -> Column:
    """Hex text of ``TOKEN`` bytes that stand for the role and text of a turn; the last eight are the length of the text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.octet_length(role), F.lit(":"), role, text))
    return F.concat(digest, F.lpad(F.hex(F.octet_length(text)), 2 * TOKEN - 32, "0"))


def conversation_paths(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """``conv_id`` and ``path`` of every conversation; texts themselves are not shuffled."""
    steps = turns.where("conv_id IS NOT NULL").select("conv_id", F.struct("turn", _token().alias("token")).alias("step"))
    if conv_ids is not None:
        steps = steps.unionByName(conv_ids.where("conv_id IS NOT NULL").select("conv_id"), allowMissingColumns=True)
    # Lists leave out the null step of a conversation that is only named.
    ordered = F.sort_array(F.collect_list("step"))
    return steps.groupBy("conv_id").agg(F.unhex(F.array_join(ordered["token"], "")).alias("path"))


def range_borders(paths: DataFrame, shards: int) -> list[tuple[bytes, int]]:
    """At most ``shards - 1`` sorted places (path, conv_id) that cut ``paths`` into ranges of about equal size."""
    wanted = SAMPLES * shards
    longest = max(1, SAMPLE_BYTES // (TOKEN * wanted)) * TOKEN
    sample = paths.orderBy(F.xxhash64("conv_id")).select(F.substring("path", 1, longest).alias("path"), "conv_id").limit(wanted)
    places = sorted((bytes(r.path), r.conv_id) for r in sample.collect())
    return sorted({places[len(places) * i // shards] for i in range(1, shards)}) if places else []


def _shared(first: bytes, second: bytes) -> int:
    """Number of turns with which both paths start."""
    return len(commonprefix((first, second))) // TOKEN


class _Node:
    __slots__ = ("conv_id", "n", "children", "leaves", "saved", "ends", "waiting")

    def __init__(self, in_skeleton: bool):
        self.conv_id, self.n, self.children, self.leaves, self.saved = None, 0, 0, 0, 0
        self.ends = [] if in_skeleton else hashlib.sha256()
        self.waiting = bytearray()

    def add(self, conv_id: int, n: int, leaves: int, saved: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n += n
        self.leaves += leaves
        self.saved += saved


def _sweep_range(shard: int, rows: Iterable[tuple[bytes, int]], borders: list[tuple[bytes, int]]) -> Iterator[tuple]:
    """Nodes of one range, whose sorted paths pass by once.

    Only nodes on the current path are open.  A finished node waits, packed,
    until its parent is finished and the parent's smallest member is known.
    """
    around = [borders[i][0] for i in (shard - 1, shard) if 0 <= i < len(borders)]
    path, open_nodes, skeleton = b"", [_Node(True)], 0

    def close(down_to: int) -> Iterator[tuple]:
        while len(open_nodes) > down_to:
            node, depth = open_nodes.pop(), len(open_nodes)
            if depth <= skeleton:
                # The skeleton's own share is added once all ranges are summed up.
                border = bisect_left(borders, (path[: depth * TOKEN],))
                if open_nodes:
                    open_nodes[-1].add(node.conv_id, node.n, node.leaves, node.saved)
                yield (node.conv_id, depth, None, node.n, node.children, node.leaves, node.saved, None,
                       border, depth, shard, ",".join(map(str, node.ends)))
                continue
            leaves = node.leaves or 1
            saved = node.saved + (node.n - 1) * int.from_bytes(path[depth * TOKEN - 8 : depth * TOKEN])
            for *child, digest in _WAITING.iter_unpack(node.waiting):
                yield (child[0], depth + 1, node.conv_id, *child[1:], digest.hex(), None, None, None, None)
            parent = open_nodes[-1]
            parent.add(node.conv_id, node.n, leaves, saved)
            parent.children += 1
            digest = node.ends.digest()
            if depth - 1 > skeleton:
                parent.waiting += _WAITING.pack(node.conv_id, node.n, node.children, leaves, saved, digest)
            else:
                border = bisect_left(borders, (path[: (depth - 1) * TOKEN],))
                yield (node.conv_id, depth, None, node.n, node.children, leaves, saved, digest.hex(), border, depth - 1, None, None)

    for following, conv_id in rows:
        yield from close(_shared(path, following) + 1)
        path = following
        skeleton = max([0, *(_shared(path, border) for border in around)])
        while len(open_nodes) <= len(path) // TOKEN:
            open_nodes.append(_Node(len(open_nodes) <= skeleton))
        last = open_nodes[-1]
        if isinstance(last.ends, list):
            last.ends.append(conv_id)
        else:
            last.ends.update(b"%s%d" % (b"," if last.n else b"", conv_id))
        last.add(conv_id, 1, 0, 0)
    yield from close(0)


def _frames(rows: Iterator[tuple], columns: list[str]) -> Iterator[pd.DataFrame]:
    while batch := list(islice(rows, BATCH_ROWS)):
        yield pd.DataFrame(batch, columns=columns).convert_dtypes()


def _sum_up(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add up the partial sums of each skeleton node, which arrive together and in order of their ranges."""

    def rows() -> Iterator[tuple]:
        parts = (row for frame in frames for row in frame.itertuples(index=False))
        for (border, depth), same in groupby(parts, key=lambda r: (r.border, r.border_depth)):
            total, ends, listed = _Node(True), hashlib.sha256(), False
            for part in same:
                total.add(part.conv_id, part.n_convs, part.n_leaves, part.saved_tokens)
                total.children += part.n_children
                if part.ends:
                    ends.update((("," if listed else "") + part.ends).encode())
                    listed = True
            yield (total.conv_id, depth, None, total.n, total.children, total.leaves, total.saved, ends.hexdigest(),
                   border, depth, None, None)

    return _frames(rows(), _COLUMNS)


def _finish_skeleton(nodes: list, borders: list[tuple[bytes, int]]) -> pd.DataFrame:
    """Add to each skeleton node what the skeleton nodes below it contribute; their number is bounded."""
    found = {(r.border, r.border_depth): r._asdict() for r in nodes}
    below = {key: [0, 0, 0] for key in found}
    for (border, depth), node in sorted(found.items(), key=lambda item: -item[0][1]):
        children, leaves, saved = below[border, depth]
        node["n_children"] += children
        node["n_leaves"] += leaves
        node["saved_tokens"] += saved
        own_leaf = int(node["n_children"] == 0)
        node["n_leaves"] += own_leaf
        if depth:
            path = borders[border][0]
            own = (node["n_convs"] - 1) * int.from_bytes(path[depth * TOKEN - 8 : depth * TOKEN])
            node["saved_tokens"] += own
            above = (bisect_left(borders, (path[: (depth - 1) * TOKEN],)), depth - 1)
            node["parent_conv_id"] = found[above]["conv_id"]
            # Sums over the ranges already hold what lies below other than the skeleton itself.
            for i, value in enumerate((1, leaves + own_leaf, saved + own)):
                below[above][i] += value
    return pd.DataFrame(list(found.values()), columns=_COLUMNS).convert_dtypes()


def conversation_tree(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are not read.  Turns are ordered by ``turn``, null first, and a null role or
    text counts as empty.  Repeated rows are turns of their own, and rows
    without a conv_id take no part.  ``conv_ids`` can name conversations
    without turns, which belong to the root.  No conversation, no rows.

    A node's members are the conversations that start with it.  Returns
    ``conv_id``, the smallest member; ``depth``, its number of turns;
    ``parent_conv_id``; ``n_convs``; ``n_children``; ``n_leaves``, the nodes
    without children in its subtree; ``saved_tokens``, the bytes of text that
    its subtree shares; and ``ends_sha256``, a digest of the ascending conv_ids
    that end there, by which trees can be compared without listing members.
    """
    spark = turns.sparkSession
    paths = staged(conversation_paths(turns, conv_ids), "conversation-paths")
    found = range_borders(paths, int(spark.conf.get("spark.sql.shuffle.partitions")))
    borders = spark.sparkContext.broadcast(found)

    @F.pandas_udf("int")
    def shard_of(path: pd.Series, conv_id: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(borders.value, place) for place in zip(map(bytes, path), conv_id)], dtype="int32")

    def sweep(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for frame in frames for row in zip(frame["shard"], map(bytes, frame["path"]), frame["conv_id"]))
        swept = (
            node for shard, same in groupby(rows, key=lambda r: r[0])
            for node in _sweep_range(shard, ((path, conv_id) for _, path, conv_id in same), borders.value)
        )
        return _frames(swept, _COLUMNS)

    ranges = paths.withColumn("shard", shard_of("path", "conv_id")).repartition("shard").sortWithinPartitions("shard", "path", "conv_id")
    swept = staged(ranges.mapInPandas(sweep, _SWEPT), "conversation-ranges")
    key = ["border", "border_depth"]
    partial = swept.where("shard IS NOT NULL").repartition(*key).sortWithinPartitions(*key, "shard")
    summed = partial.mapInPandas(_sum_up, _SWEPT)

    def finish(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield _finish_skeleton([row for frame in frames for row in frame.itertuples(index=False)], borders.value)

    skeleton = staged(summed.repartition(1).mapInPandas(finish, _SWEPT), "conversation-skeleton")
    parents = skeleton.select(*key, F.col("conv_id").alias("_parent"))
    columns = [field.split()[0] for field in _NODE.split(", ")]
    below = swept.where("shard IS NULL AND border IS NOT NULL").drop("parent_conv_id").join(F.broadcast(parents), key)
    return (
        swept.where("border IS NULL").select(*columns)
        .union(below.withColumnRenamed("_parent", "parent_conv_id").select(*columns))
        .union(skeleton.select(*columns))
    )


def node_texts(nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """``nodes`` with ``role`` and ``text`` of their last turn, which is read from the smallest member."""
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", _token())).cast("long")
    last = turns.select("conv_id", place.alias("depth"), "role", "text")
    return nodes.join(last, ["conv_id", "depth"], "left")
