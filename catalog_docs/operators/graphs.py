"""Searches in directed and undirected graphs that are too large for one machine.

A graph is a DataFrame of links with two columns of one type.  Every function
works in rounds: each round is a join and an aggregation over all links at once,
and its result is written to the shared folder, so plans stay short.  Only counts
and checksums reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from catalog_docs.workspace import new_work_dir, staged


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    return (
        both.where("b > a").join(least, "a")
        .select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node it can reach, whatever the direction of links.

    Links may repeat.  Returns ``node`` and ``root`` for every node that has a
    link to another one, roots included.  The number of rounds grows with the
    logarithm of the longest path.
    """
    first, second = links.columns
    edges = staged(
        links.where(F.col(first) != F.col(second))
        .select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
        .distinct(),
        "links",
    )
    state = _state(edges)
    while state[0]:
        edges = staged(_small_star(_large_star(edges)), "links")
        before, state = state, _state(edges)
        if state == before:
            break
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)


def _counted(df: DataFrame, purpose: str) -> tuple[DataFrame, int]:
    """``df`` staged, and its number of rows, which is taken while it is written."""
    seen = Observation()
    found = staged(df.observe(seen, F.count(F.lit(1)).alias("rows")), purpose)
    return found, seen.get["rows"]


def _between_circles(links: DataFrame) -> DataFrame:
    """The links that lie on a circle or on a path from one circle to another."""
    links, size = _counted(links, "circle-links")
    before = None
    while size and size != before:
        # What nothing leads to, and what leads nowhere, is on no circle.
        for source, target in (("upstream", "downstream"), ("downstream", "upstream")):
            links = links.join(links.select(F.col(target).alias(source)).distinct(), source, "left_semi")
        before = size
        links, size = _counted(links.select("upstream", "downstream"), "circle-links")
    return links


def _smallest_ancestor(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that leads to it in any number of steps; a node leads to itself.

    In each round a node takes over what is known of its root, and then of the
    nodes just before it, so that most long paths need few rounds.
    """
    nodes = links.select(F.col("upstream").alias("node")).union(links.select("downstream")).distinct()
    roots = staged(nodes.select("node", F.col("node").alias("root")), "circle-roots")
    moved = True
    while moved:
        # Only roots that have a smaller one themselves: many nodes share a root, so these are few.
        smaller = roots.where("root < node").select(F.col("node").alias("root"), F.col("root").alias("next"))
        smaller = smaller.join(roots.select("root").distinct(), "root", "left_semi")
        near = roots.join(smaller, "root", "left").select("node", F.coalesce("next", "root").alias("root"), F.col("root").alias("before"))
        passed = links.join(near, F.col("upstream") == F.col("node")).select(F.col("downstream").alias("node"), "root", F.lit(None).alias("before"))
        found = near.union(passed).groupBy("node").agg(F.min("root").alias("root"), F.max("before").alias("before"))
        moving = Observation()
        roots = staged(found.observe(moving, F.count_if(F.col("root") != F.col("before")).alias("rows")).select("node", "root"), "circle-roots")
        moved = moving.get["rows"] > 0
    return roots


def circles(links: DataFrame) -> DataFrame:
    """Groups of nodes that lead to each other: ``node`` and ``circle``, the smallest node of its group.

    ``links`` has ``upstream`` and ``downstream``.  Nodes that lead only to
    themselves are in no group.

    Links outside all circles go first.  Then every node learns the smallest
    node that leads to it, its root.  Among nodes of one root, those that lead
    back to it are its circle.  They are taken out, and what is left is searched again.
    """
    spark = links.sparkSession
    node_type = links.schema["upstream"].dataType.simpleString()
    root = new_work_dir(spark, "circles")
    schema = f"node {node_type}, circle {node_type}"
    links.where("false").select(F.col("upstream").alias("node"), F.col("upstream").alias("circle")).write.parquet(f"{root}/part=0")
    part = 0
    links = _between_circles(links.where("upstream <> downstream").distinct())
    while not links.isEmpty():
        roots = _smallest_ancestor(links)
        ends = [roots.select(F.col("node").alias(side), F.col("root").alias(f"{side}_root")) for side in ("upstream", "downstream")]
        inside = staged(
            links.join(ends[0], "upstream").join(ends[1], "downstream").where("upstream_root = downstream_root")
            .select("upstream", "downstream"), "circle-links")
        # No node of a root is smaller than it, so the smallest node that one leads to is the root or shows that it is out of reach.
        back = _smallest_ancestor(inside.select(F.col("downstream").alias("upstream"), F.col("upstream").alias("downstream")))
        part += 1
        path = f"{root}/part={part}"
        back.join(roots, ["node", "root"], "left_semi").select("node", F.col("root").alias("circle")).write.parquet(path)
        done = spark.read.schema(schema).parquet(path).select("node")
        links = inside
        for side in ("upstream", "downstream"):
            links = links.join(done.withColumnRenamed("node", side), side, "left_anti")
        links = _between_circles(links.select("upstream", "downstream"))
    found = spark.read.schema(schema).parquet(*[f"{root}/part={i}" for i in range(part + 1)])
    # A node between two circles is searched as well, and meets only itself.
    alone = found.groupBy("circle").agg(F.count("*").alias("size")).where("size > 1").select("circle")
    return found.join(alone, "circle", "left_semi").select("node", "circle")


def without_circles(links: DataFrame, groups: DataFrame) -> DataFrame:
    """``links`` between different groups or nodes, where each circle of ``groups`` stands as one node."""
    for side in ("upstream", "downstream"):
        named = groups.select(F.col("node").alias(side), "circle")
        links = links.join(named, side, "left").withColumn(side, F.coalesce("circle", side)).drop("circle")
    return links.where("upstream <> downstream").select("upstream", "downstream").distinct()


def waves(links: DataFrame) -> DataFrame:
    """``node`` and ``wave`` of everything that is downstream in ``links``, which have no circles.

    A node is one wave after the last of the nodes that lead to it.  Nodes that
    nothing leads to are in wave 1 and not listed.  Round by round, the links
    from nodes that nothing leads to any more are taken out, so a round reads only
    what is left; the last round that still has a link to a node gives its wave.
    """
    spark = links.sparkSession
    root = new_work_dir(spark, "waves")
    schema = f"upstream {links.schema['upstream'].dataType.simpleString()}, downstream {links.schema['downstream'].dataType.simpleString()}"
    links = staged(links, "wave-links")
    # Nodes that lead nowhere delay no other, so their own wave can wait until all others are known.
    left = links.join(links.select(F.col("upstream").alias("downstream")).distinct(), "downstream", "left_semi").select("upstream", "downstream")
    wave, rows = 1, 1
    while rows:
        wave += 1
        path, seen = f"{root}/wave={wave}", Observation()
        left.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(path)
        rows = seen.get["rows"]
        left = spark.read.schema(schema).parquet(path)
        left = left.join(left.select(F.col("downstream").alias("upstream")).distinct(), "upstream", "left_semi")
    rounds = spark.read.schema(f"{schema}, wave int").parquet(root)
    known = rounds.groupBy(F.col("downstream").alias("upstream")).agg(F.max("wave").alias("wave"))
    return links.join(known, "upstream", "left").groupBy(F.col("downstream").alias("node")).agg(
        (F.max(F.coalesce("wave", F.lit(1))) + 1).alias("wave"))
