"""Pairs of sets that share most of their members, without comparing all pairs.

The overlap of two sets is the number of members they share divided by the
number of distinct members in both together.  Two sets that overlap by at least
``least`` share several members among the rarest ones of each, so only sets that
meet in up to three of them are compared: one member alone is in more and more sets as
they grow in number, and few sets of these overlap.  Sets of many members would have too
many groups of three.  They are few, so they meet in single members; none of
them is ever gathered in one row, since one can be very large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_docs.operators.graphs import connected_components
from catalog_docs.workspace import staged

#: Members that occur equally often are told apart by a hash, so that fewer are taken beyond those needed.
HASHES = 64

#: Pairs in which both sets have at most this many members meet in groups of their rarest ones.
SMALL = 48


def distinct_sets(members: DataFrame) -> DataFrame:
    """``id``, ``set_id`` and ``size`` of each set; sets with equal members share the set_id, their smallest id.

    ``members`` has distinct rows of ``id`` and ``member``.  Sets are told
    apart by their size and two sums of hashes.
    """
    sums = [F.sum(F.xxhash64("member", F.lit(seed)).cast("decimal(38,0)")).alias(f"sum{seed}") for seed in (1, 2)]
    marked = members.groupBy("id").agg(F.count(F.lit(1)).alias("size"), *sums)
    same = ["size", "sum1", "sum2"]
    return marked.join(marked.groupBy(*same).agg(F.min("id").alias("set_id")), same).select("id", "set_id", "size")


def rarest_members(members: DataFrame, sizes: DataFrame, least: float) -> DataFrame:
    """``id``, ``member`` and ``size``: of each set at least as many of its rarest members as must hold a shared one."""
    often = members.groupBy("member").agg(F.count(F.lit(1)).alias("often")).where("often > 1")
    level = (F.col("often") * HASHES + F.pmod(F.xxhash64("member"), F.lit(HASHES))).alias("level")
    levelled = members.join(often, "member").select("id", "member", level)
    # Members of only one set lead nowhere, but count among the rarest.
    counts = levelled.groupBy("id", "level").agg(F.count(F.lit(1)).alias("n"))
    shared = F.sum("n").over(Window.partitionBy("id"))
    upto = F.sum("n").over(Window.partitionBy("id").orderBy("level"))
    needed = F.col("size") - F.ceil(F.col("size") * least - 1e-9) + 1
    taken = counts.withColumns({"shared": shared, "before": upto - F.col("n")}).join(sizes, "id")
    taken = taken.where(F.col("size") - F.col("shared") + F.col("before") < needed)
    return levelled.join(taken.select("id", "level", "size"), ["id", "level"]).select("id", "member", "size")


def _groups_of(rare: Column, number: int) -> Column:
    """Hashes of all groups of one, two or three elements of ``rare``, in its order."""
    after = lambda i: F.slice(rare, i + 2, F.size(rare))
    if number == 1:
        return F.transform(rare, lambda x: F.xxhash64(F.lit(1), x))
    if number == 2:
        return F.flatten(F.transform(rare, lambda x, i: F.transform(after(i), lambda y: F.xxhash64(F.lit(2), x, y))))
    return F.flatten(F.transform(rare, lambda x, i: F.flatten(F.transform(
        after(i), lambda y, j: F.transform(after(i + j + 1), lambda z: F.xxhash64(F.lit(3), x, y, z))))))


def meeting_points(members: DataFrame, sizes: DataFrame, least: float) -> DataFrame:
    """``id``, ``point`` and ``size``: any two sets that overlap by ``least`` have a point in common.

    The larger set of such a pair shares at least ``needed`` members, its size
    times ``least``.  The first three of them, or all if fewer are needed, are
    among the rarest members of both.
    """
    large = sizes.where(F.col("size") >= SMALL * least)
    single = rarest_members(members.join(large.select("id"), "id", "left_semi"), large, least)
    single = single.select("id", F.xxhash64(F.lit(0), "member").alias("point"), "size")

    often = members.groupBy("member").agg(F.count(F.lit(1)).alias("often"))
    small = members.join(sizes.where(F.col("size") <= SMALL), "id").join(often, "member")
    # Members are told apart by a hash: equal hashes can only make more sets meet.
    ordered = small.groupBy("id", "size").agg(F.array_sort(F.collect_list(F.struct("often", F.xxhash64("member").alias("hash")))).alias("all"))
    needed = F.ceil(F.col("size") * least - 1e-9).cast("int")

    def points(number: int) -> Column:
        # Members of only one set lead nowhere, but count among the rarest.
        first = F.slice("all", 1, F.greatest(F.col("size").cast("int") - needed + number, F.lit(0)))
        found = _groups_of(F.filter(first, lambda x: x["often"] > 1)["hash"], number)
        # A larger set never needs fewer members.
        return found if number == 3 else F.when(needed <= number, found).otherwise(F.array().cast("array<bigint>"))

    grouped = ordered.select("id", F.explode(F.concat(*[points(number) for number in (1, 2, 3)])).alias("point"), "size")
    return single.union(grouped)


def overlaps(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """``pairs`` (first, second, first_size, second_size) with their ``overlap``; pairs that share nothing go."""
    named = lambda side: members.select(F.col("id").alias(side), "member")
    both = pairs.select("first", "second").join(named("first"), "first").join(named("second"), ["second", "member"])
    shared = both.groupBy("first", "second").agg(F.count(F.lit(1)).alias("shared"))
    overlap = F.col("shared") / (F.col("first_size") + F.col("second_size") - F.col("shared"))
    return pairs.join(shared, ["first", "second"]).withColumn("overlap", overlap).drop("shared")


def _fits(least: float) -> Column:
    """Whether two sets are close enough in size to overlap by ``least``."""
    return F.least("first_size", "second_size") >= F.greatest("first_size", "second_size") * least - 1e-9


def overlapping_pairs(old: DataFrame, new: DataFrame, least: float) -> DataFrame:
    """Pairs of a set of ``old`` and one of ``new`` that overlap by at least ``least``: ``first``, ``second``, ``overlap``.

    Both have distinct rows of ``id`` and ``member``, and no id in common.
    """
    members = staged(old.select("id", "member", F.lit(1).alias("side")).union(new.select("id", "member", F.lit(2))), "members")
    sizes = members.groupBy("id").agg(F.count(F.lit(1)).alias("size"))
    met = meeting_points(members, sizes, least).join(members.select("id", "side").distinct(), "id")
    side = lambda n, name: met.where(F.col("side") == n).select("point", F.col("id").alias(name), F.col("size").alias(f"{name}_size"))
    pairs = side(1, "first").join(side(2, "second"), "point").where(_fits(least)).drop("point").distinct()
    return overlaps(staged(pairs, "pairs"), members).where(F.col("overlap") >= least).select("first", "second", "overlap")


def overlap_groups(members: DataFrame, least: float) -> DataFrame:
    """``id``, ``group_id`` and ``size`` of each set that overlaps with another one, directly linked or through others.

    ``group_id`` is the smallest id of the group.  Equal sets are compared as one.
    Where many sets meet at one point, each is first compared with a single
    one of them; only what that leaves in different groups is compared pair by pair.
    """
    members = staged(members, "members")
    sets = staged(distinct_sets(members), "sets")
    sizes = sets.where("id = set_id").select("id", "size")
    distinct = staged(members.join(sizes.select("id"), "id", "left_semi"), "members")
    met = meeting_points(distinct, sizes, least)
    shared = met.groupBy("point").agg(F.min(F.struct("id", "size")).alias("centre"), F.count(F.lit(1)).alias("sets")).where("sets > 1")
    met = staged(met.join(shared.select("point", "centre"), "point"), "meeting-points")

    around = met.where("id <> centre.id").select(
        F.col("centre.id").alias("first"), F.col("id").alias("second"), F.col("centre.size").alias("first_size"), F.col("size").alias("second_size"))
    links = staged(overlaps(staged(around.where(_fits(least)).distinct(), "pairs"), distinct).where(F.col("overlap") >= least)
                   .select("first", "second"), "overlaps")
    roots = staged(connected_components(links), "groups")

    placed = met.drop("centre").join(roots.withColumnRenamed("node", "id"), "id", "left").withColumn("root", F.coalesce("root", "id"))
    mixed = placed.groupBy("point").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least <> most").select("point")
    placed = staged(placed.join(mixed, "point", "left_semi"), "meeting-points")
    side = lambda name: placed.select("point", *[F.col(c).alias(f"{name}{end}") for c, end in (("id", ""), ("size", "_size"), ("root", "_root"))])
    pairs = side("first").join(side("second"), "point").where((F.col("first_root") < F.col("second_root")) & _fits(least))
    pairs = staged(pairs.select("first", "second", "first_size", "second_size").distinct(), "pairs")
    more = overlaps(pairs, distinct).where(F.col("overlap") >= least).select("first", "second")
    roots = staged(connected_components(links.union(more)), "groups").withColumnRenamed("node", "set_id")

    grouped = sets.join(roots, "set_id", "left").withColumn("group_id", F.coalesce("root", "set_id"))
    several = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1").select("group_id")
    return grouped.join(several, "group_id", "left_semi").select("id", "group_id", "size")
