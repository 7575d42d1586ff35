"""Exact nearest neighbours of binary codes by multi-index hashing.

A 64-bit code is cut into segments, and an index for each segment lists the
codes by their value there.  A search looks up all segment values within
radius 0, then 1, and so on, and verifies the codes that it meets.  After radius
r, an unseen code differs in more than r bits of every one of the m segments, so in
m * (r + 1) bits at least: once the k-th verified distance is smaller, the result
is complete.

Spark keeps the index in places, one for each segment and the first bits of its
value.  In each round, the queries that are still open go to the places within
the radius.  A place first reads its codes and then answers queries as they stream
by, so no code is copied for the sake of more queries.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalog_docs.workspace import staged

BITS = 64
NEIGHBOURS = 10
#: Different codes that a place of the index holds; those of a fuller place are dealt out over several.
PLACE_CODES = 1 << 20
#: Fewest and most bits of a segment's value that name a place, and most bits that are looked up within one.
FEWEST_PLACE_BITS, LOOKUP_BITS = 3, 22
#: Codes that are verified at a time.
CANDIDATES = 1 << 21


def sign_code(vector: Column | str) -> Column:
    """64 bits with the signs of a vector's components; in longer vectors, components 64 apart are added first.

    Missing and null components count as zero; a null vector has no code.
    """
    column = F.col(vector) if isinstance(vector, str) else vector

    folded = F.aggregate(
        F.transform(F.sequence(F.lit(0), F.lit(BITS - 1)), lambda i: F.aggregate(
            F.sequence(i, F.greatest(i, F.size(column) - 1), F.lit(BITS)), F.lit(0.0),
            lambda a, at: a + F.coalesce(F.get(column, at).cast("double"), F.lit(0.0)))),
        F.lit(0).cast("long"),
        lambda code, x: F.shiftrightunsigned(code, 1).bitwiseOR(F.when(x > 0, F.lit(-(1 << 63))).otherwise(F.lit(0).cast("long"))),
    )
    return F.when(column.isNotNull(), folded)


class Segments:
    """How codes are cut: into about as many bits for each segment as it takes to number all codes."""

    def __init__(self, codes: int):
        numbered = max(np.log2(max(codes, 2)), 1)
        self.count = int(np.clip(round(BITS / numbered), 2, 16))
        edges = [BITS * i // self.count for i in range(self.count + 1)]
        self.shifts, self.widths = edges[:-1], [b - a for a, b in zip(edges, edges[1:])]
        crowded = int(np.ceil(numbered - np.log2(PLACE_CODES)))
        self.place_bits = max(FEWEST_PLACE_BITS, crowded, max(self.widths) - LOOKUP_BITS)

    def values(self, codes: np.ndarray, s: int) -> np.ndarray:
        return ((codes >> np.uint64(self.shifts[s])) & np.uint64((1 << self.widths[s]) - 1)).astype(np.int64)

    def places(self, code: str) -> Column:
        """The place of a code in each segment: ``segment`` and the first bits of its value as ``prefix``."""
        prefix = [F.shiftrightunsigned(code, shift + width - self.place_bits).bitwiseAND(F.lit((1 << self.place_bits) - 1))
                  for shift, width in zip(self.shifts, self.widths)]
        return F.array(*[F.struct(F.lit(s).alias("segment"), p.cast("int").alias("prefix")) for s, p in enumerate(prefix)])

    def is_first_meeting(self, queries: np.ndarray, codes: np.ndarray, s: int, radius: int) -> np.ndarray:
        """Whether segment ``s`` is the first with the smallest difference, so that each pair counts once."""
        first = np.ones(len(queries), dtype=bool)
        for other in range(self.count):
            if other != s:
                differ = np.bitwise_count(self.values(queries, other) ^ self.values(codes, other))
                first &= differ > radius if other < s else differ >= radius
        return first


def flips(width: int, radius: int) -> np.ndarray:
    """All numbers of ``width`` bits of which ``radius`` are set."""
    return np.array([sum(1 << i for i in c) for c in combinations(range(width), radius)], dtype=np.int64)


class Place:
    """Codes that share the first bits of a segment, listed by its other bits."""

    def __init__(self, segments: Segments, s: int, codes: np.ndarray, first: np.ndarray):
        self.segments, self.s, self.codes, self.first = segments, s, codes, first
        self.width = segments.widths[s] - segments.place_bits
        values = self.rest(codes)
        self.order = np.argsort(values, kind="stable")
        self.starts = np.searchsorted(values[self.order], np.arange((1 << self.width) + 1))

    def rest(self, codes: np.ndarray) -> np.ndarray:
        return self.segments.values(codes, self.s) & ((1 << self.width) - 1)

    def met(self, queries: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(query number, code number) of all codes that differ in ``radius`` of the other bits, in parts."""
        changes = flips(self.width, radius)
        step = max(1, CANDIDATES // max(1, len(changes)))
        for at in range(0, len(queries), step):
            probes = (self.rest(queries[at : at + step])[:, None] ^ changes).ravel()
            sizes = self.starts[probes + 1] - self.starts[probes]
            some = np.flatnonzero(sizes)
            upto = np.cumsum(sizes[some])
            cuts = np.searchsorted(upto, np.arange(CANDIDATES, (upto[-1] if len(upto) else 0) + CANDIDATES, CANDIDATES), side="left") + 1
            for part in np.split(some, np.unique(cuts[cuts < len(some)])):
                if len(part):
                    n = sizes[part]
                    within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                    yield np.repeat(part // len(changes) + at, n), self.order[np.repeat(self.starts[probes[part]], n) + within]

    def nearest(self, asked: pd.DataFrame, radius: int, k: int) -> pd.DataFrame:
        """The ``k`` nearest codes first met at ``radius``, for queries with ``code``, ``bound`` and ``beyond``.

        ``beyond`` is in how many bits a query differs from the first bits of the place.
        """
        queries, bound, beyond = asked["code"].to_numpy().view(np.uint64), asked["bound"].to_numpy(), asked["beyond"].to_numpy()
        best = [np.empty(0, dtype=np.int64)] * 3
        for away in np.unique(beyond):
            if radius - away > self.width:
                continue
            own = np.flatnonzero(beyond == away)
            for q, c in self.met(queries[own], int(radius - away)):
                q = own[q]
                distance = np.bitwise_count(queries[q] ^ self.codes[c]).astype(np.int64)
                near = np.flatnonzero(distance <= bound[q])
                near = near[self.segments.is_first_meeting(queries[q[near]], self.codes[c[near]], self.s, radius)]
                q, c, distance = (np.concatenate(x) for x in zip(best, (q[near], c[near], distance[near])))
                by = np.lexsort((self.first[c], distance, q))
                by = by[np.arange(len(q)) - np.searchsorted(q[by], q[by]) < k]
                best = [x[by] for x in (q, c, distance)]
        q, c, distance = best
        return pd.DataFrame({"asked": queries[q].view(np.int64), "code": self.codes[c].view(np.int64), "first": self.first[c], "distance": distance})


def first_met(placed: DataFrame, asked: DataFrame, segments: Segments, radius: int, k: int) -> DataFrame:
    """For each of ``asked`` (code, bound), near codes whose nearest segment differs in ``radius`` bits.

    ``placed`` has the index: ``code``, ``first``, ``segment``, ``prefix`` and ``part``, and ``parts`` of its place.
    """
    place = ["segment", "prefix", "part"]
    changes = F.explode(F.array(*[F.struct(F.lit(int(x)).alias("change"), F.lit(n).alias("beyond"))
                                  for n in range(min(radius, segments.place_bits) + 1) for x in flips(segments.place_bits, n)]))
    sent = asked.select("code", "bound", F.explode(segments.places("code")).alias("at")).select("code", "bound", "at", changes.alias("to")).select(
        "code", "bound", "to.beyond", "at.segment", F.col("at.prefix").bitwiseXOR(F.col("to.change")).alias("prefix"))
    # Only places with more than PLACE_CODES codes are divided, so there are few of them.
    divided = F.broadcast(placed.where("parts > 1").select("segment", "prefix", "parts").distinct())
    sent = sent.join(divided, ["segment", "prefix"], "left").withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)))
    codes = placed.select(*place, F.lit(False).alias("asks"), "code", "first", F.lit(0).alias("bound"), F.lit(0).alias("beyond"))
    rows = codes.union(sent.select(*place, F.lit(True), "code", F.lit(0).cast("long"), "bound", "beyond"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        here, held, index = None, [], None
        for batch in batches:
            for at, group in batch.groupby(place, sort=False):
                if at != here:
                    here, held, index = at, [], None
                asks = group["asks"].to_numpy()
                if not asks.all():
                    held.append(group.loc[~asks, ["code", "first"]])
                if asks.any() and held:
                    if index is None:
                        own = pd.concat(held)
                        index = Place(segments, int(at[0]), own["code"].to_numpy().view(np.uint64), own["first"].to_numpy())
                    yield index.nearest(group[asks], radius, k)

    return rows.repartition(*place).sortWithinPartitions(*place, "asks").mapInPandas(search, "asked long, code long, first long, distance long")


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` nearest rows of ``codes`` for each row of ``queries``, both with ``id`` and ``code``.

    Returns ``query_id``, ``rank`` from 1, ``id`` and ``distance``.  Ties go to the smaller id, and a
    row is not its own neighbour.  Rows without an id or a code take no part; repeated rows count once.
    """
    whole = "id is not null and code is not null"
    by_id = Window.partitionBy("code").orderBy("id")
    first_ids = codes.where(whole).distinct().withColumn("nth", F.row_number().over(by_id)).where(F.col("nth") <= k + 1)
    index = staged(first_ids.groupBy("code").agg(F.array_sort(F.collect_list("id")).alias("ids")), "codes")
    asked = staged(queries.where(whole).select("id", "code").distinct(), "queries")
    different = index.count()
    segments, wanted = Segments(different), min(k + 1, different)

    placed = index.select("code", F.get("ids", 0).alias("first"), F.explode(segments.places("code")).alias("at")).select("code", "first", "at.*")
    full = placed.groupBy("segment", "prefix").agg(F.ceil(F.count(F.lit(1)) / PLACE_CODES).cast("int").alias("parts")).where("parts > 1")
    placed = placed.join(F.broadcast(full), ["segment", "prefix"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    placed = staged(placed.withColumn("part", F.pmod(F.xxhash64("code"), F.col("parts")).cast("int")), "places")

    waiting = asked.select("code", F.lit(BITS).alias("bound")).distinct()
    best = None
    nth = F.row_number().over(Window.partitionBy("asked").orderBy("distance", "first"))
    for radius in range(max(segments.widths) + 1):
        found = first_met(placed, waiting, segments, radius, k + 1)
        found = found if best is None else best.drop("nth").union(found)
        best = staged(found.withColumn("nth", nth).where(F.col("nth") <= k + 1), "nearest")
        last = best.where(F.col("nth") == wanted).select(F.col("asked").alias("code"), F.col("distance").cast("int").alias("kth"))
        waiting = staged(waiting.join(last, "code", "left").where(F.col("kth").isNull() | (F.col("kth") >= segments.count * (radius + 1)))
                         .select("code", F.coalesce("kth", "bound").alias("bound")), "waiting")
        if waiting.isEmpty():
            break

    each = best.join(index, "code").select("asked", "distance", F.explode("ids").alias("id"))
    nth = F.row_number().over(Window.partitionBy("asked").orderBy("distance", "id"))
    closest = each.withColumn("nth", nth).where(F.col("nth") <= k + 1).groupBy("asked").agg(
        F.array_sort(F.collect_list(F.struct("distance", "id"))).alias("near"))
    others = F.slice(F.filter("near", lambda x: x["id"] != F.col("query_id")), 1, k)
    answered = asked.withColumnRenamed("id", "query_id").join(closest, F.col("code") == F.col("asked"))
    return answered.select("query_id", F.posexplode(others).alias("at", "near")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "near.id", "near.distance")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The nearest vectors by sign code for every 20th vector, searched among all."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    codes = staged(vectors.select(F.col("vec_id").alias("id"), sign_code("embedding").alias("code")), "signs")
    return nearest_codes(codes, codes.where("id % 20 = 0")).withColumnRenamed("id", "vec_id")
