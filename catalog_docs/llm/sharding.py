"""Spread documents over shards that are equal in bytes, tokens and rows at once.

Documents with equal texts form a group that goes to one shard.  Only a group
that would take more than ``WHOLE_GROUP`` of a shard, in bytes, tokens or rows, is
divided.  What is left to place is a bounded list of vectors (bytes, tokens,
rows): larger groups one by one, and smaller ones in bundles.  Each goes to the
shard whose remaining capacity has the largest dot product with it, largest first.

A null text counts as empty, and all empty texts are one group.  Repeated rows
belong to the group of their text and each take a slot.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalog_docs.workspace import staged

SHARDS = 8
#: Bundles of small groups for each shard; a group that is larger than a bundle is placed by itself.
BUNDLES_PER_SHARD = 512
#: Part of a shard by which tokens and rows may exceed it, so that bytes come out equal.
SLACK = 0.01
#: Part of a shard up to which a group stays whole.
WHOLE_GROUP = 0.25


def placed_by_dot_product(vectors: np.ndarray, shards: int) -> np.ndarray:
    """A shard for each row of ``vectors``.

    Vectors are scaled so that each dimension adds up to one for each shard.
    A shard is open to a vector if it has room for it in the first dimension,
    and in the others but for ``SLACK``.  If none is, the one with the most room
    in the first dimension takes it.
    """
    totals = vectors.sum(axis=0)
    sizes = vectors / np.where(totals > 0, totals, 1) * shards
    slack = np.where(np.arange(vectors.shape[1]) > 0, SLACK, 0)
    room = np.ones((shards, vectors.shape[1]))
    shard_of = np.empty(len(vectors), dtype=int)
    # Vectors that are large in any dimension come first, and the smallest in the first dimension last.
    large = np.where(sizes.max(axis=1) > SLACK, sizes.max(axis=1), 0)
    for i in np.lexsort((np.arange(len(vectors)), -sizes[:, 0], -large)):
        fits = (room + slack >= sizes[i]).all(axis=1)
        best = int(np.argmax(np.where(fits, room @ sizes[i], -np.inf) if fits.any() else room[:, 0]))
        shard_of[i] = best
        room[best] -= sizes[i]
    return shard_of


def _measured(documents: DataFrame) -> DataFrame:
    """Narrow rows: what placing needs to know of each document."""
    text = F.coalesce("text", F.lit(""))
    return documents.select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("tokens"),
    )


def sharded(measured: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` and ``slot`` (gapless from 0 in each shard) to rows of size, tokens, text_hash, text_crc32 and doc_id."""
    bundles = shards * BUNDLES_PER_SHARD
    amounts = [F.sum("size").alias("bytes"), F.sum("tokens").alias("tokens"), F.count("*").alias("n")]
    totals = [max(x or 0, 1) for x in measured.agg(*amounts).first()]
    # At most one group for each bundle and dimension is larger than a bundle, so the list is bounded.
    share = F.greatest(*[F.col(c) / t for c, t in zip(("bytes", "tokens", "n"), totals)])
    large = measured.groupBy("text_hash", "text_crc32").agg(*amounts).where(share * bundles > 1).withColumn("share", share * shards)
    own, first = [], bundles
    for r in large.orderBy("text_hash", "text_crc32").collect():
        pieces = 1 if r.n == 1 or r.share <= WHOLE_GROUP else min(r.n, math.ceil(2 * r.share / WHOLE_GROUP))
        own.append((r.text_hash, r.text_crc32, first, pieces))
        first += pieces
    own = staged(measured.sparkSession.createDataFrame(own, "_text_hash long, _text_crc32 long, _first_bundle long, _pieces int"), "groups")
    same = (F.col("text_hash") == F.col("_text_hash")) & (F.col("text_crc32") == F.col("_text_crc32"))
    of = lambda key, count: F.pmod(F.xxhash64(key), count)
    bundle = F.coalesce(F.col("_first_bundle") + of("doc_id", F.col("_pieces")), of("text_hash", F.lit(bundles)))
    bundled = staged(measured.join(F.broadcast(own), same, "left").select(*measured.columns, bundle.alias("bundle")), "bundles")
    sums = bundled.groupBy("bundle").agg(*amounts).orderBy("bundle").toPandas()
    shard_of = placed_by_dot_product(sums[["bytes", "tokens", "n"]].to_numpy(dtype=float).reshape(-1, 3), shards)
    sums["shard"] = shard_of
    sums["first"] = sums.groupby("shard")["n"].cumsum() - sums["n"]
    places = staged(measured.sparkSession.createDataFrame(
        [tuple(map(int, r)) for r in sums[["bundle", "shard", "first"]].itertuples(index=False)],
        "_bundle long, shard int, _first long"), "shards")
    nth = F.row_number().over(Window.partitionBy("bundle").orderBy("text_hash", "doc_id")) - 1
    return (
        bundled.withColumn("_nth", nth).join(places, F.col("bundle") == F.col("_bundle"))
        .select(*measured.columns, "shard", (F.col("_first") + F.col("_nth")).alias("slot"))
    )


def write_shards(documents: DataFrame, placed: DataFrame, folder: str) -> None:
    """Write ``documents`` under ``folder``, one sub-folder for each shard; doc_ids must be unique."""
    documents.join(placed.select("doc_id", "shard"), "doc_id").write.partitionBy("shard").parquet(folder)


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A shard and a place in it for every document; shards are equal in bytes."""
    placed = sharded(_measured(spark.read.parquet(f"{sf_dir}/documents.parquet")))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
