"""Near-duplicate documents: SimHash fingerprints linked by a covering hash family.

A text's fingerprint has 64 bits.  Two fingerprints that differ in at most
``radius`` bits are linked.  The covering family gives each bit a non-zero
vector of ``radius + 1`` bits and has one table for each non-zero mask of that
length; a table looks only at the bits whose vector has odd overlap with its
mask.  At most ``radius`` differing bits never span the whole space, so some
mask is orthogonal to all of them and its table sees two equal keys: no pair
within the radius is missed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_docs.operators.graphs import connected_components
from catalog_docs.workspace import staged

SHINGLE_WORDS = 3
MAX_BITS = 2
#: Buckets up to this many different fingerprints are compared pair by pair; larger ones are linked through neighbours.
PAIRWISE_BUCKET = 32


def fingerprint_of(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as a signed 64-bit number.

    Words are split at ASCII white space after lower-casing A-Z.  Every
    shingle counts as often as it occurs; a text of fewer words is one
    shingle, and a text without words (or a null) has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, 42) for s in shingles], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 8192):
        block = hashes[start : start + 8192]
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.uint16)
    bits = np.packbits(ones * 2 > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Column of SimHash fingerprints as signed 64-bit numbers."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, shingle_words) for t in texts], dtype="int64")

    return fingerprints(text)


def covering_masks(radius: int = MAX_BITS) -> list[int]:
    """The bits that each table of the covering family compares, as signed 64-bit masks."""
    vectors = 2 ** (radius + 1) - 1
    masks = []
    for mask in range(1, vectors + 1):
        bits = sum(1 << i for i in range(64) if ((1 + i % vectors) & mask).bit_count() % 2)
        masks.append(bits - (1 << 64) if bits >> 63 else bits)
    return masks


def _neighbour_links(crowded: DataFrame, radius: int) -> DataFrame:
    """Links that connect what differs in at most ``radius`` bits, without listing pairs.

    Two fingerprints within an even ``radius`` share a point that is within
    half of it from both.  Each is sent to all such points around it, and the
    smallest arrival at a point is linked to the others there.
    """
    flips = [0] + [(1 << i) - (1 << 64 if i == 63 else 0) for i in range(64)]
    points = crowded
    for _ in range(radius // 2):
        points = points.withColumn("point", F.explode(F.array(*[F.lit(x) for x in flips])))
        points = points.select("fp", F.col("at").bitwiseXOR(F.col("point")).alias("at")).distinct()
    first = points.groupBy("at").agg(F.min("fp").alias("first"), F.count("*").alias("n")).where("n > 1")
    return points.join(first.drop("n"), "at").where("fp <> first").select("fp", "first").distinct()


def fingerprint_links(fingerprints: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """Links between different fingerprints that connect all pairs within ``radius`` bits.

    ``fingerprints`` has one column ``fp`` of distinct values.  ``radius`` is
    even.  A bucket that holds many different fingerprints is not compared
    pair by pair: its members are linked through the points between them,
    which yields the same components from a number of rows that grows in
    proportion to the bucket.
    """
    if radius % 2:
        raise ValueError("radius must be even")
    tables = F.explode(F.array(*[
        F.struct(F.lit(i).alias("table"), F.col("fp").bitwiseAND(F.lit(m)).alias("key"))
        for i, m in enumerate(covering_masks(radius))
    ]))
    keyed = fingerprints.select("fp", tables.alias("t")).select("fp", "t.table", "t.key")
    sizes = keyed.groupBy("table", "key").agg(F.count("*").alias("n")).where("n > 1")
    shared = staged(keyed.join(sizes, ["table", "key"]), "buckets")
    few = shared.where(F.col("n") <= PAIRWISE_BUCKET)
    other = few.select("table", "key", F.col("fp").alias("first"))
    near = F.bit_count(F.col("fp").bitwiseXOR(F.col("first"))) <= radius
    pairs = few.join(other, ["table", "key"]).where((F.col("first") < F.col("fp")) & near).select("fp", "first")
    crowded = shared.where(F.col("n") > PAIRWISE_BUCKET).select("fp", F.col("fp").alias("at")).distinct()
    return pairs.union(_neighbour_links(crowded, radius))


def near_copy_groups(marked: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """Map each fingerprint to its group of near copies.

    ``marked`` has ``doc_id`` and ``fp``.  Returns ``fp`` and ``component_id``,
    the smallest doc_id that is reachable over links; it is null only if no
    document of the group has an id.
    """
    own = staged(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    roots = connected_components(fingerprint_links(own.select("fp"), radius)).withColumnRenamed("node", "fp")
    grouped = own.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    least = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return grouped.join(least, "root").select("fp", "root", "component_id")


def simhash_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """Fingerprint and near-copy group of every row of ``documents``.

    Repeated rows stay repeated, rows without words share fingerprint zero,
    and columns other than ``doc_id`` and ``text`` are not read.
    """
    marked = staged(documents.select("doc_id", simhash(F.col("text"), shingle_words).alias("fp")), "simhash")
    groups = near_copy_groups(marked, radius)
    return marked.join(groups, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_copies(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """One document of each group of near copies, with all its columns.

    The document with the smallest doc_id stays (ids before nulls); among rows
    that share this id, the one with the smallest text hash, once.
    """
    text_hash = F.xxhash64("text")
    marked = staged(documents.select("doc_id", text_hash.alias("text_hash"), simhash(F.col("text"), shingle_words).alias("fp")), "simhash")
    groups = near_copy_groups(marked, radius)
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    kept = marked.join(groups, "fp").groupBy("root").agg(F.min(order).alias("kept"))
    keys = kept.select(F.col("kept.doc_id").alias("_kept_id"), F.col("kept.text_hash").alias("_kept_hash"))
    rows = documents.withColumn("_text_hash", text_hash)
    same = F.col("doc_id").eqNullSafe(F.col("_kept_id")) & (F.col("_text_hash") == F.col("_kept_hash"))
    return rows.join(keys, same, "left_semi").dropDuplicates(["_text_hash", "doc_id"]).select(*documents.columns)


def simhash_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near copies."""
    return simhash_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
