"""Order documents so that sources follow target weights at every point of the stream.

Each source is cut into blocks of equal size.  With target weight w, its j-th
block may not come before slot (j - 1) / w and not after slot j / w.  Of the
blocks that may come, the one with the earliest deadline is next.  No source is
then ever a whole block ahead of or behind its share.  The slots of all blocks
are worked out at once, from a few numbers for each block.

When a source has no blocks left, the other sources keep their proportions.  No document is dropped or repeated.  Documents are
handled by DataFrame functions only.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalog_docs.workspace import staged

#: Bytes of text in a block, and the most blocks of a mixture: a corpus too large for them gets larger blocks.
#: That bounds the table of turns, which is worked out at once and sent to every task, to a few MB.
BLOCK_BYTES = 1 << 18
MOST_BLOCKS = 1 << 18
#: Slots of a period, unless another number is given; weights are rounded to this many parts.
PERIOD = 1000
#: Parts for the order of documents: so many that rounding does not add up to a block in any corpus.
FINE_PERIOD = 1 << 40
#: Blocks of a source whose turns are kept in one row.
TURNS_PER_ROW = 1000
#: Without given targets, a source weighs its bytes to this power, which lifts small sources.
SMOOTHING = 0.7
#: Documents of a source are summed up in cells of about this many rows.
CELL_ROWS = 2_000


def whole_parts(weights: dict, period: int = PERIOD) -> dict:
    """Turn weights into whole parts of a period: one part each, and the rest in proportion."""
    period = max(period, 10 * len(weights))
    total, free = sum(weights.values()), period - len(weights)
    exact = {k: w / total * free for k, w in weights.items()}
    parts = {k: 1 + int(x) for k, x in exact.items()}
    largest_rest = sorted(parts, key=lambda k: (int(exact[k]) - exact[k], str(k)))
    for k in largest_rest[: period - sum(parts.values())]:
        parts[k] += 1
    return parts


def period_slots(parts: dict, blocks: dict | None = None) -> dict:
    """The slots of each source's ``blocks`` (by default one period), by earliest deadline among released blocks."""
    period = sum(parts.values())
    blocks = parts if blocks is None else blocks
    waiting = [(0, -(-period // n), str(k), 1, k) for k, n in parts.items()]
    heapq.heapify(waiting)
    ready: list[tuple] = []
    slots: dict = {k: [] for k in parts}
    slot = 0
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            _, deadline, name, j, key = heapq.heappop(waiting)
            heapq.heappush(ready, (deadline, name, j, key))
        _, name, j, key = heapq.heappop(ready)
        slots[key].append(slot)
        slot += 1
        if j < blocks[key]:
            heapq.heappush(waiting, (j * period // parts[key], -(-(j + 1) * period // parts[key]), name, j + 1, key))
    return slots


def _turns(targets: dict, blocks: dict) -> Iterator[tuple]:
    """Rows of source, number of the row, and (release, deadline, slot) of its blocks."""
    parts = whole_parts(targets, FINE_PERIOD)
    period = sum(parts.values())
    for key, slots in period_slots(parts, blocks).items():
        for first in range(0, len(slots), TURNS_PER_ROW):
            yield key, first // TURNS_PER_ROW, [
                (j * period // parts[key], -(-(j + 1) * period // parts[key]), slot)
                for j, slot in enumerate(slots[first : first + TURNS_PER_ROW], first)
            ]


def _size() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def interleaved(documents: DataFrame, weights: dict | None = None, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add a struct ``turn`` to ``documents``: block, release, deadline, slot, and the byte offset in the source.

    ``weights`` maps each source to its target; sources that it does not name
    get the smallest given weight.  A null source is a source of its own.
    Inside a source, documents come in the order of a hash of id and text.
    """
    spark = documents.sparkSession
    cells = max(1, documents.count() // CELL_ROWS)
    draw = F.xxhash64("doc_id", "text")
    cell = F.pmod(F.shiftrightunsigned(draw, 20), F.lit(cells))
    sums = staged(documents.groupBy("source", cell.alias("_cell")).agg(F.sum(_size()).alias("bytes")), "cells")
    sizes = {r["source"]: r["bytes"] for r in sums.groupBy("source").agg(F.sum("bytes").alias("bytes")).collect()}
    if not sizes:
        sizes = {None: 1}
    if weights is None:
        targets = {k: n**SMOOTHING for k, n in sizes.items()}
    else:
        targets = {k: weights.get(k, min(weights.values())) for k in sizes}
    block_bytes = max(block_bytes, -(-sum(sizes.values()) // MOST_BLOCKS))
    blocks = {k: -(-n // block_bytes) for k, n in sizes.items()}
    turns = staged(spark.createDataFrame(
        list(_turns(targets, blocks)),
        "_turn_source string, _row_of_turns long, _turns array<struct<release: long, deadline: long, slot: long>>"), "turns")
    before = F.sum("bytes").over(Window.partitionBy("source").orderBy("_cell")) - F.col("bytes")
    offsets = staged(
        sums.withColumn("_before", before).select(F.col("source").alias("_source"), F.col("_cell").alias("_of_cell"), "_before"), "offsets")
    within = Window.partitionBy("source", "_cell").orderBy("_draw", "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (
        documents.withColumns({"_draw": draw, "_cell": cell, "_size": _size()})
        .withColumn("_upto", F.sum("_size").over(within) - F.col("_size"))
        .join(offsets, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_cell") == F.col("_of_cell")))
        .withColumn("_offset", F.col("_before") + F.col("_upto"))
        .withColumn("_block", F.floor(F.col("_offset") / F.lit(block_bytes)))
        # A few numbers for each of at most MOST_BLOCKS blocks, and one more for each source.
        .join(F.broadcast(turns), F.col("source").eqNullSafe(F.col("_turn_source"))
              & (F.floor(F.col("_block") / TURNS_PER_ROW) == F.col("_row_of_turns")))
    )
    own = F.get("_turns", F.pmod("_block", F.lit(TURNS_PER_ROW)).cast("int"))
    turn = F.struct(
        F.col("_block").alias("block"), own["release"].alias("release"), own["deadline"].alias("deadline"),
        own["slot"].alias("slot"), F.col("_offset").alias("offset"),
    )
    return placed.select(*[F.col(f"`{c}`") for c in documents.columns], turn.alias("turn"))


def in_mixed_order(documents: DataFrame, weights: dict | None = None) -> DataFrame:
    """All rows of ``documents``, sorted into files in the order in which training should read them."""
    rows = documents.select("doc_id", "source", "text", F.struct(*documents.columns).alias("_row"))
    mixed = interleaved(rows, weights).select("_row", F.col("turn.slot").alias("_slot"), F.col("turn.offset").alias("_offset"))
    return mixed.repartitionByRange("_slot", "_offset").sortWithinPartitions("_slot", "_offset").select("_row.*")


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every document comes in the mixture of all sources."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source", "text")
    return interleaved(documents).select("doc_id", "source", "turn.*")
