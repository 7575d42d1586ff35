"""Remove passages that repeat anywhere in a corpus, found with a run-length compressed suffix index.

A passage is removed when a string of ``length`` bytes that covers it also
starts elsewhere.  No single index could hold a large corpus, so equal strings
are first brought together:

1. Every ``length``-byte window is assigned to its anchor, the smallest hash of
   the ``ANCHOR_BYTES``-byte strings inside it.  Equal windows have equal
   anchors.  Neighbouring windows around one anchor form a segment.
2. Anchors that occur once cannot hold a repeat.  Of the others, segments that
   are equal as a whole repeat as a whole.
3. The remaining, different segments of an anchor may overlap in part.  They
   are indexed together: suffixes are sorted, the Burrows-Wheeler transform is
   cut into runs, and the match length and the neighbouring suffix are kept only
   at the first position of each run.  Streaming over the text restores both
   for all other positions, since they shrink and move by one with each byte.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalog_docs.workspace import staged

LENGTH = 200
ANCHOR_BYTES = 64
#: Bytes hashed at a time, which bounds the memory of a task whatever the length of a text.
SLICE_BYTES = 1 << 20
#: Anchors with more different segments than this are divided by the content at both ends of their windows.
CROWDED_ANCHOR = 4096
#: Bytes of different segments in one suffix index; a larger group is compared string by string.
INDEX_BYTES = 1 << 21

_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_PLACE = np.uint64(2 * SLICE_BYTES - 1)


def _scramble(values: np.ndarray) -> np.ndarray:
    values = values * _MIX
    values ^= values >> np.uint64(32)
    values *= _MIX
    return values


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A hash of each ``width``-byte string in ``data``; ``width`` is a power of two, 8 at least."""
    count = len(data) - 7
    hashes = _scramble(np.ndarray((count,), "<u8", np.ascontiguousarray(data).data, strides=(1,)))
    size = 8
    while size < width:
        hashes = _scramble(hashes[:-size] * _SPREAD + hashes[size:])
        size *= 2
    return hashes


def sliding_minimum(values: np.ndarray, span: int) -> np.ndarray:
    """The smallest of each ``span`` neighbouring values, in linear time."""
    count = len(values) - span + 1
    padded = np.full(-(-len(values) // span) * span, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, span)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[span - 1 : span - 1 + count])


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of runs of equal keys."""
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return starts, np.diff(np.append(starts, len(keys)))


def segments_of(data: np.ndarray, length: int = LENGTH) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Anchors, starts and numbers of windows of the segments of one text, slice by slice.

    An anchor that occurs twice in a text starts a segment each time, so that
    repeats within one text are seen as well.
    """
    for at in range(0, len(data) - length + 1, SLICE_BYTES):
        part = data[at : at + SLICE_BYTES + length - 1]
        hashes = window_hashes(part, ANCHOR_BYTES)
        # The low bits hold the place, counted down: of equal hashes the last one is the anchor.
        placed = (hashes & ~_PLACE) | (_PLACE - np.arange(len(hashes), dtype=np.uint64))
        places = _PLACE - (sliding_minimum(placed, length - ANCHOR_BYTES + 1) & _PLACE)
        starts, windows = _runs(places)
        yield hashes[places[starts].astype(np.int64)], starts + at, windows


def _end_keys(data: np.ndarray, length: int) -> np.ndarray:
    """For each window of ``data``, one hash of content near its start and content near its end."""
    end = ANCHOR_BYTES
    least = sliding_minimum(window_hashes(data, 16), end - 15)
    count = len(data) - length + 1
    return _scramble(least[:count] * _SPREAD + least[length - end : length - end + count])


def suffix_order(text: np.ndarray) -> np.ndarray:
    """The suffix array of small non-negative integers below 512, by doubling."""
    n = len(text)
    key = np.zeros(n, dtype=np.int64)
    for i in range(min(6, n)):
        key[: n - i] |= (text[i:].astype(np.int64) + 1) << (9 * (5 - i) + 1)
    depth = 6
    while True:
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank = np.empty(n, dtype=np.int64)
        new = np.concatenate(([0], (ordered[1:] != ordered[:-1]).astype(np.int64)))
        rank[order] = np.cumsum(new)
        if new.sum() == n - 1 or depth >= n:
            return order
        key = rank * (n + 1)
        key[: n - depth] += rank[depth:] + 1
        depth *= 2


def _common_prefix(text: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Lengths of the common prefixes of pairs of suffixes; ``text`` ends in a unique symbol."""
    lengths = np.zeros(len(first), dtype=np.int64)
    active = np.arange(len(first))
    step = 8
    padded = np.concatenate((text, np.full(step, -1, dtype=text.dtype)))
    views = np.lib.stride_tricks.sliding_window_view(padded, step)
    limit = len(text)
    while len(active):
        a, b = first[active] + lengths[active], second[active] + lengths[active]
        equal = views[np.minimum(a, limit)] == views[np.minimum(b, limit)]
        run = np.where(equal.all(axis=1), step, equal.argmin(axis=1))
        lengths[active] += run
        active = active[run == step]
    return lengths


class RunLengthIndex:
    """Burrows-Wheeler runs of a collection of strings, with samples where runs begin.

    For each run it keeps the text position of the first suffix, that
    suffix's predecessor in sorted order and the length they share.
    """

    def __init__(self, strings: list[np.ndarray]):
        sizes = np.array([len(s) for s in strings])
        self.ends = np.cumsum(sizes + 1) - 1
        self.starts = self.ends - sizes
        # Zero ends each string, bytes follow from 1, and 257 ends the text.
        text = np.zeros(int(self.ends[-1]) + 2, dtype=np.int16)
        for start, string in zip(self.starts, strings):
            text[start : start + len(string)] = string.astype(np.int16) + 1
        text[-1] = 257
        order = suffix_order(text)
        before = text[order - 1]
        heads = np.flatnonzero(np.concatenate(([True], before[1:] != before[:-1])))
        heads = heads[heads > 0]
        self.size = len(text)
        self.position = order[heads]
        self.neighbour = order[heads - 1]
        self.shared = _common_prefix(text, self.position, self.neighbour)
        self.first_suffix = int(order[0])
        by_position = np.argsort(self.position)
        self.position, self.neighbour, self.shared = (x[by_position] for x in (self.position, self.neighbour, self.shared))

    def matches(self) -> tuple[np.ndarray, np.ndarray]:
        """For each text position, the length shared with the suffix sorted before it, and that suffix."""
        at = np.arange(self.size)
        sample = np.searchsorted(self.position, at, side="right") - 1
        known = sample >= 0
        sample = np.maximum(sample, 0)
        moved = at - self.position[sample]
        lengths = np.where(known, np.maximum(self.shared[sample] - moved, 0), 0)
        lengths[self.first_suffix] = 0
        return lengths, self.neighbour[sample] + moved

    def repeated_starts(self, length: int) -> np.ndarray:
        """Whether the ``length``-byte string at each text position lies in one string and starts elsewhere too."""
        lengths, others = self.matches()
        found = np.flatnonzero(lengths >= length)
        starts = np.zeros(self.size, dtype=bool)
        starts[found] = True
        starts[others[found]] = True
        ends = np.repeat(self.ends, np.diff(np.concatenate(([0], self.ends + 1))))
        inside = np.zeros(self.size, dtype=bool)
        inside[: len(ends)] = np.arange(len(ends)) + length <= ends
        return starts & inside


def repeated_ranges(strings: list[np.ndarray], length: int = LENGTH) -> Iterator[tuple[int, int, int]]:
    """(string number, start, end) of the bytes covered by repeated ``length``-byte strings.

    Equal strings are allowed and repeat each other.  Ranges of one string
    can touch or overlap.
    """
    if not strings:
        return
    index = RunLengthIndex(strings)
    at = np.flatnonzero(index.repeated_starts(length))
    if not len(at):
        return
    string = np.searchsorted(index.ends, at, side="left")
    new = np.flatnonzero(np.concatenate(([True], (np.diff(at) > 1) | (np.diff(string) > 0))))
    last = np.append(new[1:], len(at)) - 1
    for s, a, b in zip(string[new].tolist(), at[new].tolist(), at[last].tolist()):
        yield s, int(a - index.starts[s]), int(b - index.starts[s]) + length


def _scan(length: int):
    """Rows (doc_id, text_hash, text) to rows of segments."""

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, hashes, texts = batch.columns
            row, out, size = [], [], 0
            for i, text in enumerate(texts):
                raw = text.as_buffer() if text.is_valid else b""
                data = np.frombuffer(raw, dtype=np.uint8)
                for anchors, starts, windows in segments_of(data, length):
                    ends = starts + windows + length - 1
                    prints = _segment_prints(data, starts, ends)
                    out.append((anchors.view(np.int64), prints, starts.astype(np.int64), ends.astype(np.int64)))
                    row.append(np.full(len(starts), i))
                    size += len(starts)
                    if size > 500_000:
                        yield _segment_batch(ids, hashes, row, out)
                        row, out, size = [], [], 0
            if size:
                yield _segment_batch(ids, hashes, row, out)

    return scan


def _segment_prints(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each segment's bytes."""
    from xxhash import xxh3_64_intdigest as digest

    raw = memoryview(data)
    return np.array([digest(raw[a:b]) for a, b in zip(starts.tolist(), ends.tolist())], dtype=np.uint64).view(np.int64)


def _segment_batch(ids, hashes, row, out) -> pa.RecordBatch:
    rows = pa.array(np.concatenate(row))
    columns = [np.concatenate(c) for c in zip(*out)]
    return pa.RecordBatch.from_arrays(
        [ids.take(rows), hashes.take(rows), *map(pa.array, columns)],
        names=["doc_id", "text_hash", "anchor", "print", "start", "end"],
    )


_SEGMENT = "doc_id long, text_hash long, anchor long, print long, start long, end long"
_PIECE = "anchor long, part long, doc_id long, text_hash long, start long, piece binary"


def _cut(length: int):
    """Rows (doc_id, text_hash, text, wanted segments) to rows with the bytes of these segments."""

    def rows(frame: pd.DataFrame) -> Iterator[tuple]:
        for doc_id, text_hash, text, wanted in frame.itertuples(index=False):
            for x in wanted:
                piece = text[x["start"] : x["end"]]
                if not x["crowded"]:
                    yield x["anchor"], 0, doc_id, text_hash, x["start"], piece
                    continue
                keys = _end_keys(np.frombuffer(piece, dtype=np.uint8), length)
                for start, windows in zip(*map(np.ndarray.tolist, _runs(keys))):
                    part = int(keys[start : start + 1].view(np.int64)[0])
                    yield x["anchor"], part, doc_id, text_hash, x["start"] + start, piece[start : start + windows + length - 1]

    def cut(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["anchor", "part", "doc_id", "text_hash", "start", "piece"]
        for frame in frames:
            frame["doc_id"] = frame["doc_id"].astype("Int64")
            found, size = [], 0
            for row in rows(frame):
                found.append(row)
                size += len(row[-1])
                if size > INDEX_BYTES * 4:
                    yield pd.DataFrame(found, columns=names)
                    found, size = [], 0
            if found:
                yield pd.DataFrame(found, columns=names)

    return cut


def _whole_windows(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of each ``length``-byte string in ``data``."""
    width = 2 * ANCHOR_BYTES
    hashes = window_hashes(data, width)
    count = len(data) - length + 1
    found = hashes[:count]
    for at in [*range(width, length - width, width), length - width]:
        found = _scramble(found * _SPREAD + hashes[at : at + count])
    return found


def _match(length: int):
    """Rows of pieces, sorted by anchor and part, to rows of repeated bytes.

    Of equal pieces one is indexed.  A group that is still too large for an
    index is given back as hashes of its ``length``-byte strings instead.
    """

    def frame_of(rows: list[tuple]) -> pd.DataFrame:
        found = pd.DataFrame(rows, columns=["doc_id", "text_hash", "start", "end", "window"])
        return found.astype({"doc_id": "Int64", "window": "Int64"})

    def ranges(held: dict[bytes, tuple]) -> pd.DataFrame:
        places = list(held.values())
        pieces = [np.frombuffer(piece, dtype=np.uint8) for piece in held]
        return frame_of([(*places[s][:2], places[s][2] + a, places[s][2] + b, None) for s, a, b in repeated_ranges(pieces, length)])

    def windows(piece: bytes, place: tuple) -> pd.DataFrame:
        hashes = _whole_windows(np.frombuffer(piece, dtype=np.uint8), length).view(np.int64)
        starts = place[2] + np.arange(len(hashes))
        return frame_of([]).reindex(range(len(hashes))).assign(
            doc_id=pd.array([place[0]] * len(hashes), dtype="Int64"), text_hash=place[1], start=starts, end=starts + length, window=hashes)

    def match(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Pieces of finished groups that wait to be indexed together, and those of the present group.
        held, group, copied = {}, {}, []
        size, group_size, last, too_large = 0, 0, None, False
        for frame in frames:
            frame["doc_id"] = frame["doc_id"].astype("Int64")
            for anchor, part, doc_id, text_hash, start, piece in frame.itertuples(index=False):
                place = (doc_id, text_hash, start)
                if (anchor, part) != last:
                    held |= group
                    size += group_size
                    if size > INDEX_BYTES:
                        yield ranges(held)
                        held, size = {}, 0
                    group, group_size, last, too_large = {}, 0, (anchor, part), False
                if too_large:
                    yield windows(piece, place)
                    continue
                if piece in group:
                    copied += [(*x, x[2] + len(piece), None) for x in (place, group[piece])]
                    if len(copied) > 10_000:
                        yield frame_of(copied)
                        copied = []
                    continue
                group[piece] = place
                group_size += len(piece)
                if group_size > INDEX_BYTES:
                    for known, where in group.items():
                        yield windows(known, where)
                    group, group_size, too_large = {}, 0, True
        yield frame_of(copied)
        if held or group:
            yield ranges(held | group)

    return lambda frames: _gathered(match(frames))


def _gathered(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of ``frames`` in fewer, larger ones."""
    held, size = [], 0
    for frame in frames:
        held.append(frame)
        size += len(frame)
        if size > 50_000:
            yield pd.concat(held)
            held, size = [], 0
    if held:
        yield pd.concat(held)


def repeated_passages(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Byte ranges to remove: ``doc_id``, ``text_hash`` and ``ranges``, an array of (start, end).

    Ranges of a document may overlap.  ``length`` is 128 bytes at least.
    """
    if length < 2 * ANCHOR_BYTES:
        raise ValueError(f"length must be {2 * ANCHOR_BYTES} at least")
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text"))
    segments = texts.where(F.octet_length("text") >= length).mapInArrow(_scan(length), _SEGMENT)
    anchor, equal = Window.partitionBy("anchor"), Window.partitionBy("anchor", "print")
    seen = segments.select(
        "*",
        F.count("*").over(anchor).alias("in_anchor"),
        F.count("*").over(equal).alias("copies"),
        F.row_number().over(equal.orderBy("doc_id", "text_hash", "start")).alias("nth"),
    )
    shared = staged(seen.where("in_anchor > 1"), "segments")
    whole = shared.where("copies > 1").select("doc_id", "text_hash", "start", "end")
    # An anchor whose segments are all equal needs no index.
    different = shared.where("nth = 1 and copies < in_anchor")
    wanted = different.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct(
        "anchor", "start", "end", (F.col("in_anchor") > CROWDED_ANCHOR).alias("crowded"))).alias("wanted"))
    pieces = (
        _joined(texts, wanted, "inner")
        .select("doc_id", "text_hash", "text", "wanted")
        .mapInPandas(_cut(length), _PIECE)
        .repartition("anchor", "part")
        .sortWithinPartitions("anchor", "part")
    )
    matched = staged(pieces.mapInPandas(_match(length), "doc_id long, text_hash long, start long, end long, window long"), "matches")
    strings = matched.where("window IS NOT NULL")
    twice = strings.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
    partly = matched.where("window IS NULL").union(strings.join(twice, "window").select(*matched.columns)).drop("window")
    return whole.union(partly).groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))


def _joined(texts: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Join on text hash and doc_id, where null ids are equal."""
    other = found.withColumnRenamed("doc_id", "_id").withColumnRenamed("text_hash", "_hash")
    same = (F.col("text_hash") == F.col("_hash")) & F.col("doc_id").eqNullSafe(F.col("_id"))
    return texts.join(other, same, how).drop("_id", "_hash")


def merged_ranges(ranges) -> list[tuple[int, int]]:
    """Sorted, maximal ranges of the bytes that ``ranges`` cover."""
    merged: list[list[int]] = []
    for start, end in sorted((r["start"], r["end"]) for r in ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(end, merged[-1][1])
        else:
            merged.append([start, end])
    return [tuple(r) for r in merged]


def _kept(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at:start])
        at = end
    return b"".join([*kept, text[at:]])


_REMOVAL = "kept binary, n_removed long, n_spans long"


def removal(text: Column | str, ranges: Column | str, whole_characters: bool = False) -> Column:
    """Struct of the bytes that stay, the number of bytes removed and the number of maximal spans.

    With ``whole_characters``, what is left of a character that was cut goes as well.
    """

    @F.pandas_udf(_REMOVAL)
    def remove(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = []
        for text, ranges in zip(texts, found):
            text = text or b""
            spans = merged_ranges(ranges) if ranges is not None else []
            kept = _kept(text, spans)
            if whole_characters:
                kept = kept.decode("utf-8", "ignore").encode("utf-8")
            rows.append((kept, sum(b - a for a, b in spans), len(spans)))
        return pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])

    return remove(text, ranges)


def without_repeats(documents: DataFrame, length: int = LENGTH, whole_characters: bool = False) -> DataFrame:
    """Every row of ``documents``, with ``removed``: what stays of its text and what goes.

    ``removed`` is null for texts without repeated passages.  Repeated rows
    repeat each other's text; null texts count as empty.
    """
    found = repeated_passages(documents, length).withColumnsRenamed({"ranges": "_ranges"})
    marked = _joined(documents.withColumn("text_hash", F.xxhash64("text")), found, "left").drop("text_hash")
    # Texts without repeats are not sent to Python.
    text = F.when(F.col("_ranges").isNotNull(), F.col("text").cast("binary"))
    removed = F.when(F.col("_ranges").isNotNull(), removal(text, F.col("_ranges"), whole_characters))
    return marked.withColumn("removed", removed).drop("_ranges")


def with_unique_text(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """``documents`` with repeated passages taken out of ``text``; ``n_chars`` follows if there is one.

    No row goes, even if nothing of its text is left.
    """
    others = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in documents.columns if c != "text"])
    rows = documents.select("doc_id", "text", others.alias("_row"))
    text = F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.col("removed.kept").cast("string"))
    left = without_repeats(rows, length, whole_characters=True).select("_row", text.alias("_text"))
    changed = {"text": F.col("_text"), "n_chars": F.char_length("_text").cast("long")}
    return left.select(*[(changed[c] if c in changed else F.col(f"_row.`{c}`")).alias(c) for c in documents.columns])


def repeated_passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: how many bytes repeat elsewhere, in how many spans, and a digest of what stays."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    raw = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return without_repeats(documents).select(
        "doc_id",
        F.octet_length(raw).cast("long").alias("n_bytes"),
        F.coalesce("removed.n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("removed.n_spans", F.lit(0)).alias("n_spans"),
        F.sha2(F.coalesce("removed.kept", raw), 256).alias("kept_sha256"),
    )
