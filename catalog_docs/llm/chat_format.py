"""Chat formatting: conversations as training text, with the spans that count for the loss.

Each role has a header and a trailer.  Control strings inside a text get a
backslash after their first character, and one more if they already have some,
so that a text can neither end its turn nor start another one, and reads back
as it was.

Texts are assembled by column: numpy works out the length and the place of every
header, content and trailer of a batch, and copies them into one buffer, which
becomes the Arrow column of formatted texts.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Header and trailer of each role; any other role is named in its header.
TEMPLATE = {
    "user": ("[INST] ", " [/INST]"),
    "system": ("<<SYS>>\n", "\n<</SYS>>\n\n"),
    "assistant": (" ", " </s>"),
}
NAMED = ("[ROLE] ", " [TEXT] ", " [/ROLE]")
LEARNED = "assistant"

#: A control string: its first character, backslashes of escapes, and the rest.
_CONTROL = r"([<\[])(\\*)(/?s>|/?INST\]|</?SYS>>|/?ROLE\]|TEXT\])"
_ESCAPED = re.compile(r"([<\[])\\(\\*)(/?s>|/?INST\]|</?SYS>>|/?ROLE\]|TEXT\])")

#: Source bytes whose places are worked out at a time; each takes two 8-byte numbers.
COPY_BYTES = 1 << 21
#: A conversation goes on in a new part once it has this many bytes, so that no task holds more.
PART_BYTES = 1 << 25

FORMATTED = "conv_id long, part int, formatted string, n_turns long, learned array<struct<start:int,end:int>>"


def escaped(texts: pa.Array) -> pa.Array:
    """``texts`` with a further backslash in every control string; nulls become empty."""
    texts = pc.fill_null(texts, "")
    if not pc.any(pc.match_substring_regex(texts, _CONTROL)).as_py():
        return texts
    return pc.replace_substring_regex(texts, _CONTROL, r"\1\\\2\3")


def unescaped(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all ``texts`` in a row, and the offset of each and of their end."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def _scatter(out: np.ndarray, starts: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> None:
    """Copy piece ``i`` of ``data`` to ``out[starts[i]:]``, for all pieces."""
    moved = starts - offsets[:-1]
    for at in range(0, len(data), COPY_BYTES):
        end = min(at + COPY_BYTES, len(data))
        first, last = np.searchsorted(offsets, at, side="right") - 1, np.searchsorted(offsets, end, side="left")
        within = np.clip(offsets[first : last + 1], at, end)
        out[np.repeat(moved[first:last], np.diff(within)) + np.arange(at, end)] = data[at:end]


class Turns(NamedTuple):
    """Formatted turns in one buffer: where each starts, where its content starts and ends, and where it ends."""

    buffer: pa.Buffer
    starts: np.ndarray
    content: np.ndarray
    content_end: np.ndarray
    ends: np.ndarray


def assemble(roles: pa.Array, texts: pa.Array) -> Turns:
    """Headers, contents and trailers of turns, one after the other."""
    named = pc.dictionary_encode(pc.fill_null(roles, ""))
    names = named.dictionary.to_pylist()
    safe = escaped(named.dictionary).to_pylist()
    around = [TEMPLATE.get(name) or (f"{NAMED[0]}{text}{NAMED[1]}", NAMED[2]) for name, text in zip(names, safe)]
    headers, trailers = (pa.array([pair[i] for pair in around], pa.string()) for i in (0, 1))
    data, offsets = _bytes_of(escaped(texts))
    role = named.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    pieces = [_bytes_of(headers), _bytes_of(trailers)]
    lengths = np.stack([np.diff(pieces[0][1])[role], np.diff(offsets), np.diff(pieces[1][1])[role]], axis=1)
    places = np.concatenate(([0], np.cumsum(lengths)))
    starts = places[:-1].reshape(-1, 3)
    buffer = pa.allocate_buffer(int(places[-1]))
    out = np.frombuffer(buffer, dtype=np.uint8)
    _scatter(out, starts[:, 1], data, offsets)
    for column, (source, bounds) in zip((0, 2), pieces):
        for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
            out[starts[role == i, column][:, None] + np.arange(b - a)] = source[a:b]
    return Turns(buffer, starts[:, 0], starts[:, 1], starts[:, 2], np.append(starts[1:, 0], places[-1]))


def _parts(conv_ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """First rows of the parts: where the conversation changes or has filled a part."""
    new = np.flatnonzero(np.concatenate(([True], conv_ids[1:] != conv_ids[:-1])))
    before = np.cumsum(sizes) - sizes
    filled = (before - np.repeat(before[new], np.diff(np.append(new, len(sizes))))) // PART_BYTES
    return np.flatnonzero(np.concatenate(([True], (conv_ids[1:] != conv_ids[:-1]) | (filled[1:] != filled[:-1]))))


def _formatted(rows: pa.Table, part: int) -> pa.RecordBatch:
    """Turns in order as rows of formatted text; the first row is the ``part``-th of its conversation."""
    rows = rows.combine_chunks()
    conv_ids, roles, texts = (rows.column(c).chunk(0) for c in ("conv_id", "role", "text"))
    turns = assemble(roles, texts)
    ids = conv_ids.to_numpy(zero_copy_only=False)
    firsts = _parts(ids, turns.ends - turns.starts)
    bounds = np.append(turns.starts[firsts], len(turns.buffer))
    text = pa.Array.from_buffers(pa.large_string(), len(firsts), [None, pa.py_buffer(bounds), turns.buffer])
    part_of = np.repeat(np.arange(len(firsts)), np.diff(np.append(firsts, len(ids))))
    learned = np.flatnonzero(pc.fill_null(pc.equal(roles, LEARNED), False).to_numpy(zero_copy_only=False))
    base = bounds[part_of[learned]]
    spans = pa.StructArray.from_arrays(
        [pa.array((x[learned] - base).astype(np.int32)) for x in (turns.content, turns.content_end)], names=["start", "end"])
    lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(part_of[learned], np.arange(len(firsts) + 1)).astype(np.int32)), spans)
    changed = np.concatenate(([False], ids[firsts][1:] != ids[firsts][:-1]))
    at = np.arange(len(firsts))
    number = at - np.maximum.accumulate(np.where(changed, at, -part))
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[firsts]), pa.array(number.astype(np.int32)), text.cast(pa.string()),
         pa.array(np.bincount(part_of, minlength=len(firsts)).astype(np.int64)), lists],
        names=["conv_id", "part", "formatted", "n_turns", "learned"])


def _format(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Format sorted turns; the last conversation of a batch waits for the next batch unless it has filled a part."""
    held, part, begun = None, 0, None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([held, rows]) if held is not None else rows
        ids = rows.column("conv_id").to_numpy()
        part = part if ids[0] == begun else 0
        last = int(np.searchsorted(ids, ids[-1], side="left"))
        if last:
            yield _formatted(rows.slice(0, last), part)
            rows, part = rows.slice(last), 0
        if rows.nbytes > PART_BYTES:
            done = _formatted(rows, part)
            yield done
            part, begun, rows = part + len(done), ids[-1], None
        held = rows
    if held is not None:
        yield _formatted(held, part)


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Each conversation as one text, or several ``part`` rows if it is very long.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are not read.  Turns are ordered by ``turn``, null first, and ties by role
    and text.  A null role or text counts as empty, repeated rows are turns of
    their own, and rows without a conv_id take no part.  ``learned`` holds the
    spans of assistant texts, in bytes of ``formatted``.
    """
    order = ["conv_id", "turn", "role", "text"]
    rows = turns.where("conv_id IS NOT NULL").select(*order).repartition("conv_id").sortWithinPartitions(*order)
    return rows.select("conv_id", "role", "text").mapInArrow(_format, FORMATTED)


_TURN = re.compile(
    r"\[INST\] (?P<user>.*?) \[/INST\]|<<SYS>>\n(?P<system>.*?)\n<</SYS>>\n\n"
    r"|\[ROLE\] (?P<name>.*?) \[TEXT\] (?P<other>.*?) \[/ROLE\]| (?P<assistant>.*?) </s>", re.S)


def turns_of(formatted: str) -> Iterator[tuple[str, str]]:
    """(role, text) of each turn of a formatted text."""
    at = 0
    while at < len(formatted):
        turn = _TURN.match(formatted, at)
        if turn is None:
            raise ValueError(f"no turn at character {at}")
        at = turn.end()
        role = turn.lastgroup
        yield unescaped(turn["name"]) if role == "other" else role, unescaped(turn[role])


_DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def _read_back(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    parts = (row for frame in frames for row in frame.itertuples(index=False))
    rows, columns = [], [field.split()[0] for field in _DIGESTS.split(", ")]
    for conv_id, same in groupby(parts, key=lambda row: row.conv_id):
        n_turns, loss_chars, chars = 0, 0, 0
        everything, loss = hashlib.sha256(), hashlib.sha256()
        for part in same:
            chars += len(part.formatted)
            for role, text in turns_of(part.formatted):
                n_turns += 1
                everything.update(f"{role}\n{text}\n".encode())
            raw = part.formatted.encode()
            for span in part.learned:
                text = unescaped(raw[span["start"] : span["end"]].decode())
                loss_chars += len(text)
                loss.update(text.encode())
        rows.append((conv_id, n_turns, everything.hexdigest(), loss_chars, loss.hexdigest(), chars))
        if len(rows) == 10_000:
            yield pd.DataFrame(rows, columns=columns)
            rows = []
    yield pd.DataFrame(rows, columns=columns)


def formatted_digests(turns: DataFrame) -> DataFrame:
    """What reads back from the formatted text of each conversation: its turns, and the text that counts for the loss.

    Digests are SHA-256: one of role, line end, text, line end for each turn,
    and one of all learned text.  Lengths are in code points.  The parts of a
    conversation are read in the task that wrote them.
    """
    return formatted_conversations(turns).mapInPandas(_read_back, _DIGESTS)
