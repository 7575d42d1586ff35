"""Byte-level byte-pair encoding and decoding.

A tokenizer is a table of ranked byte strings.  Text is cut by its split
pattern, and in each piece the neighbours whose joined bytes have the lowest
rank are merged until no joined pair has a rank.  Words repeat, so the merges are
folded once over each distinct word that a task meets, and looked up after that.
Decoding concatenates the bytes that the ids stand for.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Distinct words that a task remembers; beyond that it starts afresh.
REMEMBERED_WORDS = 500_000
#: Bytes from which a word's next pair is found with a heap.
LONG_WORD = 100
#: Characters of a text whose pieces are held as a list.
LISTED_CHARACTERS = 1 << 20


def merged(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of the tokens of a word: the lowest pair is merged first, of equal pairs the leftmost."""
    if word in ranks:
        return [ranks[word]]
    if len(word) > LONG_WORD:
        return _merged_by_heap(word, ranks)
    none, rank = 1 << 32, ranks.get
    parts = [word[i : i + 1] for i in range(len(word))]
    pairs = [rank(a + b, none) for a, b in zip(parts, parts[1:])]
    while pairs and (least := min(pairs)) < none:
        i = pairs.index(least)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
        del pairs[i]
        if i < len(pairs):
            pairs[i] = rank(parts[i] + parts[i + 1], none)
        if i:
            pairs[i - 1] = rank(parts[i - 1] + parts[i], none)
    return [ranks[p] for p in parts]


def _merged_by_heap(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same for long words, in a time that grows little faster than their length."""
    parts: list[bytes | None] = [word[i : i + 1] for i in range(len(word))]
    after = list(range(1, len(word) + 1))
    before = list(range(-1, len(word) - 1))
    pairs = [(ranks[a + b], i, a, b) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]
    heapq.heapify(pairs)
    while pairs:
        _, i, left, right = heapq.heappop(pairs)
        j = after[i]
        if parts[i] != left or j >= len(parts) or parts[j] != right:
            continue
        parts[i], parts[j] = left + right, None
        after[i] = after[j]
        if after[i] < len(parts):
            before[after[i]] = i
        for a in (before[i], i):
            if a >= 0 and (b := after[a]) < len(parts) and parts[a] + parts[b] in ranks:
                heapq.heappush(pairs, (ranks[parts[a] + parts[b]], a, parts[a], parts[b]))
    return [ranks[p] for p in parts if p is not None]


class BytePairs(dict):
    """Encode and decode texts; as a dictionary, it maps words to their packed ids."""

    def __init__(self, rank_file: bytes):
        super().__init__()
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.tokens = [b""] * (max(self.ranks.values(), default=-1) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.pattern = regex.compile(PATTERN)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        ids = np.array(merged(word.encode("utf-8", "replace"), self.ranks), dtype="<u4").tobytes()
        self[word] = ids
        return ids

    def _pieces(self, text: str) -> Iterator[str] | list[str]:
        if len(text) <= LISTED_CHARACTERS:
            return self.pattern.findall(text)
        return (found[0] for found in self.pattern.finditer(text))

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 32-bit integers; none for a null or an empty text."""
        return b"".join(map(self.__getitem__, self._pieces(text or "")))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@lru_cache(maxsize=2)
def _tokenizer(rank_file: bytes) -> BytePairs:
    return BytePairs(rank_file)


def encoded_and_decoded(documents: DataFrame, rank_path: str, kept: Sequence[str] = ()) -> DataFrame:
    """Per document: the number of tokens, digests of its ids and of the bytes they decode to, the ids, and columns ``kept``."""
    spark = documents.sparkSession
    with open(rank_path, "rb") as file:
        rank_file = spark.sparkContext.broadcast(file.read())

    @F.pandas_udf("token_ids binary, decoded_sha256 string")
    def round_trip(texts: pd.Series) -> pd.DataFrame:
        tokenizer = _tokenizer(rank_file.value)
        ids = [tokenizer.encode(text) for text in texts]
        return pd.DataFrame({"token_ids": ids, "decoded_sha256": [hashlib.sha256(tokenizer.decode(x)).hexdigest() for x in ids]})

    found = documents.select("doc_id", *kept, round_trip("text").alias("found"))
    return found.select(
        "doc_id",
        (F.octet_length("found.token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("found.token_ids", 256).alias("ids_sha256"),
        "found.decoded_sha256",
        "found.token_ids",
        *kept,
    )


def byte_pair_round_trip(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document with the multilingual ranks in ``tokenizer_dir`` (by default $TOKENIZER_DIR)."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encoded_and_decoded(spark.read.parquet(f"{sf_dir}/documents.parquet"), f"{folder}/{RANK_FILE}").drop("token_ids")
