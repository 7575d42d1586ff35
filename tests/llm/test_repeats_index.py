"""A passage in very many documents must not make an index that grows with them."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from catalog_docs.llm import repeats


def _covered(found: pd.DataFrame) -> dict:
    """Repeated bytes of each document, from ranges and from hashes that occur twice."""
    twice = found["window"].isna() | found["window"].duplicated(keep=False)
    covered = {}
    for r in found[twice].itertuples():
        covered.setdefault(r.doc_id, set()).update(range(r.start, r.end))
    return covered


def _plain(texts: list[bytes], length: int) -> dict:
    places = [(i, at) for i, text in enumerate(texts) for at in range(len(text) - length + 1)]
    times = Counter(texts[i][at : at + length] for i, at in places)
    covered = {}
    for i, at in places:
        if times[texts[i][at : at + length]] > 1:
            covered.setdefault(i, set()).update(range(at, at + length))
    return covered


@pytest.mark.parametrize("index_bytes", [1 << 21, 20_000, 500])
def test_large_groups_are_compared_string_by_string(monkeypatch, index_bytes):
    monkeypatch.setattr(repeats, "INDEX_BYTES", index_bytes)
    indexed = []
    plain = repeats.repeated_ranges
    monkeypatch.setattr(repeats, "repeated_ranges", lambda strings, length: indexed.append(sum(map(len, strings))) or plain(strings, length))
    draw = np.random.default_rng(2)
    text = lambda n: draw.integers(97, 123, n, dtype=np.uint8).tobytes()
    passage, same = text(450), text(300)
    texts = [text(150) + passage + text(170) for _ in range(60)] + [same] * 20 + [text(400) for _ in range(5)]
    groups = [1] * 60 + [2] * 25
    frame = pd.DataFrame({"anchor": groups, "part": 0, "doc_id": range(len(texts)), "text_hash": 7, "start": 0, "piece": texts})
    frames = [frame.iloc[:33].copy(), frame.iloc[33:].copy()]
    found = _covered(pd.concat(repeats._match(repeats.LENGTH)(frames)))
    assert found == _plain(texts, repeats.LENGTH) and len(found) == 80
    assert max(indexed, default=0) <= 2 * index_bytes
