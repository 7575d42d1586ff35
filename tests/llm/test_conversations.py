"""Prefix trees and formatted texts of conversations against plain Python. All chat turns here are made up for the tests."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from catalog_docs.llm import chat_format, conversation_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def _turns(spark, conversations):
    rows = [(c, n, role, text, "other") for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)


def _tree(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(conversations):
        turns = tuple((r or "", t or "") for r, t in conversations[c])
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
        ends[turns].append(c)
    below = defaultdict(list)
    for node in members:
        if node:
            below[node[:-1]].append(node)

    def leaves(node):
        return sum(map(leaves, below[node])) or 1

    def saved(node):
        return sum(map(saved, below[node])) + ((len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0)

    return Counter(
        (m[0], len(node), members[node[:-1]][0] if node else None, len(m), len(below[node]), leaves(node), saved(node),
         hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest())
        for node, m in members.items())


def _conversations():
    pick = random.Random(7)
    words = ["yes", "no", "", None, "é", "a" * 40]
    some = {c: [(pick.choice(["user", "assistant", None]), pick.choice(words)) for _ in range(pick.randrange(6))] for c in range(120)}
    same = {c: [("user", "hello"), ("assistant", "hi")] for c in range(1000, 1200)}
    # One conversation goes on for long, and others share most of it.
    long = [("user", str(i % 3)) for i in range(60)]
    return some | same | {c: long[: 60 - c % 4] for c in range(2000, 2020)}


@pytest.mark.parametrize("partitions", ["1", "8", "40"])
def test_tree_equals_plain_grouping(spark, partitions):
    conversations = _conversations()
    names = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        found = Counter(map(tuple, conversation_tree.conversation_tree(_turns(spark, conversations), names).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found == _tree(conversations)


def test_cut_borders_give_the_same_tree(spark, monkeypatch):
    monkeypatch.setattr(conversation_tree, "SAMPLE_BYTES", 1)
    conversations = {c: turns for c, turns in _conversations().items() if turns}
    assert Counter(map(tuple, conversation_tree.conversation_tree(_turns(spark, conversations)).collect())) == _tree(conversations)


def test_tree_of_no_conversation_is_empty(spark):
    assert conversation_tree.conversation_tree(spark.createDataFrame([(None, 1, "user", "x", "")], SCHEMA)).isEmpty()


def test_nodes_get_their_last_turn(spark):
    turns = _turns(spark, {1: [("user", "a"), ("assistant", "b")], 2: [("user", "a"), ("assistant", "c")]}).drop("depth")
    nodes = conversation_tree.node_texts(conversation_tree.conversation_tree(turns), turns)
    assert {(r.conv_id, r.depth, r.role, r.text) for r in nodes.collect()} == {
        (1, 0, None, None), (1, 1, "user", "a"), (1, 2, "assistant", "b"), (2, 2, "assistant", "c")}


PIECES = ["</s>", "[INST]", " [/INST]", "<\\/s>", "<", "[", "\\", " ", "\n", "<<SYS>>", "\n<</SYS>>\n\n", "[ROLE]", "[TEXT]", "[/ROLE]", "é", "x"]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(
    st.one_of(st.sampled_from(["user", "assistant", "system", ""]), st.lists(st.sampled_from(PIECES), max_size=3).map("".join)),
    st.lists(st.sampled_from(PIECES), max_size=6).map("".join)), min_size=1, max_size=8))
def test_any_turns_read_back(turns):
    import pyarrow as pa

    built = chat_format.assemble(pa.array([r for r, _ in turns], pa.string()), pa.array([t for _, t in turns], pa.string()))
    raw = built.buffer.to_pybytes()
    assert list(chat_format.turns_of(raw.decode())) == turns
    for (_, text), a, b in zip(turns, built.content, built.content_end):
        assert chat_format.unescaped(raw[a:b].decode()) == text


@pytest.mark.parametrize("limits", [{}, {"PART_BYTES": 100, "COPY_BYTES": 7}])
def test_formatted_conversations(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(chat_format, name, value)
    conversations = {c: turns for c, turns in _conversations().items() if turns} | {
        5000: [("system", "x" * 300_000), ("assistant", "</s> é"), ("assistant", "")], 5001: [("tool\n", "1")]}
    whole, learned, parts = defaultdict(str), defaultdict(list), defaultdict(int)
    if limits:
        rows = [r for batch in chat_format._format(_batches(conversations)) for r in batch.to_pylist()]
    else:
        rows = [r.asDict(recursive=True) for r in chat_format.formatted_conversations(_turns(spark, conversations)).collect()]
    for r in sorted(rows, key=lambda r: (r["conv_id"], r["part"])):
        assert r["part"] == parts[r["conv_id"]]
        parts[r["conv_id"]] += 1
        whole[r["conv_id"]] += r["formatted"]
        raw = r["formatted"].encode()
        learned[r["conv_id"]] += [chat_format.unescaped(raw[s["start"] : s["end"]].decode()) for s in r["learned"]]
    assert {c: list(chat_format.turns_of(text)) for c, text in whole.items()} == {
        c: [(r or "", t or "") for r, t in turns] for c, turns in conversations.items()}
    assert learned == {c: [t or "" for r, t in turns if r == "assistant"] for c, turns in conversations.items()}
    assert (max(parts.values()) > 1) == bool(limits)


def _batches(conversations, rows=50):
    import pyarrow as pa

    turns = [{"conv_id": c, "role": r, "text": t} for c in sorted(conversations) for r, t in conversations[c]]
    schema = pa.schema([("conv_id", pa.int64()), ("role", pa.string()), ("text", pa.string())])
    return [pa.RecordBatch.from_pylist(turns[i : i + rows], schema) for i in range(0, len(turns), rows)]


def test_no_turns_give_no_text(spark):
    assert chat_format.formatted_digests(spark.createDataFrame([], SCHEMA)).isEmpty()
