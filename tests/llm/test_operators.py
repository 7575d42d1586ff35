"""Each operator against a brute-force version, an exact round trip or held-out accuracy, on small rows built here."""

import base64
import collections
import hashlib
import os
import re

import numpy as np
import pytest

from catalog_docs.llm import (
    archives,
    binary_search,
    byte_pairs,
    line_quality,
    main_text,
    mixing,
    near_copies,
    quality_rules,
    repeats,
    sharding,
)

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, slot string"


def prose(seed: int, words: int) -> str:
    draw = np.random.default_rng(seed)
    return " ".join(f"{draw.choice(WORDS)}{draw.integers(1000)}" for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, shared passages, nulls, repeated rows and ids, and a very long text."""
    passage = prose(99, 60)
    texts = [prose(i, 80) for i in range(12)]
    texts += [texts[0], texts[1] + " end", "", None, "é", "a" * 3000, texts[2][:100] + passage + texts[3][:90], passage + "ü" + texts[4]]
    texts += [prose(50, 30_000), "same line of text here\n" * 40]
    made = [(i, t, "en" if i % 3 else None, f"s{i % 3}" if i % 5 else None, len(t or ""), "mine") for i, t in enumerate(texts)]
    return made + [made[5], made[5], (None, texts[6], "de", "s1", 1, None), (7, "other text of a repeated id", "en", "s0", 2, None)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, DOCUMENTS)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, i % 2, 0) for i in range(12)] + [(None, 1, 0), (3, None, 0)], "doc_id long, quality int, toxic int")


def counted(df) -> collections.Counter:
    return collections.Counter(tuple(r) for r in df.collect())


def test_near_copies_match_all_pairs(documents, rows):
    prints = [near_copies.fingerprint_of(r[1]) for r in rows]
    group = list(range(len(rows)))
    for a, x in enumerate(prints):
        for b, y in enumerate(prints):
            if ((x ^ y) & (2**64 - 1)).bit_count() <= 2 and group[a] != group[b]:
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min(r[0] for r, h in zip(rows, group) if h == g and r[0] is not None) for g in group}
    expected = collections.Counter((r[0], f"{p & (2**64 - 1):016x}", least[g]) for r, p, g in zip(rows, prints, group))
    assert counted(near_copies.simhash_groups(documents)) == expected
    kept = near_copies.without_near_copies(documents)
    assert kept.columns == documents.columns
    assert kept.count() == len(set(group))


def test_crowded_buckets_give_the_same_components(spark, monkeypatch):
    draw = np.random.default_rng(1)
    prints = {int(x) for x in draw.integers(0, 2**62, 20)}
    prints |= {x ^ (1 << int(draw.integers(62))) ^ (1 << int(draw.integers(62))) for x in list(prints) for _ in range(5)}
    marked = spark.createDataFrame([(i, x) for i, x in enumerate(sorted(prints))], "doc_id long, fp long")
    pairwise = counted(near_copies.near_copy_groups(marked).select("fp", "component_id"))
    monkeypatch.setattr(near_copies, "PAIRWISE_BUCKET", 1)
    assert counted(near_copies.near_copy_groups(marked).select("fp", "component_id")) == pairwise


def test_every_pair_within_the_radius_shares_a_table():
    masks = near_copies.covering_masks(2)
    for i in range(64):
        for j in range(64):
            difference = (1 << i) | (1 << j)
            assert any(not (m & (2**64 - 1)) & difference for m in masks)


def test_repeated_passages_match_brute_force(documents, rows):
    raw = [(r[1] or "").encode() for r in rows]
    seen = collections.Counter(t[i : i + 200] for t in raw for i in range(len(t) - 199))
    expected = collections.Counter()
    for row, text in zip(rows, raw):
        gone = bytearray(len(text))
        for i in range(len(text) - 199):
            if seen[text[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        expected[row[0], bytes(b for b, g in zip(text, gone) if not g), sum(gone)] += 1
    found = repeats.without_repeats(documents).selectExpr(
        "doc_id", "coalesce(removed.kept, cast(text as binary), X'')", "coalesce(removed.n_removed, 0)")
    assert collections.Counter((r[0], bytes(r[1]), r[2]) for r in found.collect()) == expected
    unique = repeats.with_unique_text(documents)
    assert unique.columns == documents.columns and unique.count() == len(rows)


def test_quality_measures_match_plain_python(documents, rows):
    def measures(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if x.split()]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = collections.Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)

    found = quality_rules.with_measures(documents).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert counted(found) == collections.Counter((r[0], *measures(r[1])) for r in rows)


def test_binomial_tail_is_exact(spark):
    from math import comb

    cases = [(n, k) for n in (1, 50, 400) for k in (0, 1, 5, 8) if k <= n * 0.02]
    tail = quality_rules.binomial_tail
    from pyspark.sql import functions as F

    for r in spark.createDataFrame(cases, "n long, k long").select("n", "k", tail(F.col("n"), F.col("k"), 0.02).alias("p")).collect():
        assert r.p == pytest.approx(sum(comb(r.n, i) * 0.02**i * 0.98 ** (r.n - i) for i in range(r.k + 1)))


def test_few_labels_reject_nothing_beyond_the_base_rules(documents, labels):
    good = quality_rules.good_documents(documents, labels)
    assert good.columns == documents.columns
    assert {r[0] for r in good.collect()} >= set(range(12))


def test_sources_stay_within_a_block_of_their_share():
    slots = mixing.period_slots(mixing.whole_parts({"a": 5.0, "b": 1.0, None: 0.01}))
    period = sum(map(len, slots.values()))
    for own in slots.values():
        for t in range(1, period + 1):
            assert abs(sum(s < t for s in own) - t * len(own) / period) < 1


def test_sources_follow_their_exact_targets(spark):
    targets = {"large": 0.3} | {f"s{i:02}": 0.7 / 19 for i in range(19)}
    made = [(i, source, "x" * 99) for source, weight in targets.items() for i in range(round(2000 * weight))]
    documents = spark.createDataFrame(made, "doc_id long, source string, text string")
    found = mixing.interleaved(documents, targets, block_bytes=100).select("source", "turn.slot").collect()
    slots = sorted(r.slot for r in found if r.source == "large")
    assert len(slots) == 600
    assert all(abs(n - slot * 0.3) < 1 for n, slot in enumerate(slots))


def test_a_larger_corpus_has_larger_blocks_not_more(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MOST_BLOCKS", 50)
    for copies in (100, 1000):
        made = [(i, f"s{i % 3}", "x" * 99) for i in range(copies)]
        found = mixing.interleaved(spark.createDataFrame(made, "doc_id long, source string, text string"), block_bytes=100)
        turns = [r.turn for r in found.select("turn").collect()]
        assert len(turns) == copies and len({t.slot for t in turns}) <= 53
        assert all(t.release <= t.slot < t.deadline for t in turns)


def test_mixing_keeps_every_row(documents, rows):
    assert counted(mixing.in_mixed_order(documents)) == collections.Counter(rows)
    for r in mixing.interleaved(documents, {"s0": 3.0, "s1": 1.0}, block_bytes=500).select("turn.*").collect():
        assert r.release <= r.slot < r.deadline


def test_shards_are_equal_and_gapless(spark):
    made = [(i, prose(i % 300, 5 + i % 40) if i % 3 else "one text of a third of all rows") for i in range(3000)]
    placed = sharding.sharded(sharding._measured(spark.createDataFrame(made, "doc_id long, text string"))).collect()
    sizes = collections.Counter()
    slots = collections.defaultdict(list)
    for r in placed:
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert len(placed) == 3000 and max(sizes.values()) / min(sizes.values()) < 1.01
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())


def test_archives_round_trip(spark, scratch, monkeypatch):
    monkeypatch.setattr(archives, "CHUNK_BYTES", 1000)
    pages = [(1, "http://a.example/x", "<p>é" * 900), (2, None, "<p>é" * 900), (3, "u", ""), (4, "u", None), (4, "u", None), (None, "u", "z")]
    records = archives.records_of_pages(spark.createDataFrame(pages, "page_id long, url string, html string"))
    chunks = archives.read_chunks(archives.write_archives(records, scratch)).collect()
    bodies = collections.defaultdict(bytes)
    for c in sorted(chunks, key=lambda c: (c.record_id, c.chunk)):
        if c.record_type == "response":
            bodies[c.record_id] += bytes(c.data)
            assert c.payload_digest == base64.b32encode(hashlib.sha1(bodies[c.record_id]).digest()).decode()
    assert bodies["urn:page:1"].decode() == "<p>é" * 900
    kinds = collections.Counter((c.record_id, c.record_type, c.refers_to) for c in chunks if c.is_last)
    assert kinds["urn:page:2", "revisit", "urn:page:1"] == 1 and kinds["urn:page:4", "revisit", "urn:page:3"] == 2
    assert sum(kinds.values()) == len(pages)


def test_main_text_drops_frame_and_shared_lines(spark):
    page = lambda body: f"<html><head><title>t</title></head><body><nav>Menu</nav><div>Our shop</div>{body}<footer>f</footer></body>"
    made = [
        (1, "http://h.example/a/1", page("<div>First&amp;  story<br>goes on</div><div class='comments'><p>Nice</div>")),
        (2, "http://h.example/a/2", page("<article><h1>Second</h1><p>Our shop<p>is new</article>")),
        (3, None, None),
    ]
    found = {r.page_id: r.text for r in main_text.main_texts(spark.createDataFrame(made, "page_id long, url string, html string").coalesce(1)).collect()}
    assert found[2] == "Second\n\nOur shop\n\nis new" and found[3] == ""
    lines = [main_text.text_lines(p[2]) for p in made]
    assert main_text.main_text(lines[0], [lines[1]]) == "First& story goes on"


@pytest.mark.parametrize("wrapper", [
    '<body class="has-sidebar">{}</body>', '<body class="search">{}</body>', '<div class="content no-ads">{}</div>',
    '<form id="page">{}</form>', '<div class="sidebar"><article>{}</article></div>', '<form><main>{}</main></form>',
])
def test_main_text_is_found_inside_wrappers(wrapper):
    page = "<nav>Menu</nav>" + wrapper.format("<p>The story</p><p>goes on for a while</p><div class='share'>Share</div>")
    assert main_text.main_text(main_text.text_lines(page), []) == "The story\n\ngoes on for a while"


def test_near_copies_keep_their_text_and_lose_the_template(spark):
    page = lambda seed, advert: f"<div>Our shop</div><p>{prose(seed, 20)}</p><p>{prose(seed + 1, 20)}</p><div>{advert}</div><div>All rights</div>"
    made = [(i, f"http://h.example/{i}", page(10 * (i // 3), f"Advert {i}")) for i in range(6)]
    rows = spark.createDataFrame(made, "page_id long, url string, html string").coalesce(1)
    for r in main_text.main_texts(rows).collect():
        seed = 10 * (r.page_id // 3)
        assert r.text == f"{prose(seed, 20)}\n\n{prose(seed + 1, 20)}\n\nAdvert {r.page_id}"


def test_forms_and_articles_of_others_are_no_main_text():
    page = "<p>The whole story</p><form>Search</form><div class='comments'><article>Nice</article></div><aside><article>More</article></aside>"
    assert main_text.main_text(main_text.text_lines(page), []) == "The whole story"


@pytest.mark.parametrize("place_codes", [binary_search.PLACE_CODES, 20])
def test_nearest_codes_match_brute_force(spark, monkeypatch, place_codes):
    monkeypatch.setattr(binary_search, "PLACE_CODES", place_codes)
    draw = np.random.default_rng(2)
    codes = [(i, int(x)) for i, x in enumerate(draw.integers(-(2**63), 2**63 - 1, 400))] + [(500 + i, 7) for i in range(30)] + [(None, 1), (900, None)]
    # Many different codes that share their first bits.
    codes += [(1000 + i, int(x)) for i, x in enumerate(draw.integers(0, 2**20, 200))]
    df = spark.createDataFrame(codes, "id long, code long")
    found = collections.defaultdict(list)
    for r in binary_search.nearest_codes(df, df.where("id % 20 = 0"), k=5).orderBy("rank").collect():
        found[r.query_id].append((r.distance, r.id))
    whole = [(i, c) for i, c in codes if i is not None and c is not None]
    for i, c in whole:
        if i % 20 == 0:
            assert found[i] == sorted((((c ^ d) & (2**64 - 1)).bit_count(), j) for j, d in whole if j != i)[:5]


def test_line_quality_separates_held_out_documents(spark):
    made = [(i, prose(i, 40) if i % 2 else "\n".join(["BUY *** NOW $$$ !!"] * (2 + i % 5)), i % 2) for i in range(200)] + [(900, "", None), (901, None, None)]
    df = spark.createDataFrame(made, "doc_id long, text string, quality int")
    model = line_quality.trained(df, df.select("doc_id", "quality"))
    scores = {r.doc_id: r.score for r in line_quality.scored(df, model).collect()}
    assert all((scores[i] > 0.5) == bool(i % 2) for i in range(200))
    assert 0 <= scores[900] == scores[901] <= 1


def test_chances_of_lines_match_all_labellings():
    draw = np.random.default_rng(3)
    for count, stay in ((1, 0.7), (5, 1.3), (7, -0.8)):
        own = draw.normal(size=count)
        labellings = [[n >> i & 1 for i in range(count)] for n in range(1 << count)]
        weight = [np.exp(own @ np.array(x) + stay * sum(a == b for a, b in zip(x, x[1:]))) for x in labellings]
        want = np.array(weight) @ np.array(labellings) / sum(weight)
        assert np.allclose(line_quality.good_chances(own, stay), want)


def test_a_document_of_a_million_lines_takes_no_part_in_training(spark):
    made = [(i, "a plain line of text\nand one more" if i % 2 else "$$$ !!\n***", i % 2) for i in range(40)]
    few = spark.createDataFrame(made, "doc_id long, text string, quality int")
    long = spark.range(90, 96).selectExpr("id doc_id", "repeat('$ $ $\n', 1000000) text", "1 quality")
    models = [line_quality.trained(df, df.select("doc_id", "quality")) for df in (few, few.union(long))]
    assert np.allclose(models[0][0], models[1][0]) and models[0][0].any()
    short = line_quality.trained(few, few.select("doc_id", "quality"), lines=10)
    assert not short[0].any()


def test_byte_pairs_match_the_public_library():
    import tiktoken

    with open(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANK_FILE), "rb") as file:
        own = byte_pairs.BytePairs(file.read())
    other = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=own.ranks, special_tokens={})
    draw = np.random.default_rng(3)
    for size in (0, 1, 7, 60, 400):
        for _ in range(50):
            text = "".join(draw.choice(list("abcdeéñ中 \n'st*=aaaa ٠"), size))
            ids = own.encode(text)
            assert np.frombuffer(ids, "<u4").tolist() == other.encode_ordinary(text)
            assert own.decode(ids).decode() == text


def test_token_rows_follow_the_mixture_over_many_files(spark, scratch):
    import corpus_pipeline

    made = [(i, f"s{i % 3}", prose(i, 1 + i * 7 % 90)) for i in range(200)]
    documents = spark.createDataFrame(made, "doc_id long, source string, text string")
    mixed = mixing.in_mixed_order(documents).repartitionByRange(12, "doc_id").sortWithinPartitions("text")
    mixed.write.parquet(f"{scratch}/mixed")
    files = sorted(f for f in os.listdir(f"{scratch}/mixed") if f.endswith(".parquet"))
    order = [r.doc_id for f in files for r in spark.read.parquet(f"{scratch}/mixed/{f}").coalesce(1).collect()]
    read = spark.read.parquet(f"{scratch}/mixed")
    assert len(files) > 1 and [r.doc_id for r in read.collect()] != order
    tokens = corpus_pipeline.encode_tokens(spark, read, scratch)
    assert [r.doc_id for r in tokens.collect()] == order
    tokens.write.parquet(f"{scratch}/tokens")
    assert [r.doc_id for r in spark.read.parquet(f"{scratch}/tokens").orderBy("position").collect()] == order


def test_empty_tables(spark, documents, labels):
    none = documents.limit(0)
    assert near_copies.simhash_groups(none).count() == 0
    assert repeats.with_unique_text(none).count() == 0
    assert quality_rules.good_documents(none, labels.limit(0)).count() == 0
    assert mixing.in_mixed_order(none).count() == 0
    assert sharding.sharded(sharding._measured(none)).count() == 0
    assert line_quality.scored(none, line_quality.trained(none, labels)).count() == 0
    codes = spark.createDataFrame([], "id long, code long")
    assert binary_search.nearest_codes(codes, codes).count() == 0
