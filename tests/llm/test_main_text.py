"""Main text by comparison of neighbouring pages; all pages are made up for the tests."""

import random
import re

import pytest

from catalog_docs.llm import main_text

SCHEMA = "page_id long, url string, html string"


def _common(a, b):
    rows = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            rows[i + 1][j + 1] = rows[i][j] + 1 if x == y else max(rows[i][j + 1], rows[i + 1][j])
    return rows[-1][-1]


def test_shared_lines_are_a_longest_common_subsequence():
    pick = random.Random(5)
    for _ in range(300):
        a, b = ([pick.choice("abcdef") for _ in range(pick.randrange(14))] for _ in range(2))
        found = [a[i] for i in sorted(main_text.shared_lines(a, b))]
        assert len(found) == _common(a, b)
        rest = iter(b)
        assert all(line in rest for line in found)


def test_pages_of_many_lines_need_little_memory():
    import tracemalloc

    pick = random.Random(6)
    a, b = ([str(pick.randrange(3000)) for _ in range(20_000)] for _ in range(2))
    tracemalloc.start()
    assert main_text.shared_lines(a, b)
    assert tracemalloc.get_traced_memory()[1] < 60 << 20
    tracemalloc.stop()


def _site(count):
    """Pages without marked parts: a template longer than each story."""
    word = random.Random(8)
    line = lambda n: " ".join(f"w{word.randrange(10**6)}" for _ in range(n))
    header, footer = [line(12) for _ in range(10)], [line(9) for _ in range(4)]
    stories = [[line(20), line(15)] for _ in range(count)]
    pages = [(i, f"http://host.example/news/{i:04}", "".join(f"<p>{x}</p>" for x in [*header, *s, *footer])) for i, s in enumerate(stories)]
    return pages, {i: "\n\n".join(s) for i, s in enumerate(stories)}


@pytest.mark.parametrize("ranges", ["1", "8", "60"])
def test_texts_do_not_depend_on_the_number_of_ranges(spark, ranges):
    pages, stories = _site(60)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    try:
        found = {r.page_id: r.text for r in main_text.main_texts(spark.createDataFrame(pages + pages[7:8], SCHEMA)).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found == stories


def test_no_pages_and_very_long_ones(spark):
    assert main_text.main_texts(spark.createDataFrame([], SCHEMA)).isEmpty()
    long = [(i, f"http://h.example/{i}", "<p>top</p>" + "".join(f"<p>{i} {n}</p>" for n in range(30_000))) for i in range(3)]
    found = {r.page_id: r.text for r in main_text.main_texts(spark.createDataFrame(long, SCHEMA)).collect()}
    assert found[1].startswith("1 0\n\n1 1\n\n") and found[1].endswith("1 29999")


def test_most_articles_are_found_without_markup_that_names_them(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet").collect()
    plain = [(p.page_id, p.url, re.sub(r"<(/?)(?:article|main)\b[^>]*>", r"<\1div>", p.html or "")) for p in pages]
    marked = {r.page_id: r.text for r in main_text.main_texts(spark.createDataFrame([(p.page_id, p.url, p.html) for p in pages], SCHEMA)).collect()}
    found = {r.page_id: r.text for r in main_text.main_texts(spark.createDataFrame(plain, SCHEMA)).collect()}
    same = sum(found[i] == text for i, text in marked.items())
    assert same >= 0.9 * len(marked)
