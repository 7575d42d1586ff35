"""The main text of web pages, found by comparing each page with its nearest neighbours by URL.

Pages of one host share a template.  Pages are sorted by host and URL path, the
text lines of each page are aligned with those of the nearest pages before and
after it by their longest common subsequence, and shared lines are deleted.
Copies and near copies of a page are passed over, since they share its main text
as well.  Where markup already
tells what a line is, it decides: an article keeps lines that another page
repeats, and menus, notices or comments go even if no other page has them.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_right
from collections import Counter, deque
from collections.abc import Iterable, Iterator, Set
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalog_docs.workspace import staged

#: Elements whose content is never text of the page.
HIDDEN = {"script", "style", "noscript", "template", "head", "iframe", "object", "svg", "select", "button", "textarea"}
#: Elements that hold a page's frame.
FRAME = {"nav", "header", "footer", "aside", "form", "menu", "dialog"}
#: Elements that hold its main text.
MAIN = {"article", "main"}
#: Names in class, id or role that mark parts of the frame.
FRAME_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "complementary", "contentinfo", "consent", "cookie", "cookies", "disqus", "footer", "menu", "nav", "navbar",
    "navigation", "newsletter", "notice", "popup", "promo", "related", "replies", "search", "share", "sharing", "sidebar",
    "social", "sponsor", "sponsored", "subscribe", "widget",
}
#: What readers or other pages say: an article in it is not the page's own.
ASIDE = {"aside", "comment", "comments", "disqus", "related", "replies", "reply"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
    "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that may be left open; they never hold a frame of their own.
LOOSE = {"p", "li", "dt", "dd", "tr", "td", "th", "tbody", "thead", "tfoot", "option", "body", "html"}

#: (zone, text) of the blocks of a page.
Lines = list[tuple[str, str]]

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?][^>]*>""", re.S)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[a-z]+")

#: Pages that share more than this part of their text are near copies.
NEAR_COPY = 2 / 3
#: Lines on at least this many pages around a page, and on half of them, belong to the host's template ...
TEMPLATE_PAGES = 4
#: ... and say nothing about copies if what is left is at least this part of both pages.
LEAST_STORY = 0.1
#: Pages on either side among which the nearest one with other content is looked for.
NEIGHBOURS = 8
#: Sampled pages for each range.
SAMPLES = 20
#: Rows handed back at a time.
BATCH_ROWS = 1000

OPEN, KEPT, DROPPED = "open", "kept", "dropped"
#: Inside a form, which may be a search box or hold the whole page, and inside what no article can undo.
FORM, CLOSED = "form", "closed"


def _zone(tag: str, attributes: str, outer: str) -> str:
    """What holds for the text of an element: decided by itself, else by what it is in.

    Main text can lie inside an element that is named like a part of the frame.
    """
    named = {n for m in _NAMED.finditer(attributes) for n in "".join(filter(None, m.groups())).lower().split()} if attributes else set()
    if tag in MAIN:
        if outer == CLOSED and tag != "main":
            return CLOSED
        return CLOSED if {w for n in named for w in _WORD.findall(n)} & {"comment", "comments", "reply", "replies"} else KEPT
    if outer == CLOSED or tag in ASIDE or named & ASIDE:
        return CLOSED
    # The names of a body tell what kind of page it is.
    if outer == DROPPED or tag in ("html", "body"):
        return outer
    if tag in FRAME - {"form"} and not (tag == "header" and outer == KEPT) or named & FRAME_NAMES:
        return DROPPED
    return FORM if tag == "form" else outer


def text_lines(page: str | None) -> list[tuple[str, str]]:
    """(zone, text) of each block of a page, with single spaces and without empty blocks."""
    page = page or ""
    lines: list[tuple[str, str]] = []
    held: list[str] = []
    stack: list[tuple[str, str]] = []
    zone, at = OPEN, 0

    def end_line() -> None:
        if held:
            text = " ".join(html.unescape("".join(held)).split())
            held.clear()
            if text:
                lines.append((zone, text))

    while found := _MARKUP.search(page, at):
        held.append(page[at : found.start()])
        at = found.end()
        closing, tag, attributes = found.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag in HIDDEN and not closing:
            if not attributes.endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
                at = end.end() if end else len(page) if tag != "head" else at
            continue
        if tag == "br":
            held.append(" ")
        if tag not in INLINE:
            end_line()
        if tag in VOID or tag in LOOSE and not attributes.strip():
            continue
        if not closing:
            inner = _zone(tag, attributes, zone)
            if tag in INLINE and inner == zone or attributes.endswith("/"):
                continue
            end_line()
            stack.append((tag, zone))
            zone = inner
        elif any(t == tag for t, _ in stack):
            end_line()
            while stack:
                name, zone = stack.pop()
                if name == tag:
                    break
    held.append(page[at:])
    end_line()
    # A form with most of the text is wrapped around the page; any other is part of the frame.
    in_forms = sum(len(text) for z, text in lines if z == FORM)
    form = OPEN if in_forms > sum(len(text) for z, text in lines if z in (OPEN, KEPT)) else DROPPED
    settled = {FORM: form, CLOSED: DROPPED}
    return [(settled.get(z, z), text) for z, text in lines]


def _prefix_lengths(first: list[str], second: list[str]) -> np.ndarray:
    """For each start of ``first``, how long a common subsequence it has with ``second``.

    A row of the usual table is kept as the bits of one integer.
    """
    places: dict[str, int] = {}
    for i, line in enumerate(first):
        places[line] = places.get(line, 0) | 1 << i
    full = (1 << len(first)) - 1
    row = full
    for line in second:
        both = row & places.get(line, 0)
        row = ((row + both) | (row - both)) & full
    bits = np.frombuffer((row ^ full).to_bytes(len(first) // 8 + 1, "little"), dtype=np.uint8)
    return np.concatenate(([0], np.cumsum(np.unpackbits(bits, bitorder="little")[: len(first)], dtype=np.int64)))


def shared_lines(first: list[str], second: list[str]) -> set[int]:
    """Places in ``first`` of a longest common subsequence with ``second``.

    ``second`` is halved again and again, and the best cut of ``first`` is found
    for each half, so memory stays in proportion to the lines.
    """
    both = set(first) & set(second)
    places = [i for i, line in enumerate(first) if line in both]
    first, second = [first[i] for i in places], [line for line in second if line in both]
    shared: set[int] = set()
    waiting = [(0, len(first), 0, len(second))]
    while waiting:
        a, a_end, b, b_end = waiting.pop()
        while a < a_end and b < b_end and first[a] == second[b]:
            shared.add(places[a])
            a, b = a + 1, b + 1
        if a == a_end or b == b_end:
            continue
        if b_end - b == 1:
            found = next((i for i in range(a, a_end) if first[i] == second[b]), None)
            shared |= set() if found is None else {places[found]}
            continue
        half = (b + b_end) // 2
        before = _prefix_lengths(first[a:a_end], second[b:half])
        after = _prefix_lengths(first[a:a_end][::-1], second[half:b_end][::-1])[::-1]
        cut = a + int((before + after).argmax())
        waiting += [(a, cut, b, half), (cut, a_end, half, b_end)]
    return shared


def near_copies(first: Lines, second: Lines, template: Set[str] = frozenset()) -> bool:
    """Whether two pages share most of their text, frames left out.

    Text of the host's ``template`` proves nothing, unless it is nearly all there is.
    """
    if first == second:
        return True
    pages = [Counter(text for zone, text in lines if zone != DROPPED) for lines in (first, second)]
    size = lambda lines: sum(len(text) * n for text, n in lines.items())
    whole = max(map(size, pages))
    own = [Counter({text: n for text, n in lines.items() if text not in template}) for lines in pages]
    if template and min(map(size, own)) >= LEAST_STORY * whole:
        pages, whole = own, max(map(size, own))
    return size(pages[0] & pages[1]) > NEAR_COPY * whole


def main_text(lines: Lines, neighbours: Iterable[Lines], template: Set[str] = frozenset()) -> str:
    """The lines that stay, joined by two line ends.

    A neighbour that is a near copy says nothing about the template.
    """
    shared: set[int] = set()
    own = [text for _, text in lines]
    for other in neighbours:
        if not near_copies(lines, other, template):
            shared |= shared_lines(own, [text for _, text in other])
    return "\n\n".join(text for i, (zone, text) in enumerate(lines) if zone == KEPT or zone == OPEN and i not in shared)


@dataclass
class Page:
    """A page among its neighbours; only its ``own`` range returns it."""

    page_id: int | None
    url: str | None
    host: str
    own: bool
    lines: Lines


def _texts(pages: Iterable[Page]) -> Iterator[tuple]:
    """(page_id, url, text) of sorted pages, each compared with at most ``NEIGHBOURS`` pages on either side."""
    held: deque[Page] = deque()
    on_pages: Counter[str] = Counter()
    at, host = 0, None

    def finish() -> Iterator[tuple]:
        nonlocal at
        page = held[at]
        if page.own:
            wanted = max(TEMPLATE_PAGES, len(held) / 2)
            template = {text for _, text in page.lines if on_pages[text] >= wanted}
            # The nearest page with other content on either side is compared.
            sides = [] if all(zone != OPEN for zone, _ in page.lines) else [range(at - 1, -1, -1), range(at + 1, len(held))]
            nearest = [next((held[i].lines for i in side if not near_copies(page.lines, held[i].lines, template)), page.lines) for side in sides]
            yield page.page_id, page.url, main_text(page.lines, nearest, template)
        at += 1
        if at > NEIGHBOURS:
            on_pages.subtract({text for _, text in held.popleft().lines})
            at -= 1

    for page in pages:
        if page.host != host:
            while at < len(held):
                yield from finish()
            held.clear()
            on_pages.clear()
            at, host = 0, page.host
        held.append(page)
        on_pages.update({text for _, text in page.lines})
        if len(held) - at > NEIGHBOURS:
            yield from finish()
    while at < len(held):
        yield from finish()


def _pages(frames: Iterable[pd.DataFrame]) -> Iterator[Page]:
    for frame in frames:
        ids = frame["page_id"].astype("Int64")
        for page_id, row in zip(ids, frame[["url", "host", "own", "html", "range"]].itertuples(index=False)):
            yield Page(page_id, row.url, f"{row.range} {row.host}", row.own, text_lines(row.html))


def _extract(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = _texts(_pages(frames))
    while batch := list(islice(rows, BATCH_ROWS)):
        yield pd.DataFrame(batch, columns=["page_id", "url", "text"]).astype({"page_id": "Int64"})


def _borders(places: DataFrame, ranges: int) -> list[tuple]:
    """At most ``ranges - 1`` sorted places that cut the pages into ranges of about equal size; long paths are cut."""
    wanted = SAMPLES * ranges
    sample = places.orderBy(F.xxhash64("host", "path", "place")).limit(wanted)
    found = sorted(map(tuple, sample.select("host", F.substring("path", 1, 200), "place").collect()))
    return sorted({found[len(found) * i // ranges] for i in range(1, ranges)}) if found else []


def _beside_ranges(placed: DataFrame) -> list[tuple]:
    """(host, path, place, range) of the pages that a neighbouring range must see: ``NEIGHBOURS`` on either side of each border."""
    key = ["host", "path", "place"]
    edges: set[tuple] = set()
    for order in ([F.asc(c) for c in key], [F.desc(c) for c in key]):
        nth = F.row_number().over(Window.partitionBy("range").orderBy(*order))
        edges |= {tuple(r) for r in placed.select("range", *key, nth.alias("nth")).where(F.col("nth") <= NEIGHBOURS).select("range", *key).collect()}
    ordered = sorted(edges)
    found = []
    for number in sorted({e[0] for e in ordered}):
        first = next(i for i, e in enumerate(ordered) if e[0] == number)
        last = next((i for i, e in enumerate(ordered) if e[0] > number), len(ordered))
        found += [(*e[1:], number) for e in ordered[max(0, first - NEIGHBOURS) : first] + ordered[last : last + NEIGHBOURS]]
    return found


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every row of ``pages``.

    Pages are dealt out in ranges of host, path and page_id, so a large host
    takes many tasks, and each range also reads the pages just outside it.  How
    many ranges there are does not change any text.  A null html or url counts
    as empty, and repeated rows are copies of each other.
    """
    spark = pages.sparkSession
    address = r"^(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#]*@)?([^/?#]*)([^?#]*)"
    url = F.coalesce("url", F.lit(""))
    rows = pages.select(
        "page_id", "url", F.lower(F.regexp_extract(url, address, 1)).alias("host"), F.regexp_extract(url, address, 2).alias("path"),
        F.coalesce("page_id", F.lit(-(2**63))).alias("place"), "html")
    key = ["host", "path", "place"]
    borders = _borders(rows.select(*key), int(spark.conf.get("spark.sql.shuffle.partitions")))

    @F.pandas_udf("int")
    def range_of(host: pd.Series, path: pd.Series, place: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(borders, x) for x in zip(host, path, place)], dtype="int32")

    placed = rows.withColumn("range", range_of(*key))
    beside = staged(spark.createDataFrame(_beside_ranges(placed.select("range", *key)), "host string, path string, place long, range int").distinct(), "pages-beside")
    seen = rows.join(F.broadcast(beside), key).withColumn("own", F.lit(False))
    order = ["range", *key]
    return (
        placed.withColumn("own", F.lit(True)).unionByName(seen).repartition("range").sortWithinPartitions(*order, "url", "html")
        .mapInPandas(_extract, "page_id long, url string, text string")
    )


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    found = main_texts(spark.read.parquet(f"{sf_dir}/pages.parquet"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
