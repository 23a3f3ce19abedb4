"""Main text of web pages by minimum-cut labelling.

A page's visible text falls into blocks, the runs of text between block-level tags. A linear
classifier gives each block log-odds of being content, from its elements, their class names,
its length and its links. The costs of both labels become capacities to the two terminals of a
graph; edges between adjacent blocks and between blocks of one element make it cost something
to label them differently. The minimum cut is the labelling with the least total cost.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from html import unescape
from math import exp, log1p
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.batches import map_pieces

# Elements whose content is no text. Without an end tag, those mapped to True last to the end of the
# page; of the others only the tag is passed over then.
HIDDEN_TAGS = {
    "script": True, "style": True, "textarea": True,
    "noscript": False, "template": False, "title": False, "svg": False, "iframe": False, "object": False,
}
_HIDDEN_END = {tag: re.compile(rf"</{tag}\s*>", re.IGNORECASE) for tag in HIDDEN_TAGS}
# Comments, declarations and tags; quoted values may hold '>'.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"""|<(/?)([a-z][a-z0-9-]*)((?:[^<>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-z][a-z0-9-]*)([^>]*)>""",
    re.DOTALL | re.IGNORECASE,
)
_HINT = re.compile(r"""\b(class|id|role|hidden|style)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.IGNORECASE)

BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html label legend li main menu nav ol option p pre section select summary table tbody td "
    "tfoot th thead tr ul".split()
)
EMPTY_TAGS = frozenset(["hr"])
# A start tag ends an open element of these on its own, as pages often leave out end tags.
IMPLIED_END = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
BOILERPLATE_TAGS = frozenset("aside button dialog fieldset footer form label menu nav select".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising alert alertdialog banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer form gdpr login masthead menu modal nav navbar navigation newsletter notice "
    "popup promo promotion related replies reply respond search share sharing sidebar social sponsor sponsored subscribe "
    "subscription teaser toolbar widget".split()
)
# After these a class name tells what the element has around it, as in 'has-sidebar', not what it is.
LAYOUT_WORDS = frozenset("has is no not with without".split())


class Block(NamedTuple):
    text: str
    log_odds: float
    parent: int


class _Element(NamedTuple):
    tag: str
    number: int
    log_odds: float
    in_article: bool


def _names_boilerplate(value: str) -> bool:
    """Whether one of the class names or roles in `value` is that of boilerplate."""
    for name in value.split():
        for word in re.split(r"[^a-z]+", name):
            if word in LAYOUT_WORDS:
                break
            if word in BOILERPLATE_WORDS:
                return True
    return False


def _element_odds(tag: str, attributes: str, in_article: bool) -> float:
    odds = 4.0 if tag in ("article", "main") else 0.0
    if tag in BOILERPLATE_TAGS or tag == "header" and not in_article:
        odds -= 9.0
    if attributes and tag not in ("html", "body", "main"):
        for name, *values in _HINT.findall(attributes):
            value, name = "".join(values).lower(), name.lower()
            if name == "style":
                odds -= 9.0 * bool(re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value))
            elif name == "hidden" or _names_boilerplate(value):
                odds -= 9.0
    return odds


def page_blocks(html: str) -> list[Block]:
    """The blocks of visible text in page order, white space turned into single spaces."""
    blocks: list[Block] = []
    stack = [_Element("", 0, 0.0, False)]
    parts: list[str] = []
    linked, link_from, elements, last = 0, None, 0, 0
    open_tags: Counter[str] = Counter()
    unended: set[str] = set()

    def flush() -> None:
        nonlocal linked, link_from
        raw = "".join(parts)
        if link_from is not None:
            linked, link_from = linked + len(raw) - link_from, 0
        text = " ".join(unescape(raw).split())
        if text:
            top = stack[-1]
            own = -0.5 + min(len(text) / 50, 4.0) - 4.0 * min(1.0, linked / len(raw)) + (top.tag in ("p", "h1", "h2", "h3"))
            blocks.append(Block(text, top.log_odds + own, top.number))
        parts.clear()
        linked = 0

    def leave() -> str:
        tag = stack.pop().tag
        open_tags[tag] -= 1
        return tag

    while m := _MARKUP.search(html, last):
        if m.start() > last:
            parts.append(html[last : m.start()])
        last = m.end()
        tag = (m[2] or m[5] or "").lower()
        closing = bool(m[1] or m[4])
        if tag in HIDDEN_TAGS and not closing:
            # A missing end tag is looked for once.
            end = None if tag in unended or tag == "svg" and m[0].endswith("/>") else _HIDDEN_END[tag].search(html, last)
            if end:
                last = end.end()
            elif HIDDEN_TAGS[tag]:
                last = len(html)
            elif not m[0].endswith("/>"):
                unended.add(tag)
            continue
        if tag == "br":
            parts.append(" ")
        elif tag == "a":
            size = sum(map(len, parts))
            if link_from is not None:
                linked += size - link_from
            link_from = None if closing else size
        elif tag in BLOCK_TAGS:
            flush()
            if closing:
                if open_tags[tag]:
                    while leave() != tag:
                        pass
                continue
            ends = IMPLIED_END.get(tag, ())
            while stack[-1].tag == "p" or stack[-1].tag in ends:
                leave()
            if tag not in EMPTY_TAGS:
                elements += 1
                open_tags[tag] += 1
                top = stack[-1]
                odds = top.log_odds + _element_odds(tag, m[3] or m[6] or "", top.in_article)
                stack.append(_Element(tag, elements, odds, top.in_article or tag in ("article", "main")))
    parts.append(html[last:])
    flush()
    return blocks


def _cost(log_odds: float) -> float:
    """The negative logarithm of the probability that goes with -log_odds."""
    return log_odds if log_odds > 30 else log1p(exp(log_odds)) if log_odds > -30 else 0.0


def minimum_cut(lost: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes are on the source's side of a minimum cut.

    lost[i] is the capacity from the source to node i less that from i to the sink; edges have
    one capacity both ways. Augments along shortest paths, all of one length at a time.
    """
    n = len(lost)
    source, sink = n, n + 1
    graph: list[list[int]] = [[] for _ in range(n + 2)]
    to: list[int] = []
    room: list[float] = []
    for a, b, there, back in [(source, i, c, 0.0) if c > 0 else (i, sink, -c, 0.0) for i, c in enumerate(lost)] + [(a, b, c, c) for a, b, c in edges]:
        graph[a].append(len(to))
        graph[b].append(len(to) + 1)
        to += (b, a)
        room += (there, back)
    while True:
        level = {source: 0}
        queue = deque([source])
        while queue:
            for e in graph[a := queue.popleft()]:
                if room[e] > 1e-9 and to[e] not in level:
                    level[to[e]] = level[a] + 1
                    queue.append(to[e])
        if sink not in level:
            return [i in level for i in range(n)]
        at = [0] * (n + 2)
        path: list[int] = []
        node = source
        while True:
            if node == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                path, node = [], source
            while at[node] < len(graph[node]):
                e = graph[node][at[node]]
                if room[e] > 1e-9 and level.get(to[e]) == level[node] + 1:
                    break
                at[node] += 1
            else:
                if node == source:
                    break
                node = to[path.pop() ^ 1]
                at[node] += 1
                continue
            path.append(e)
            node = to[e]


def label_blocks(blocks: list[Block]) -> list[bool]:
    """Which blocks are content."""
    lost = [_cost(b.log_odds) - _cost(-b.log_odds) for b in blocks]
    edges, siblings = [], {}
    for i, block in enumerate(blocks):
        if i:
            edges.append((i - 1, i, 1.0 if abs(block.parent - blocks[i - 1].parent) < 2 else 0.5))
        if siblings.get(block.parent, i - 1) < i - 1:
            edges.append((siblings[block.parent], i, 0.5))
        siblings[block.parent] = i
    # A block whose own costs outweigh all its edges keeps its label in every minimum cut.
    bound = [0.0] * len(blocks)
    for a, b, c in edges:
        bound[a] += c
        bound[b] += c
    label = [x > 0 if abs(x) > most else None for x, most in zip(lost, bound)]
    open_ = [i for i, x in enumerate(label) if x is None]
    if open_:
        place = {i: k for k, i in enumerate(open_)}
        rest = []
        for a, b, c in edges:
            if a in place and b in place:
                rest.append((place[a], place[b], c))
            elif a in place or b in place:
                i, fixed = (a, label[b]) if a in place else (b, label[a])
                lost[i] += c if fixed else -c
        for i, content in zip(open_, minimum_cut([lost[i] for i in open_], rest)):
            label[i] = content
    return label


def main_text(html: str | None) -> str:
    blocks = page_blocks(html or "")
    return "\n".join(b.text for b, content in zip(blocks, label_blocks(blocks)) if content)


def _texts(extract):
    def work(piece: pa.RecordBatch) -> pa.RecordBatch:
        texts = pa.array([extract(h) for h in piece.column("html").to_pylist()], pa.string())
        return pa.RecordBatch.from_arrays([piece.column("page_id"), piece.column("url"), texts], ["page_id", "url", "text"])

    return work


def extract_pages(pages: DataFrame, extract=main_text) -> DataFrame:
    """(page_id, url, text, n_chars) of each row of `pages` (page_id, url, html).

    `text` has the content blocks, one per line, and is empty for null, empty and text-free
    pages. Pages are read whole; repeated rows are each extracted; other columns are ignored.
    """
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
    found = map_pieces(rows, _texts(extract), "page_id bigint, url string, text string", text="html")
    return found.withColumn("n_chars", F.length("text").cast("bigint"))
