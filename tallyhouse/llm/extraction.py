"""The main text of web pages, separated from boilerplate by a minimum cut over text blocks."""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_PAGES = 2_000
"""About so many different pages are used to learn what content looks like."""
SAMPLE_BLOCKS = 200
"""Labelled blocks that each of them adds at most."""
NEXT_WEIGHT = 0.2
"""What it costs to separate a block from the next one."""
PARENT_WEIGHT = 0.8
"""What it costs to separate a block from the previous one with the same parent."""

_TOKEN = re.compile(r"""<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/<>]*+)((?:"[^"]*"|'[^']*'|[^'"<>])*+)>|<[!?][^<>]*+>""", re.DOTALL)
_SILENT = {x: re.compile(rf"</{x}\s*>", re.IGNORECASE) for x in ("script", "style", "noscript", "template", "textarea", "select", "svg", "iframe", "object", "title", "math", "canvas", "button")}
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_LEAVES = frozenset("p h1 h2 h3 h4 h5 h6 li td th dt dd pre blockquote figcaption caption".split())
"""Elements that are blocks of the element around them."""
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_SPACED = frozenset("br hr img".split())
_MAIN_TAGS = frozenset("article main".split())
_OTHER_TAGS = frozenset("nav header footer aside form menu dialog".split())
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_NAMING = frozenset("class id role itemprop".split())
_MAIN_NAMES = frozenset("article articlebody content main post entry story body".split())
_OTHER_NAMES = frozenset(
    """ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu breadcrumb breadcrumbs header footer
    sidebar aside widget cookie cookies consent notice popup modal related recommended recommendations share sharing social newsletter subscribe signup login
    search form pagination pager tags legal copyright contentinfo complementary""".split()
)
_READER_NAMES = frozenset("comment comments disqus reply replies".split())
_MODIFIERS = frozenset("has with without no not is".split())
"""A name with one of these, such as has-sidebar, tells how an element looks, not what it is."""
_HIDDEN_STYLE = re.compile(r"(?:^|;)\s*display\s*:\s*none", re.IGNORECASE)
_OUT, _ASIDE, _UNKNOWN, _MAIN = -2, -1, 0, 1
"""What surrounds a block: hidden or written by readers, something beside the content, unknown, or the content."""


class Block(NamedTuple):
    text: str
    parent: int
    hint: int
    """_MAIN inside an element that names content, _ASIDE or _OUT inside one that names something else, else _UNKNOWN."""
    linked: int
    """Characters in links."""


def page_blocks(html: str) -> list[Block]:
    """The text blocks of a page in order, without scripts, styles, forms' fields and hidden elements."""
    blocks: list[Block] = []
    open_tags: list[tuple[str, int, int]] = [("", 0, 0)]  # name, number, hint
    parts: list[str] = []
    linked = in_link = number = 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            hint = next(x[2] for x in reversed(open_tags) if x[0] not in _INLINE)
            parent = next(x[1] for x in reversed(open_tags) if x[0] not in _INLINE and x[0] not in _LEAVES)
            blocks.append(Block(text, parent, hint, linked))
        parts.clear()
        linked = 0

    at = 0
    while at < len(html):
        found = _TOKEN.search(html, at)
        text = html[at : found.start() if found else len(html)]
        if text:
            plain = unescape(text)
            parts.append(plain)
            linked += len(plain) if in_link else 0
        if not found:
            break
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if tag in _SILENT and not found[1]:
            if not found[3].endswith("/"):
                close = _SILENT[tag].search(html, at)
                at = close.end() if close else len(html)
            continue
        if tag == "a":
            in_link = 0 if found[1] else 1
        if tag in _SPACED:
            parts.append(" ")
        if tag in _EMPTY:
            continue
        if tag not in _INLINE:
            end_block()
        if found[1]:
            depth = next((i for i in range(len(open_tags) - 1, 0, -1) if open_tags[i][0] == tag), 0)
            if depth:
                del open_tags[depth:]
            continue
        if tag in ("p", "li", "td", "th", "tr", "dt", "dd", "option") and open_tags[-1][0] == tag:
            open_tags.pop()
        number += 1
        open_tags.append((tag, number, _hint(tag, found[3], open_tags[-1][2])))
    end_block()
    return blocks


def _hint(tag: str, attributes: str, around: int) -> int:
    """What an element is, given what surrounds it.

    A main element counts even inside a form or a sidebar, but not what is hidden
    or written by readers, whose comments are often article elements too.
    """
    given = {found[1].lower(): found[2] or found[3] or found[4] or "" for found in _ATTRIBUTE.finditer(attributes)}
    if around == _OUT or given.get("hidden", "false").lower() != "false" or given.get("aria-hidden", "").lower() == "true" or _HIDDEN_STYLE.search(given.get("style", "")):
        return _OUT
    names: set[str] = set()
    for name in " ".join(value for key, value in given.items() if key in _NAMING).lower().split():
        parts = set(re.split("[-_:]+", name))
        names |= set() if parts & _MODIFIERS else parts
    if tag not in ("html", "body") and names & _READER_NAMES:
        return _OUT
    if tag in _MAIN_TAGS:
        return _MAIN
    if tag in _OTHER_TAGS or around == _ASIDE or tag not in ("html", "body") and names & _OTHER_NAMES:
        return _ASIDE
    return _MAIN if names & _MAIN_NAMES else around


def block_features(blocks: list[Block]) -> np.ndarray:
    rows = []
    for block in blocks:
        size = len(block.text)
        words = block.text.count(" ") + 1
        rows.append((1.0, block.hint > 0, block.hint < 0, min(words, 60) / 20, min(1.0, block.linked / size), block.text[-1] in ".!?\"'”»", "©" in block.text or "|" in block.text))
    return np.array(rows, float).reshape(-1, 7)


def learn_costs(pages: DataFrame, html_column: str = "html") -> np.ndarray:
    """Learn weights that tell content from boilerplate by logistic regression.

    Blocks inside elements whose names say what they are serve as examples. Half
    of them hide that name, so that blocks without one are judged by their text.
    About SAMPLE_PAGES different pages, chosen by a hash, are used, and up to
    SAMPLE_BLOCKS blocks of each; with no examples of both kinds, the element names
    alone decide.
    """
    found = _labelled_features(pages, html_column).toArrow()
    known = found.column("main").to_numpy()
    fallback = np.array([0.0, 4, -4, 0.5, -1, 0.5, -0.5])
    if not known.any() or known.all():
        return fallback
    features = np.stack(found.column("features").to_numpy())
    features[::2, 1:3] = 0
    weight = np.where(known, 0.5 / known.mean(), 0.5 / (1 - known.mean()))
    weights = np.zeros(features.shape[1])
    for _ in range(25):
        likely = 1 / (1 + np.exp(-(features @ weights).clip(-30, 30)))
        slope = features.T @ (weight * (known - likely)) / len(known) - 1e-3 * weights
        bend = (features * (weight * likely * (1 - likely))[:, None]).T @ features / len(known) + 1e-3 * np.eye(len(weights))
        weights += np.linalg.solve(bend, slope)
    return weights


def _labelled_features(pages: DataFrame, html_column: str) -> DataFrame:
    """Features of blocks that an element names, from a sample of the pages, read where they are stored."""
    share = SAMPLE_PAGES / max(SAMPLE_PAGES, pages.count())
    page = F.xxhash64(html_column)
    sample = pages.select(page.alias("page"), F.col(html_column).alias("html")).filter(F.col("html").isNotNull() & (F.pmod(F.xxhash64(page), F.lit(1 << 30)) < int(share * (1 << 30))))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = set()
        for batch in batches:
            for name, html in zip(*batch.columns, strict=True):
                if name in done:
                    continue
                done.add(name)
                blocks = [b for b in page_blocks(html.as_py()) if b.hint][:SAMPLE_BLOCKS]
                columns = [pa.array([name.as_py()] * len(blocks)), pa.array(range(len(blocks))), pa.array([b.hint > 0 for b in blocks], pa.bool_())]
                yield pa.RecordBatch.from_arrays([x.cast(k) for x, k in zip(columns, (pa.int64(), pa.int64(), pa.bool_()))] + [pa.array(list(block_features(blocks)), pa.list_(pa.float64()))], ["page", "place", "main", "features"])

    found = sample.mapInArrow(features, "page long, place long, main boolean, features array<double>")
    return found.dropDuplicates(["page", "place"]).orderBy("page", "place").select("main", "features")


def content_blocks(blocks: list[Block], weights: np.ndarray) -> list[bool]:
    """Which blocks are content: the labelling with the least total cost, by a minimum cut.

    A block costs its log-odds if it gets the less likely label. Neighbours cost
    NEXT_WEIGHT if they get different ones, and so do a block and the previous one
    with the same parent PARENT_WEIGHT, also where an advert stands between them.
    """
    excess = (block_features(blocks) @ weights).clip(-8, 8).tolist() if blocks else []
    edges, last = [(i, i + 1, NEXT_WEIGHT) for i in range(len(blocks) - 1)], {}
    for i, block in enumerate(blocks):
        if block.parent in last:
            edges.append((last[block.parent], i, PARENT_WEIGHT))
        last[block.parent] = i
    return minimum_cut(excess, edges)


def minimum_cut(excess: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source when a maximum flow has filled the cheapest cut.

    A positive excess is the capacity from the source, a negative one that to the
    sink. Edges carry their capacity both ways.
    """
    left = list(excess)
    room: list[dict[int, float]] = [{} for _ in left]
    for a, b, capacity in edges:
        room[a][b] = room[a].get(b, 0.0) + capacity
        room[b][a] = room[b].get(a, 0.0) + capacity
    # Nodes that a source with capacity left reaches, but no sink with any: later flow never leads out of them.
    settled: set[int] = set()
    for source in range(len(left)):
        while left[source] > 1e-9 and source not in settled:
            before, queue, end = {source: source}, deque([source]), None
            while queue and end is None:
                node = queue.popleft()
                for other, capacity in room[node].items():
                    if capacity > 1e-9 and other not in before and other not in settled:
                        before[other] = node
                        if left[other] < -1e-9:
                            end = other
                            break
                        queue.append(other)
            if end is None:
                settled |= before.keys()
                break
            path = [end]
            while path[-1] != source:
                path.append(before[path[-1]])
            steps = list(zip(path[1:], path))
            flow = min(left[source], -left[end], *(room[a][b] for a, b in steps))
            left[source] -= flow
            left[end] += flow
            for a, b in steps:
                room[a][b] -= flow
                room[b][a] += flow
    return [i in settled for i in range(len(left))]


def main_text(html: str | None, weights: np.ndarray) -> str:
    """The blocks of content in page order, joined by spaces; empty if there are none."""
    blocks = page_blocks(html or "")
    return " ".join(b.text for b, keep in zip(blocks, content_blocks(blocks, weights)) if keep)


def with_main_text(pages: DataFrame, weights: np.ndarray, html_column: str = "html") -> DataFrame:
    """Replace a column of whole pages by text, their main text. Null pages give empty text; other columns stay."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(x.as_py(), weights) for x in batch.column(batch.num_columns - 1)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], names)

    others = pages.drop(html_column, "text")
    names = [*others.columns, "text"]
    sources = pages.select(*others.columns, F.col(html_column).alias("text"))
    return sources.mapInArrow(extract, sources.schema)
