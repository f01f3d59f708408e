"""Main text of web pages by minimum cut.

Every block of text on a page is the node of a graph.  A logistic model turns a block's make-up (links, length,
punctuation, headings) into the cost of calling it content or boilerplate; telling names of its containers and calls
to buy or subscribe add to that.  These costs are the capacities of the block's edges to the two terminals.
Neighbours on the page and blocks with a common container are joined by edges that cost something to cut.  The
minimum cut is the cheapest labelling: a short line amid an article stays with it, an advert's paragraph does not, and
a misleading name is overruled by a block's text and neighbours.

A container that holds nearly all of a page's text, such as a form around the whole body, says nothing by its name.

The model is fitted on at most max_pages pages and max_blocks blocks of each, where containers with telling names
label their blocks; pages without such names are then judged by their text.

Nulls: a null page has the empty text.  Repeated rows each get a row.  An empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import defaultdict, deque
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import read_table, sample_texts

TOKEN = re.compile(r"<!--.*?(?:-->|$)|<(script|style|noscript|template|title|textarea|svg|iframe|select)\b.*?(?:</\1\s*>|$)"
                   r"|<(/?)([a-z][a-z0-9]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S | re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

BLOCKS = frozenset("address article aside blockquote body button caption dd details dialog div dl dt fieldset figcaption figure "
                   "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody "
                   "td tfoot th thead tr ul".split())
#: Start tags that end an open element of these names, up to the nearest list or table.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
        "p": {"p"}}
EMPTY = frozenset("br hr img input meta link source wbr area base col embed track".split())

CONTENT_TAGS = frozenset(["article", "main"])
OTHER_TAGS = frozenset("nav footer aside header form menu button dialog fieldset".split())
OTHER_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|menu|modal|nav\w*|newsletter|"
    r"notice|popup|promo\w*|related|replies|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
CONTENT_NAMES = re.compile(r"(?:^|[\s_-])(?:article|content|entry|main|post|story)(?:$|[\s_-])", re.I)

#: What adverts and notices ask of their readers.
CALLS = re.compile(r"\b(?:buy|order|shop|call|subscribe|register|sign up|click|download) (?:it |them )?(?:now|here|today|online)\b|\bfree (?:shipping|delivery|"
                   r"trial)\b|\b\d+ ?% off\b|\bspecial offer\b|\bsponsored\b|\badvertisement\b|\bpromo(?:tional)? code\b|\bthis offer\b", re.I)

#: Costs of parting two blocks, the most that make-up can cost, and what a telling name and a call cost.
NEIGHBOURS, SAME_CONTAINER, MOST_BY_TEXT, BY_NAME, BY_CALL = 0.5, 0.5, 3.0, 4.5, 2.5
#: What it costs to part a heading from the block after it.
HEADING = 3.0
#: Containers with more of a page's text than this are no part of it but the page.
WHOLE_PAGE = 0.75
N_FEATURES = 8


class Block(NamedTuple):
    """A block's text, the characters inside links, its tag and container, and what names say (1, -1 or 0)."""

    text: str
    linked: int
    tag: str
    container: int
    mark: int


class Element(NamedTuple):
    tag: str
    parent: int
    mark: int


def mark_of(tag: str, attributes: str) -> int:
    """What an element's tag and names say of its text."""
    if tag in OTHER_TAGS:
        return -1
    names = " ".join("".join(m) for m in NAMES.findall(attributes)) if attributes else ""
    if names and tag not in ("body", "html"):
        if OTHER_NAMES.search(names):
            return -1
        if CONTENT_NAMES.search(names):
            return 1
    return int(tag in CONTENT_TAGS)


def marks_of(elements: list[Element], sizes: list[int]) -> list[int]:
    """What names say of each element's text: boilerplate if any part of the page around it does, else content if one does.

    sizes: the characters that stand directly in each element."""
    held = list(sizes)
    for k in range(len(elements) - 1, 0, -1):
        held[elements[k].parent] += held[k]
    marks = [0]
    for k, e in enumerate(elements[1:], 1):
        outer = marks[e.parent]
        part = held[k] <= WHOLE_PAGE * held[0]
        marks.append(-1 if outer < 0 or (e.mark < 0 and part) else max(outer, e.mark))
    return marks


def blocks_of(html: str) -> list[Block]:
    """Read a page into blocks of text, in page order."""
    found: list[tuple[str, int, int]] = []
    elements, stack = [Element("", 0, 0)], [0]
    parts, links, in_link, at = [], 0, False, 0

    def close_block() -> None:
        nonlocal links
        text = " ".join(unescape("".join(parts)).split()) if parts else ""
        if text:
            found.append((text, links, stack[-1]))
        parts.clear()
        links = 0

    for m in TOKEN.finditer(html):
        if m.start() > at:
            parts.append(html[at:m.start()])
            links += (m.start() - at) * in_link
        at = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if tag == "a":
            in_link = not m[2]
        elif tag == "br":
            parts.append(" ")
        if tag not in BLOCKS:
            continue
        close_block()
        if tag in EMPTY:
            continue
        if m[2]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if elements[stack[i]].tag == tag), 0)
            if depth:
                del stack[depth:]
        else:
            ended = ENDS.get(tag, ENDS["p"])
            while len(stack) > 1 and elements[stack[-1]].tag in ended:
                stack.pop()
            elements.append(Element(tag, stack[-1], mark_of(tag, m[4])))
            stack.append(len(elements) - 1)
    if at < len(html):
        parts.append(html[at:])
    close_block()
    sizes = [0] * len(elements)
    for text, _, own in found:
        sizes[own] += len(text)
    marks = marks_of(elements, sizes)
    return [Block(text, linked, elements[own].tag, elements[own].parent, marks[own]) for text, linked, own in found]


def is_heading(tag: str) -> bool:
    return tag[0:1] == "h" and tag[1:].isdigit()


def features(blocks: list[Block]) -> np.ndarray:
    """A row per block: length, share in links, sentences, whether it is a line or less, heading, list, place, and 1."""
    rows = []
    for k, b in enumerate(blocks):
        size = len(b.text)
        ends = b.text.count(".") + b.text.count(",")
        rows.append((np.log1p(size) / 5, min(b.linked / size, 1), min(20 * ends / size, 2), size < 80,
                     is_heading(b.tag), b.tag == "li", k / len(blocks), 1))
    return np.array(rows, np.float64).reshape(len(blocks), N_FEATURES)


def least_cut(content: np.ndarray, other: np.ndarray, edges: dict[tuple[int, int], float]) -> list[bool]:
    """Which nodes are content in the cheapest labelling.

    content, other: what it costs to call a node content or other; edges: what it costs to part two nodes.
    Flow is pushed level by level: nodes are ranked by their distance from the source, all shortest paths are filled
    at once, and ranks are taken anew until the sink is out of reach."""
    n = len(content)
    source, sink = n, n + 1
    ends, room = [], []
    leaving: list[list[int]] = [[] for _ in range(n + 2)]

    def join(a: int, b: int, forth: float, back: float) -> None:
        for start, end, free in ((a, b, forth), (b, a, back)):
            leaving[start].append(len(ends))
            ends.append(end)
            room.append(free)

    for k in range(n):
        if other[k] > 0:
            join(source, k, float(other[k]), 0.0)
        if content[k] > 0:
            join(k, sink, float(content[k]), 0.0)
    for (a, b), cost in edges.items():
        join(a, b, cost, cost)
    while True:
        level, queue = [-1] * (n + 2), deque([source])
        level[source] = 0
        while queue:
            a = queue.popleft()
            for e in leaving[a]:
                if room[e] > 1e-9 and level[ends[e]] < 0:
                    level[ends[e]] = level[a] + 1
                    queue.append(ends[e])
        if level[sink] < 0:
            return [x >= 0 for x in level[:n]]
        tried, path, a = [0] * (n + 2), [], source
        while True:
            if a == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                full = next(i for i, e in enumerate(path) if room[e] <= 1e-9)
                a = ends[path[full] ^ 1]
                del path[full:]
            elif tried[a] < len(leaving[a]):
                e = leaving[a][tried[a]]
                if room[e] > 1e-9 and level[ends[e]] == level[a] + 1:
                    path.append(e)
                    a = ends[e]
                else:
                    tried[a] += 1
            elif path:
                a = ends[path.pop() ^ 1]
                tried[a] += 1
            else:
                break


def main_text(html: str | None, weights: np.ndarray) -> str:
    """The blocks of a page that the cut leaves on the content's side, joined by line feeds."""
    blocks = blocks_of(html or "")
    if not blocks:
        return ""
    by_text = np.clip(features(blocks) @ weights, -MOST_BY_TEXT, MOST_BY_TEXT)
    calls = np.array([min(len(CALLS.findall(b.text)), 2) for b in blocks])
    cost = by_text + BY_NAME * np.array([b.mark for b in blocks]) - BY_CALL * calls
    edges: dict[tuple[int, int], float] = defaultdict(float)
    last: dict[int, int] = {}
    for k, b in enumerate(blocks):
        if k:
            edges[k - 1, k] += HEADING if is_heading(blocks[k - 1].tag) else NEIGHBOURS
        if b.container in last:
            edges[last[b.container], k] += SAME_CONTAINER
        last[b.container] = k
    kept = least_cut(np.maximum(-cost, 0), np.maximum(cost, 0), edges)
    return "\n".join(b.text for b, keep in zip(blocks, kept) if keep)


def fit_costs(pages: DataFrame, max_pages: int = 2_000, max_blocks: int = 100, html_col: str = "html") -> np.ndarray:
    """Weights of the costs, fitted on the pages with the least hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for html in b.column(0).to_pylist():
                blocks = blocks_of(html)
                named = [(x, b.mark) for b, x in zip(blocks, features(blocks).tolist()) if b.mark]
                named = named[::-(-len(named) // max_blocks) or 1]
                yield pa.RecordBatch.from_pydict({"x": pa.array([x for x, _ in named], pa.list_(pa.float64())),
                                                  "content": pa.array([m > 0 for _, m in named], pa.bool_())})

    rows = sample_texts(pages, html_col, max_pages).mapInArrow(run, "x array<double>, content boolean").toArrow()
    # some examples of each kind keep the model sane where pages have no telling names
    x = np.array(rows.column("x").to_pylist() + [[1.2, 0, 0.6, 0, 0, 0, 0.5, 1], [1.3, 0, 0.6, 0, 0, 0, 0.5, 1],
                                                 [0.5, 1, 0, 1, 0, 1, 0.1, 1], [0.6, 1, 0, 1, 0, 0, 0.9, 1], [0.7, 0, 0.2, 1, 0, 0, 1, 1]], np.float64)
    y = np.array(rows.column("content").to_pylist() + [1, 1, 0, 0, 0], np.float64)
    w = np.zeros(N_FEATURES)
    for _ in range(15):  # Newton's method
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + 0.1 * np.eye(N_FEATURES), x.T @ (y - p) - 0.1 * w)
    return w


def extract(pages: DataFrame, weights: np.ndarray, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id, url, text) of every page."""
    chosen = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, b.num_rows, 200):
                part = b.slice(at, 200)
                texts = [main_text(html, weights) for html in part.column(2).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string())], ["id", "url", "text"])

    kinds = dict(chosen.dtypes)
    return chosen.mapInArrow(run, f"id {kinds['id']}, url {kinds['url']}, text string")


def extract_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, tables_dir, "pages")
    return extract(pages, fit_costs(pages)).select(
        F.col("id").alias("page_id"), "url", "text", F.char_length("text").cast("long").alias("n_chars"))
