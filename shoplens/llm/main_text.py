"""Main text of web pages by minimum cut.

A page's text blocks are the nodes of a small graph. Its terminals are
"content" and "boilerplate"; the costs of calling a block one or the other
come from a logistic classifier. Blocks next to each other, and blocks in the
same element, are tied by edges that cost something to cut. The minimum cut is
the cheapest labelling overall, so a short paragraph stays with the article
around it and a long link list with its menu.

The classifier learns from pages that say what their parts are (``article``,
``nav``, class ``comments`` ...) how content reads, for pages that do not.
"""

from __future__ import annotations

import math
import re
from collections import deque
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

SAMPLE_PAGES = 500      # that the classifier is fitted on
NEXT, SIBLING = 0.3, 0.6  # costs of parting neighbours, and blocks of one element
STATED = 8.0            # what an element's own name for its part weighs
ARTICLE = 200           # characters that read as content, from which a form holds an article

HIDDEN = {"script", "style", "noscript", "template", "head", "svg", "iframe", "object",
          "textarea", "select", "button", "canvas", "audio", "video"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em",
          "font", "i", "img", "input", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s",
          "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
          "math", "semantics", "menclose", "merror", "mfenced", "mfrac", "mi", "mmultiscripts", "mn", "mo",
          "mover", "mpadded", "mphantom", "mprescripts", "mroot", "mrow", "ms", "mspace", "msqrt", "mstyle",
          "msub", "msubsup", "msup", "mtable", "mtd", "mtext", "mtr", "munder", "munderover"}
NOTES = {"annotation", "annotation-xml"}  # a formula once more, in another notation
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
         "source", "track", "wbr"}
CONTENT_TAGS = {"article", "main"}
BOILERPLATE_TAGS = {"nav", "footer", "aside", "menu", "dialog"}
CONTENT_NAMES = {"article", "articlebody", "content", "entry", "main", "post", "story"}
BOILERPLATE_NAMES = {
    "ad", "ads", "advert", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs", "cookie",
    "cookies", "consent", "disclaimer", "footer", "header", "login", "masthead", "menu", "modal",
    "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo", "related",
    "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar",
    "widget"}
COMMENT_NAMES = {"comment", "comments", "commentlist", "discussion", "disqus", "replies", "respond"}
NAME = re.compile(r"[a-z]+")
SPACES = re.compile(r"\s+")


@dataclass
class Block:
    parent: int
    stated: int      # 1 content, -1 boilerplate, 0 not said
    heading: bool
    text: str = ""
    linked: int = 0  # characters in links
    form: int = 0    # number of the form around it
    parts: list[str] = field(default_factory=list)


@dataclass
class _Element:
    tag: str
    number: int
    stated: int
    fixed: bool      # reader comments: nothing inside is content
    form: int = 0


class _Blocks(HTMLParser):
    """Text blocks of a page, in order. Unclosed elements end with the one
    around them, as browsers have it; ``br`` is white space."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [_Element("", 0, 0, False)]
        self.found: list[Block] = []
        self.current: Block | None = None
        self.hidden = self.links = self.number = 0
        self.note = False
        self.forms: dict[int, int] = {}  # number -> what the elements around it say

    def parse_marked_section(self, i, report=1):
        """``<![`` begins a comment that ends at the next ``>``, as in browsers."""
        return self.parse_bogus_comment(i, 0)

    def _end_block(self) -> None:
        block, self.current = self.current, None
        if block:
            block.text = SPACES.sub(" ", "".join(block.parts)).strip()
            if block.text:
                self.found.append(block)

    def handle_starttag(self, tag, attrs):
        self.note = self.note or tag in NOTES
        if self.note:
            return
        if tag == "br" and self.current:
            self.current.parts.append(" ")
        if tag in INLINE:
            self.links += tag == "a"
            return
        self._end_block()
        if tag in EMPTY:
            return
        if tag in ("p", "li", "dt", "dd", "tr", "td", "th", "option") and self.open[-1].tag == tag:
            self._close(len(self.open) - 1)
        around = self.open[-1]
        names = {w for key, value in attrs if key in ("class", "id", "role") and value
                 for w in NAME.findall(value.lower())}
        stated, fixed, form = around.stated, around.fixed, around.form
        self.number += 1
        if tag == "form" and not form:
            form = self.number
            self.forms[form], stated = stated, min(stated, 0)
        if not fixed and tag not in ("html", "body"):
            if names & COMMENT_NAMES:
                stated, fixed = -1, True
            elif tag in BOILERPLATE_TAGS or tag == "header" and stated <= 0:
                stated = -1
            elif tag in CONTENT_TAGS:
                stated = 1
            elif names & BOILERPLATE_NAMES and not (names & CONTENT_NAMES):
                stated = -1
            elif names & CONTENT_NAMES and stated == 0:
                stated = 1
        self.open.append(_Element(tag, self.number, stated, fixed, form))
        self.hidden += tag in HIDDEN

    def _close(self, at: int) -> None:
        self.hidden -= sum(e.tag in HIDDEN for e in self.open[at:])
        del self.open[at:]

    def handle_endtag(self, tag):
        if self.note:
            # One that is not closed ends with the element around it.
            self.note = tag not in NOTES and tag != "math" and all(e.tag != tag for e in self.open)
            if self.note or tag in NOTES:
                return
        if tag in INLINE:
            self.links = max(0, self.links - (tag == "a"))
            return
        self._end_block()
        self.links = 0
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == tag:
                return self._close(at)

    def handle_data(self, data):
        if self.hidden or self.note:
            return
        if not self.current:
            around = self.open[-1]
            parent = self.open[-2].number if len(self.open) > 1 else 0
            self.current = Block(parent, around.stated, around.tag in ("h1", "h2", "h3", "h4", "h5", "h6"),
                                 form=around.form)
        self.current.parts.append(data)
        if self.links:
            self.current.linked += len(data.strip())


def blocks_of(html: str | None) -> list[Block]:
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser._end_block()
    for form, around in parser.forms.items():
        inside = [b for b in parser.found if b.form == form]
        # Some pages lie in one form as a whole, others have forms to fill in.
        article = (any(b.stated > 0 for b in inside) or len(inside) == len(parser.found)
                   or sum(len(b.text) for b in inside if np.dot(features(b), PRIOR) > 0) >= ARTICLE)
        for block in inside:
            block.stated = block.stated or (around if article else -1)
    return parser.found


def features(block: Block) -> list[float]:
    """How a block reads: length, share of links, sentence marks, heading."""
    size = len(block.text)
    return [1.0, math.log1p(size) / 5, min(1.0, block.linked / size),
            min(1.0, 20 * sum(map(block.text.count, ".,;!?")) / size), float(block.heading)]


#: Long unlinked sentences are content: where learning starts from.
PRIOR = np.array([-1.5, 1.5, -4.0, 1.0, 1.0])


def fit_block_classifier(pages: DataFrame, sample: int = SAMPLE_PAGES, strength: float = 5.0) -> np.ndarray:
    """Weights of the features, fitted on blocks whose elements say what they
    are, on ``sample`` pages first by a hash of their id. ``strength`` holds
    the weights near ``PRIOR`` where there are few such blocks."""
    ids = pages.select("page_id").orderBy(F.xxhash64("page_id")).limit(sample).distinct()
    chosen = pages.join(F.broadcast(ids), "page_id").select("html")

    def run(batches):
        for batch in batches:
            rows = [[*features(b), float(b.stated > 0)] for html in batch["html"]
                    for b in blocks_of(html.as_py()) if b.stated]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64()))], ["row"])
    rows = np.array([r["row"] for r in chosen.mapInArrow(run, "row array<double>").collect()],
                    float).reshape(-1, len(PRIOR) + 1)
    x, y, weights = rows[:, :-1], rows[:, -1], PRIOR.copy()
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - strength * (weights - PRIOR)
        curve = (x.T * (p * (1 - p))) @ x + strength * np.eye(len(PRIOR))
        weights = weights + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return weights


def content_side(gain: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes the minimum cut leaves with "content".

    ``gain`` is what calling a node content saves against boilerplate (its two
    terminal capacities, less what flows straight through); ``ties`` are
    undirected edges. Maximum flow by augmenting along shortest paths.
    """
    count = len(gain)
    supply, room = [max(0.0, g) for g in gain], [max(0.0, -g) for g in gain]
    edges: list[dict[int, float]] = [{} for _ in gain]
    for a, b, cost in ties:
        edges[a][b] = edges[a].get(b, 0.0) + cost
        edges[b][a] = edges[b].get(a, 0.0) + cost

    # From these no node with room can be reached any more, and flow never
    # comes back to them. So each is searched once, however long the page is.
    finished: set[int] = set()

    def reach(starts: list[int], stop: bool) -> tuple[dict[int, int], int]:
        """Nodes with capacity left from the starts, up to one with room."""
        before = dict.fromkeys(starts, -1)
        queue = deque(starts)
        while queue:
            node = queue.popleft()
            if stop and room[node] > 1e-9:
                return before, node
            for other, left in edges[node].items():
                if left > 1e-9 and other not in before and not (stop and other in finished):
                    before[other] = node
                    queue.append(other)
        return before, -1

    for start in range(count):
        while supply[start] > 1e-9 and start not in finished:
            before, end = reach([start], True)
            if end < 0:
                finished.update(before)
                break
            path, node = [], end
            while before[node] >= 0:
                path.append((before[node], node))
                node = before[node]
            flow = min([supply[start], room[end], *(edges[a][b] for a, b in path)])
            supply[start] -= flow
            room[end] -= flow
            for a, b in path:
                edges[a][b] -= flow
                edges[b][a] += flow
    kept, _ = reach([i for i in range(count) if supply[i] > 1e-9], False)
    return [i in kept for i in range(count)]


def main_text(html: str | None, weights: np.ndarray) -> str:
    """The content blocks joined by blank lines; empty if there are none."""
    blocks = blocks_of(html)
    if not blocks:
        return ""
    gain = (np.array([features(b) for b in blocks]) @ weights).clip(-6, 6)
    gain = gain + STATED * np.array([b.stated for b in blocks])
    ties = [(i, i + 1, NEXT) for i in range(len(blocks) - 1)]
    last: dict[int, int] = {}
    for i, block in enumerate(blocks):
        if block.parent in last:
            ties.append((last[block.parent], i, SIBLING))
        last[block.parent] = i
    side = content_side(gain.tolist(), ties)
    return "\n\n".join(b.text for b, content in zip(blocks, side, strict=True) if content)


def extracted_pages(pages: DataFrame, weights: np.ndarray) -> DataFrame:
    """``pages`` (page_id, url, html) -> page_id, url, ``text``, ``n_chars``.
    Null and empty pages have an empty text; every row keeps its own."""
    def run(batches):
        for batch in batches:
            texts = [main_text(html.as_py(), weights) for html in batch["html"]]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()),
                 pa.array(list(map(len, texts)), pa.int64())], ["page_id", "url", "text", "n_chars"])
    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(
        run, f"page_id {kind}, url string, text string, n_chars long")
