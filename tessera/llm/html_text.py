"""Main text of web pages by minimum-cut labelling.

A page is cut into blocks of text.  A logistic classifier gives each block the
cost of calling it content or boilerplate; these are the capacities of its
edges to the two terminals.  Blocks next to each other, and blocks that follow
each other under the same parent, are joined by smoothness edges.  The minimum
cut is the labelling with the lowest total cost, so a short doubtful block goes
with its surroundings.

The classifier starts from prior weights and is fitted on blocks whose place in
the page already tells what they are (inside an article, inside a menu); half
of the training blocks hide that place, so pages without such marks are judged
by the look of their blocks.
"""

from __future__ import annotations

import re
from collections import deque
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import slices

TRAIN_PAGES = 1000
ADJACENT, SAME_PARENT = 0.3, 0.3

# Never text of the page: code, form controls, embedded media, metadata, and
# the source of a formula that stands beside the formula itself.
SILENT = frozenset("head script style template noscript iframe object svg canvas audio video "
                   "button select datalist textarea input annotation annotation-xml".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rp rt "
                   "s samp small span strike strong sub sup time tt u var wbr br "
                   # formulas
                   "math semantics annotation annotation-xml maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover "
                   "mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr "
                   "munder munderover".split())
SIDE = frozenset("nav footer aside menu dialog".split())
MAIN = frozenset("article main".split())
SIDE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:nav\w*|menu|footer|header|masthead|side-?bar|ads?|advert\w*|banner|promo\w*|sponsor\w*|cookies?|"
    r"consent|gdpr|notice|alert|popup|modal|comments?|disqus|respond|replies|share|sharing|social|related|"
    r"recommended|subscribe|newsletter|sign-?up|login|breadcrumbs?|pagination|pager|copyright|contentinfo|complementary|"
    r"navigation|search|widget|toolbar|skip)(?:$|[\s_-])", re.I)
MAIN_WORDS = re.compile(r"(?:^|[\s_-])(?:article\w*|main|content|post|entry|story|body-?text)(?:$|[\s_-])", re.I)
# A wrapper named after the layout, such as "content-sidebar-wrap", is a side part only outside a main element in it.
WRAP_WORDS = re.compile(r"(?:^|[\s_-])(?:content|main|wrap\w*|container|layout|page|site|inner|grid)(?:$|[\s_-])", re.I)
HEADER_WORDS = re.compile(r"(?:^|[\s_-])(?:header|masthead)(?:$|[\s_-])", re.I)
# Words of short notices: "(c) 2020", "All rights reserved", "We use cookies".
NOTICE = re.compile(r"©|\(c\) ?\d{4}|all rights reserved|cookies|privacy policy|terms of (?:use|service)|subscribe|sign up|"
                    r"advertisement|sponsored", re.I)

# Prior weights: bias, in a main part, in a side part, share of link text,
# length, ends like a sentence, heading or paragraph, list item or cell, notice,
# in a form.  A form counts by the share of the page's text outside it: a form
# around the whole page says nothing about its blocks.
PRIOR = np.array([-0.5, 3.0, -7.0, -3.0, 1.0, 1.0, 0.7, -0.5, -3.0, -4.0])


def _place(tag: str, attrs: list, in_main: bool) -> tuple[bool, int]:
    """Whether an element opens a main part, or a side part (2; a wrapper: 1), by its tag, classes, id and role."""
    main, side = tag in MAIN, 2 * (tag in SIDE or tag == "header" and not in_main)
    if tag not in ("html", "body"):
        for name in " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).split():
            if name.startswith(("has-", "with-", "no-")):
                continue
            if SIDE_WORDS.search(name) and not (in_main and HEADER_WORDS.search(name)):
                side = max(side, 1 if WRAP_WORDS.search(name) else 2)
            elif MAIN_WORDS.search(name):
                main = True
    return main, 0 if main and tag not in SIDE else side


class _Blocks(HTMLParser):
    """Collects blocks of text: (text, characters in links, tag, parent's number, in main part, in side part, form's number or 0)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        # Open elements: tag, silent, main, side, link, and the nearest element
        # that is not inline: its tag, its number and its parent's number; last, the form's number.
        self.open = [("", False, False, 0, False, "", 0, 0, 0)]
        self.tags: dict[str, int] = {}
        self.count, self.blocks, self.parts, self.linked = 0, [], [], 0

    def finish(self):
        text = " ".join("".join(self.parts).split())
        if text:
            _, _, main, side, _, tag, _, parent, form = self.open[-1]
            self.blocks.append((text, self.linked, tag, parent, main, side > 0, form))
        self.parts, self.linked = [], 0

    def leave(self, depth: int):
        for gone in self.open[depth:]:
            self.tags[gone[0]] -= 1
        del self.open[depth:]

    def handle_starttag(self, tag, attrs):
        if tag in VOID:
            self.parts.append(" " if tag == "br" else "")
            if tag == "hr":
                self.finish()
            return
        inline = tag in INLINE
        if not inline:
            self.finish()
            # A block ends an open paragraph, with the inline elements left open in it.
            depth = len(self.open) - 1
            while self.open[depth][0] in INLINE:
                depth -= 1
            if self.open[depth][0] == "p":
                self.leave(depth)
        _, silent, main, side, link, holder, number, parent, form = self.open[-1]
        opens_main, opens_side = _place(tag, attrs, main)
        silent = silent or tag in SILENT or any(k == "hidden" for k, _ in attrs)
        if not inline:
            self.count += 1
            holder, number, parent = tag, self.count, number
            form = number if tag == "form" else form
        side = 0 if side == 1 and tag in MAIN else side
        self.open.append((tag, silent, main or opens_main, max(side, opens_side), link or tag == "a", holder, number, parent, form))
        self.tags[tag] = self.tags.get(tag, 0) + 1

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.finish()
        if self.tags.get(tag):
            depth = len(self.open) - 1
            while self.open[depth][0] != tag:
                depth -= 1
            self.leave(depth)

    def handle_data(self, data):
        if not self.open[-1][1]:
            self.parts.append(data)
            if self.open[-1][4]:
                self.linked += len(data)


def blocks_of(html: str) -> list[tuple]:
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.finish()
    return parser.blocks


def looks(blocks: list[tuple]) -> np.ndarray:
    """The classifier's inputs, one row per block."""
    held: dict[int, int] = {}
    for block in blocks:
        held[block[6]] = held.get(block[6], 0) + len(block[0])
    total = sum(held.values())
    return np.array([(1.0, main, side, min(1.0, linked / len(text)), min(1.0, np.log1p(len(text)) / 5), text[-1] in ".!?…:\"'”",
                      tag in ("p", "h1", "h2", "h3", "h4", "blockquote", "pre"), tag in ("li", "td", "th", "dt", "dd"),
                      len(text) < 200 and bool(NOTICE.search(text)), form and 1 - held[form] / total)
                     for text, linked, tag, _, main, side, form in blocks], float).reshape(-1, len(PRIOR))


def content_side(gain: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """The blocks on the content side of a minimum cut.

    ``gain`` is what a block saves by being content (negative: by being
    boilerplate), ``edges`` are pairs with the cost of separating them.  Flow
    runs from blocks with gain left to blocks with loss left along shortest
    paths until none is open.
    """
    tiny, n = 1e-9, len(gain)
    out, to, room = [[] for _ in gain], [], []
    for a, b, cost in edges:
        out[a].append(len(to))
        out[b].append(len(to) + 1)
        to += (b, a)
        room += (cost, cost)
    left = list(gain)
    while True:
        level = [0 if g > tiny else -1 for g in left]
        queue, reached = deque(i for i in range(n) if level[i] == 0), False
        while queue:
            a = queue.popleft()
            reached = reached or left[a] < -tiny
            for e in out[a]:
                if room[e] > tiny and level[to[e]] < 0:
                    level[to[e]] = level[a] + 1
                    queue.append(to[e])
        if not reached:
            return [x >= 0 for x in level]
        tried = [0] * n
        for start in range(n):
            at, path = start, []
            while left[start] > tiny:
                if left[at] < -tiny:
                    flow = min(left[start], -left[at], *(room[e] for e in path))
                    for e in path:
                        room[e] -= flow
                        room[e ^ 1] += flow
                    left[start] -= flow
                    left[at] += flow
                    at, path = start, []
                elif tried[at] < len(out[at]):
                    e = out[at][tried[at]]
                    if room[e] > tiny and level[to[e]] == level[at] + 1:
                        path.append(e)
                        at = to[e]
                    else:
                        tried[at] += 1
                elif path:
                    at = to[path.pop() ^ 1]
                    tried[at] += 1
                else:
                    break


def main_text(html: str, weights: np.ndarray = PRIOR) -> str:
    """The text of the page's content blocks, joined by line breaks."""
    blocks = blocks_of(html)
    edges, last = [(i - 1, i, ADJACENT) for i in range(1, len(blocks))], {}
    for i, block in enumerate(blocks):
        if block[3] in last:
            edges.append((last[block[3]], i, SAME_PARENT))
        last[block[3]] = i
    # The costs are the negative log probabilities of either label; what a
    # block saves by being content is their difference, the log odds.
    keep = content_side((looks(blocks) @ weights).tolist(), edges)
    return "\n".join(b[0] for b, k in zip(blocks, keep) if k)


def fit(inputs: np.ndarray, labels: np.ndarray, steps: int = 300, pull: float = 0.02) -> np.ndarray:
    """Logistic weights for the labelled blocks, drawn towards the prior."""
    weights = PRIOR.copy()
    for _ in range(steps if len(labels) else 0):
        error = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30))) - labels
        weights -= 0.5 * (inputs.T @ error / len(labels) + pull * (weights - PRIOR))
    return weights


def _marked(batches):
    """Inputs and labels of blocks whose place tells what they are."""
    for batch in slices(batches, "html"):
        inputs = np.concatenate([looks(blocks_of(h)) for h in batch["html"].to_pylist()])
        # A form within an article is no sure part of it.
        inputs = inputs[((inputs[:, 1] + inputs[:, 2]) > 0) & (inputs[:, 9] < 0.5)]
        yield pa.record_batch({"label": pa.array((inputs[:, 2] == 0).astype(float)), "inputs": pa.array(list(inputs), pa.list_(pa.float64()))})


def _pages(pages: DataFrame) -> DataFrame:
    return pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))


def train(pages: DataFrame) -> np.ndarray:
    """Weights fitted on the marked blocks of ``TRAIN_PAGES`` pages chosen by a hash."""
    chosen = pages.select("page_id").where("page_id IS NOT NULL").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(TRAIN_PAGES)
    rows = (_pages(pages).join(F.broadcast(chosen), "page_id").mapInArrow(_marked, "label double, inputs array<double>")
            .groupBy("label", "inputs").count().collect())
    rows.sort(key=lambda r: (r.label, r["inputs"]))
    inputs, labels = np.array([r["inputs"] for r in rows]).reshape(-1, len(PRIOR)), np.array([r.label for r in rows])
    times = np.array([r["count"] for r in rows], int)
    inputs, labels = np.repeat(inputs, times, axis=0), np.repeat(labels, times)
    unmarked = inputs.copy()
    unmarked[:, 1:3] = 0
    return fit(np.concatenate([inputs, unmarked]), np.concatenate([labels, labels]))


def extract(pages: DataFrame, weights: np.ndarray | None = None) -> DataFrame:
    """The main text of every page: page_id, url, text and n_chars (code
    points), one row per input row.  Character references are decoded, white
    space inside a block becomes one space, and blocks are joined by a line
    break.  A null or empty page, or one without content, gives an empty text."""
    weights = train(pages) if weights is None else weights

    def run(batches):
        for batch in slices(batches, "html"):
            texts = [main_text(h, weights) for h in batch["html"].to_pylist()]
            yield pa.record_batch({"page_id": batch["page_id"], "url": batch["url"], "text": pa.array(texts, pa.string()),
                                   "n_chars": pa.array([len(t) for t in texts], pa.int64())})

    return _pages(pages).mapInArrow(run, "page_id long, url string, text string, n_chars long")
