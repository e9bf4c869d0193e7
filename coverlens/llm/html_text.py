"""Main text of web pages by a tree-structured graphical model.

Every block element of a page is a node that is either content or not.  A node's own potential
comes from its tag, its class names and its text; a potential on each edge ties a child to its
parent.  Sum-product messages, first from the leaves up and then from the root down, give each
node's exact probability of being content.  The potentials are trained on labelled pages.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from coverlens.llm.labelled_pages import PAGES

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|title|textarea|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>=]|=\s*(?:\"[^\"]*\"|'[^']*')?)*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)|([^<]+|<)",
    re.IGNORECASE | re.DOTALL,
)
#: Elements whose text is left out if they are closed inside their parent; one that isn't hides nothing.
HIDDEN = frozenset(("button", "select", "svg", "template"))
HAS_HIDDEN = re.compile(r"<(?:button|select|svg|template)\b", re.IGNORECASE)
BLOCKS = frozenset(
    "html body main article section div nav aside header footer form fieldset h1 h2 h3 h4 h5 h6 p ul ol li dl dt dd "
    "table thead tbody tfoot tr td th caption blockquote pre figure figcaption details summary address center hr".split()
)
#: A start tag closes an open element of these kinds.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
NAMES = re.compile(r"(?:class|id|role|aria-label)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
GOOD_NAMES = re.compile(r"(?:^|[^a-z])(?:article|main|content|post|entry|story|text|body)(?:[^a-z]|$)")
BAD_NAMES = re.compile(
    r"(?:^|[^a-z])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|breadcrumbs?|header|masthead|footer|side ?bar|widget|cookies?|consent|"
    r"notice|alert|popup|modal|comments?|replies|respond|disqus|share|social|related|recommended|subscribe|newsletter|login|search|form|toolbar)(?:[^a-z]|$)"
)
TAG_GROUPS = {t: g for g, tags in {
    "article": "article main", "chrome": "nav aside header footer form fieldset", "heading": "h1 h2 h3 h4 h5 h6",
    "prose": "p blockquote pre figcaption", "list": "ul ol li dl dt dd", "table": "table thead tbody tfoot tr td th caption",
}.items() for t in tags.split()}


@dataclass
class Node:
    parent: int
    tag: str
    names: str
    linked: int = 0
    chars: int = 0
    ends: bool = False
    content: bool | None = None
    features: tuple[str, ...] = ()


@dataclass
class Page:
    nodes: list[Node] = field(default_factory=lambda: [Node(-1, "html", "")])
    blocks: list[tuple[int, str]] = field(default_factory=list)


def hidden_parts(source: str) -> dict[int, int]:
    """Where hidden elements start and end in the page."""
    parts: dict[int, int] = {}
    if not HAS_HIDDEN.search(source):
        return parts
    open_, count = [], Counter()
    for m in TOKEN.finditer(source):
        tag = (m[3] or "").lower()
        if tag not in HIDDEN and tag not in BLOCKS:
            continue
        if not m[2]:
            if tag != "hr" and not (tag == "svg" and m[4].endswith("/")):
                open_.append((tag, m.start()))
                count[tag] += 1
        elif count[tag]:
            last = None
            while last != tag:
                last, start = open_.pop()
                count[last] -= 1
            if tag in HIDDEN:
                parts[start] = m.end()
    return parts


def parse(source: str | None) -> Page:
    """The page's block elements as a tree, parents first, and its text blocks in page order."""
    page, open_, run, links = Page(), [0], [], 0

    def close_block() -> None:
        text = " ".join(html.unescape("".join(run)).split())
        run.clear()
        if text:
            node = page.nodes[open_[-1]]
            node.chars += len(text)
            node.ends |= text[-1] in ".!?:\"'”»"
            page.blocks.append((open_[-1], text))

    hidden, resume = hidden_parts(source or ""), 0
    for m in TOKEN.finditer(source or ""):
        resume = max(resume, hidden.get(m.start(), 0))
        if m.start() < resume:
            continue
        if m[5]:
            run.append(m[5])
            if links:
                page.nodes[open_[-1]].linked += len(m[5].strip())
            continue
        tag = (m[3] or "").lower()
        if tag == "a":
            links = 0 if m[2] else 1
        elif tag == "br":
            run.append(" ")
        elif tag in BLOCKS:
            close_block()
            if m[2]:
                at = next((i for i in range(len(open_) - 1, 0, -1) if page.nodes[open_[i]].tag == tag), 0)
                if at:
                    del open_[at:]
                continue
            links = 0
            top = page.nodes[open_[-1]].tag
            if len(open_) > 1 and (top == "p" or top in CLOSES.get(tag, ())):
                open_.pop()
            if tag not in ("html", "hr"):
                names = re.sub(r"[^a-z]+", " ", re.sub(r"([a-z])([A-Z])", r"\1 \2", " ".join(NAMES.findall(m[4]))).lower())
                node = Node(open_[-1], tag, names)
                node.content = True if "data-main" in m[4] else False if "data-rest" in m[4] else None
                open_.append(len(page.nodes))
                page.nodes.append(node)
    close_block()
    for node in page.nodes:
        share = node.linked / max(1, node.chars)
        node.features = tuple(f for f, on in (
            (TAG_GROUPS.get(node.tag, "plain"), True), ("good name", bool(GOOD_NAMES.search(node.names))), ("bad name", bool(BAD_NAMES.search(node.names))),
            ("no text", node.chars == 0), ("long text", node.chars > 80), ("full stop", node.ends), ("mostly links", share > 0.5),
        ) if on)
    return page


def marginals(page: Page, weights: dict[str, float], edge: list[list[float]]) -> tuple[list[float], list[list[list[float]]]]:
    """Each node's probability of being content, and each edge's joint probabilities, by sum-product."""
    nodes = page.nodes
    own = [math.exp(max(-30.0, min(30.0, sum(weights.get(f, 0.0) for f in n.features)))) for n in nodes]
    up = [[1.0, o] for o in own]  # what a node's own potential and its children say, by state
    sent = [[1.0, 1.0] for _ in nodes]
    for i in range(len(nodes) - 1, 0, -1):
        no, yes = up[i]
        a, b = edge[0][0] * no + edge[0][1] * yes, edge[1][0] * no + edge[1][1] * yes
        sent[i] = [a / (a + b), b / (a + b)]
        above = up[nodes[i].parent]
        above[0], above[1] = above[0] * sent[i][0], above[1] * sent[i][1]
        total = above[0] + above[1]
        above[0], above[1] = above[0] / total, above[1] / total
    belief, pairs = [up[0][1] / (up[0][0] + up[0][1])], [[[0.0, 0.0], [0.0, 0.0]]]
    for i in range(1, len(nodes)):
        p = belief[nodes[i].parent]
        rest = [(1 - p) / max(sent[i][0], 1e-300), p / max(sent[i][1], 1e-300)]
        joint = [[rest[s] * edge[s][t] * up[i][t] for t in (0, 1)] for s in (0, 1)]
        total = sum(map(sum, joint))
        joint = [[v / total for v in row] for row in joint]
        pairs.append(joint)
        belief.append(joint[0][1] + joint[1][1])
    return belief, pairs


@lru_cache(maxsize=1)
def train(pages: tuple[str, ...] = PAGES, rounds: int = 1500, rate: float = 0.3) -> tuple[dict[str, float], list[list[float]]]:
    """Potentials that make the labels of the given pages likeliest, by gradient ascent with a small penalty.

    In a labelled page ``data-main`` marks an element as content and ``data-rest`` as the rest; both hold for what is inside.
    """
    parsed = [parse(p) for p in pages]
    for page in parsed:
        for node in page.nodes:
            if node.content is None:
                node.content = node.parent >= 0 and page.nodes[node.parent].content
    weights: dict[str, float] = {}
    tie = [[0.0, 0.0], [0.0, 0.0]]
    for _ in range(rounds):
        slope, bend = {k: -0.003 * w for k, w in weights.items()}, [[-0.003 * w for w in row] for row in tie]
        for page in parsed:
            belief, pairs = marginals(page, weights, [[math.exp(w) for w in row] for row in tie])
            for i, node in enumerate(page.nodes):
                for f in node.features:
                    slope[f] = slope.get(f, 0.0) + (node.content - belief[i]) / len(parsed)
                if i:
                    for s in (0, 1):
                        for t in (0, 1):
                            seen = page.nodes[node.parent].content == s and node.content == t
                            bend[s][t] += (seen - pairs[i][s][t]) / len(parsed)
        weights = {k: weights.get(k, 0.0) + rate * g for k, g in slope.items()}
        tie = [[w + rate * g for w, g in zip(row, more, strict=True)] for row, more in zip(tie, bend, strict=True)]
    return weights, [[math.exp(w) for w in row] for row in tie]


def main_text(source: str | None, model: tuple[dict[str, float], list[list[float]]]) -> str:
    """The text blocks of a page's content nodes, one to a line."""
    page = parse(source)
    belief, _ = marginals(page, *model)
    return "\n".join(text for node, text in page.blocks if belief[node] >= 0.5)


def extract(pages: DataFrame) -> DataFrame:
    """The main text of every whole page: page_id, url, text and n_chars.

    White space inside a block is one space and blocks are joined by line breaks.  Null and empty
    pages, and pages without content, give an empty text; repeated rows are returned as given; an
    empty table gives an empty result; other columns are ignored.
    """
    model = train()

    @pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(source, model) for source in batch], dtype="object")

    return pages.select("page_id", "url", text("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))
