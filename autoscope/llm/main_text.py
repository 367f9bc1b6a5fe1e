"""The main text of web pages, separated from boilerplate by a minimum cut.

A page is read as blocks of text in a tree of elements. A classifier gives
each block and each element evidence for content or boilerplate, which
becomes the capacity of an edge to one of two terminals. Edges between
neighbouring blocks, and between a block or element and the one around it,
make it costly to label near things differently. The minimum cut is the
labelling with the least total cost, found as a maximum flow.

Pages are independent rows, so there is no shuffle.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autoscope.llm.hashing import slices

# Markup, longest forms first: comments, elements whose content is no text, declarations, tags.
MARKUP = re.compile(
    r"<!--.*?(?:-->|$)"
    r"|<(script|style|noscript|template|svg|math|head|title|textarea|select|iframe|object|canvas)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|$)"
    r"|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"([^\s=\"'>/]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)

# Elements that don't end a block of text.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
# An element that such a start tag ends if it is still open.
ENDS = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
ENDS |= {t: {"p"} for t in "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol pre section table ul".split()}
# What a start tag of ENDS doesn't look beyond.
SCOPE = set("html body table ul ol dl div article section main aside nav header footer form td th blockquote".split())

#: Evidence for content (positive) or boilerplate (negative) from the name of an element.
ELEMENT_COST = {"article": 6.0, "main": 4.0, "nav": -9.0, "footer": -8.0, "aside": -8.0, "form": -8.0, "header": -6.0, "menu": -8.0, "dialog": -8.0, "button": -8.0}
#: The same for what its class, id or role tells.
BOILERPLATE_NAMED, CONTENT_NAMED, HIDDEN_COST = -9.0, 4.0, -12.0
# Boilerplate wherever it stands in a name, as in "leftmenu".
BOILERPLATE_PARTS = re.compile(
    "advert|adsense|sponsor|outbrain|taboola|navbar|navigation|menu|breadcrumb|sidebar|footer|masthead|toolbar|paginat"
    "|disqus|cookie|consent|gdpr|newsletter|subscri|popup|copyright|contentinfo|complementary"
)
# Boilerplate as words of their own; "research" is no "search".
BOILERPLATE_WORDS = set(
    "ad ads banner promo promos promotion nav pager comment comments respond reply replies discussion notice modal overlay alert"
    " dialog login signup signin search share sharing social related recommended recommendations trending widget widgets legal tags".split()
)
CONTENT_WORDS = set("article post entry story content main body bodytext prose".split())
# Elements around both kinds, as in "content-sidebar-wrap", tell nothing.
AROUND_WORDS = set("wrap wrapper container layout grid row page".split())
# Classes that state a property or topic and not what the element is, as in "has-sidebar" or "tag-menus".
PROPERTY = re.compile(r"(?:has|no|not|is|with|without|tag|category|topic)[-_]")
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Boilerplate that holds this share of the page's words outside links, and so many of them or an article, is wrapped around
# the page or was never closed. Long comments or notices below a short text hold less.
WRONGLY_AROUND, NEARLY_ALL, MANY_WORDS = 0.5, 0.98, 100
# Elements that stand around long text only by mistake or for technical reasons.
NEVER_LONG = set("form nav header menu dialog button".split())
# Costs of different labels for neighbouring blocks, and for a block or element and what is around it.
ADJACENT, WITHIN = 0.3, 1.0


class Element:
    __slots__ = ("name", "attributes", "parent", "words", "has_article", "cost", "node")

    def __init__(self, name: str, attributes: str, parent: Element | None):
        self.name, self.attributes, self.parent = name, attributes, parent
        self.words, self.has_article, self.cost, self.node = 0, False, 0.0, -1


@lru_cache(maxsize=10_000)
def _name_cost(value: str) -> float:
    """Evidence from a class, id or role."""
    value = " ".join(x for x in value.split() if not PROPERTY.match(x))
    words = {x.lower() for x in NAME_WORD.findall(value)}
    content = bool(words & CONTENT_WORDS)
    if words & BOILERPLATE_WORDS or BOILERPLATE_PARTS.search(value.lower()):
        return 0.0 if content and words & AROUND_WORDS else BOILERPLATE_NAMED
    return CONTENT_NAMED if content else 0.0


def _element_cost(element: Element, page_words: int) -> float:
    name, parent = element.name, element.parent
    if name in ("html", "body"):
        return 0.0
    cost = ELEMENT_COST.get(name, 0.0)
    # The header of an article holds its title.
    if name == "header" and parent.cost > 0:
        cost = 0.0
    named = hidden = 0.0
    if element.attributes:
        for match in ATTRIBUTE.finditer(element.attributes):
            kind, value = match[1].lower(), match[2] or match[3] or match[4] or ""
            if kind == "hidden" or (kind == "style" and HIDDEN.search(value)):
                hidden += HIDDEN_COST
            elif kind in ("class", "id", "role"):
                named += _name_cost(value)
    cost += named
    if cost < 0 and (element.has_article or element.words >= MANY_WORDS):
        share = WRONGLY_AROUND if name in NEVER_LONG and named >= 0 else NEARLY_ALL
        if element.words > share * page_words:
            cost = 0.0
    cost += hidden
    # Boilerplate inside an article is still boilerplate, and an article inside a sidebar is none.
    return cost if cost < 0 else min(cost + max(parent.cost, 0.0), 8.0) if parent.cost >= 0 else parent.cost


def _judge(elements: list[Element], found: list[tuple[str, Element, float]]) -> None:
    """Gives every element its cost; ``elements`` has each one after the one around it."""
    for text, around, linked in found:
        if linked <= 0.5:
            around.words += text.count(" ") + 1
    for x in reversed(elements[1:]):
        x.parent.words += x.words
        x.parent.has_article |= x.has_article or (x.name in ("article", "main") and x.words > 0)
    for x in elements[1:]:
        x.cost = _element_cost(x, elements[0].words)


def blocks(html: str) -> list[tuple[str, Element, float]]:
    """The page's blocks in order: text with single spaces, the element around it, and the share of it in links."""
    found: list[tuple[str, Element, float]] = []
    root = here = Element("", "", None)
    elements = [root]
    pieces: list[str] = []
    linked = at = 0
    in_link = False

    def close() -> None:
        nonlocal linked
        if pieces:
            text = " ".join(unescape("".join(pieces)).split())
            if text:
                found.append((text, here, min(linked / len(text), 1.0)))
            pieces.clear()
        linked = 0

    for match in MARKUP.finditer(html):
        if match.start() > at:
            pieces.append(html[at : match.start()])
            if in_link:
                linked += match.start() - at
        at = match.end()
        name = (match[3] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name == "a":
                in_link = not match[2]
            elif name == "br":
                pieces.append(" ")
            continue
        close()
        if match[2]:
            up = here
            while up is not root and up.name != name:
                up = up.parent
            if up is not root:
                here = up.parent
        else:
            ended = ENDS.get(name)
            if ended:
                up = here
                while up is not root:
                    if up.name in ended:
                        here = up.parent
                        break
                    if up.name in SCOPE:
                        break
                    up = up.parent
            if name not in EMPTY:
                here = Element(name, match[4], here)
                elements.append(here)
    if at < len(html):
        pieces.append(html[at:])
    close()
    _judge(elements, found)
    return found


def block_cost(text: str, around: Element, linked: float) -> float:
    """Evidence for content (positive) or boilerplate (negative) of one block."""
    words = text.count(" ") + 1
    cost = around.cost + min(words, 60) / 20 - 3.0 * (linked > 0.5)
    if text[-1] in ".!?:;…\"”»":
        cost += 0.5
    # Being short is hardly evidence: titles, list items and lines of dialogue are.
    return cost - 0.1


class Cut:
    """A minimum cut between two terminals, by maximum flow over shortest augmenting paths."""

    def __init__(self) -> None:
        self.heads: list[int] = []
        self.room: list[float] = []
        self.edges: list[list[int]] = [[], []]  # node 0 is content, node 1 is boilerplate

    def node(self, evidence: float) -> int:
        self.edges.append([])
        new = len(self.edges) - 1
        if evidence > 0:
            self.join(0, new, evidence, 0.0)
        elif evidence < 0:
            self.join(new, 1, -evidence, 0.0)
        return new

    def join(self, a: int, b: int, there: float, back: float) -> None:
        for tail, head, room in ((a, b, there), (b, a, back)):
            self.edges[tail].append(len(self.heads))
            self.heads.append(head)
            self.room.append(room)

    def _levels(self) -> list[int]:
        level = [-1] * len(self.edges)
        level[0] = 0
        queue = deque([0])
        while queue:
            at = queue.popleft()
            for e in self.edges[at]:
                if self.room[e] > 1e-9 and level[self.heads[e]] < 0:
                    level[self.heads[e]] = level[at] + 1
                    queue.append(self.heads[e])
        return level

    def content(self) -> list[bool]:
        """For each node whether it is on the side of content."""
        while (level := self._levels())[1] >= 0:
            following = [0] * len(self.edges)
            path: list[int] = []
            at = 0
            while True:
                if at == 1:
                    flow = min(self.room[e] for e in path)
                    for e in path:
                        self.room[e] -= flow
                        self.room[e ^ 1] += flow
                    # Go on from the first edge that is full.
                    first = next(i for i, e in enumerate(path) if self.room[e] <= 1e-9)
                    at = self.heads[path[first] ^ 1]
                    del path[first:]
                while following[at] < len(self.edges[at]):
                    e = self.edges[at][following[at]]
                    if self.room[e] > 1e-9 and level[self.heads[e]] == level[at] + 1:
                        break
                    following[at] += 1
                else:
                    if not path:
                        break
                    at = self.heads[path.pop() ^ 1]
                    following[at] += 1
                    continue
                path.append(e)
                at = self.heads[e]
        return [x >= 0 for x in level]


def main_text(html: str | None) -> str:
    """The content blocks of a page, one on each line; empty for a null or empty page."""
    found = blocks(html) if html else []
    cut = Cut()
    nodes: list[int] = []
    for text, around, linked in found:
        node = cut.node(block_cost(text, around, linked))
        if nodes:
            cut.join(nodes[-1], node, ADJACENT, ADJACENT)
        nodes.append(node)
        inner, up = node, around
        while up is not None:
            known = up.node >= 0
            if not known:
                up.node = cut.node(up.cost)
            # Elements that stand against what is around them are cut off from it.
            if inner == node or (up.parent is None or up.cost >= 0) == (up.cost >= 0):
                cut.join(inner, up.node, WITHIN, WITHIN)
            if known:
                break
            inner, up = up.node, up.parent
    side = cut.content()
    return "\n".join(text for (text, *_), node in zip(found, nodes) if side[node])


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` without ``html_col``, with ``text`` and ``n_chars``, its number of characters.

    Character references are decoded and white space within a block becomes
    one space. A null or empty page, and one without content, has an empty
    text. Whole pages are read, broken markup included. Columns of ``pages``
    named like the results are replaced; rows keep their number.
    """
    names = ["text", "n_chars"]
    kept = pages.select(*[c for c in pages.columns if c not in (*names, html_col)], F.col(html_col).alias("_html"))
    fields = kept.drop("_html").schema.add("text", "string").add("n_chars", "long")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_html"):
                texts = [main_text(x) for x in part.column("_html").to_pylist()]
                found = [pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
                yield pa.RecordBatch.from_arrays(part.columns[:-1] + found, part.schema.names[:-1] + names)

    return kept.mapInArrow(extract, fields)


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(spark.read.parquet(f"{base}/pages.parquet").select("page_id", "url", "html"))
