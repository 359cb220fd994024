"""Main text of web pages by tree scoring.

Every paragraph passes points for its length and its commas to the containers around it, halved
from level to level and discounted by the share of its text inside links.  The best container is
raised to the article or main element around it, or else to the lowest one that also holds the
page's top headings, and all its text is kept.  So are siblings of the best container that score at
least a fifth as much, and plain long paragraphs elsewhere.
Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments are
left out before scoring.  One that wraps the page's article or most of its text is no such region, and
headings in an article's own header stay.

White space inside a block becomes one space; blocks are joined by an empty line.  Null, empty and
text-free pages give an empty text; unclosed and stray tags are tolerated.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

CONTAINERS = set("html body main article section div td th table tbody tr ul ol dl blockquote center figure details".split())
BLOCKS = set("p h1 h2 h3 h4 h5 h6 li dt dd pre figcaption caption summary address hr option legend".split()) | CONTAINERS
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
LEFT_OUT = set("nav header footer aside form script style noscript template title iframe object svg select button textarea dialog menu".split())
#: Of these, the ones whose text is never read.
UNREAD = set("script style noscript template title iframe object svg select button textarea".split())
#: Words in a class, id or role that name a region outside the article ...
REGION = set(
    "ad ads advert adverts advertisement advertisements sponsor sponsored promo banner sidebar menu nav navbar navigation "
    "breadcrumb breadcrumbs header masthead footer notice cookie cookies consent popup modal newsletter subscribe comment "
    "comments disqus replies related share social widget toolbar complementary contentinfo search".split())
#: ... and words that may stand beside them in one name ("left-sidebar", but not "has-sidebar").
PLACES = set(
    "left right top bottom main primary secondary site page global google mobile desktop sticky post posts article articles entry "
    "user reader area section block box bar list item items link links icons button buttons form signup thread slot unit "
    "text info law overlay trail container wrapper inner".split()) | {""}
#: Regions that may hold more text than the article beside them.
COMMENTS = {"comment", "comments", "disqus", "replies"}
LONG = COMMENTS | {"footer", "contentinfo", "notice", "cookie", "cookies", "consent", "popup", "modal", "dialog"}


@lru_cache(maxsize=4096)
def region_words(names: str) -> frozenset[str]:
    """The region words of those names (of a class, id or role) that name a region."""
    found = set()
    for name in names.lower().split():
        parts = {part.strip("0123456789") for part in re.split("[_-]+", name)}
        own = parts & REGION
        if parts <= REGION | PLACES and not (own == {"header"} and parts & {"post", "article", "entry"}):
            found |= own
    return frozenset(found)


class _Node:
    """A container.  ``region`` and ``article`` are the innermost ones that it is or stands in."""

    def __init__(self, tag: str, parent: "_Node | None", words: frozenset[str] = frozenset()):
        self.tag, self.parent, self.points, self.words = tag, parent, 0.0, words
        self.unread = tag in UNREAD or parent is not None and parent.unread
        self.region: _Node | None = self if words else parent and parent.region
        self.article: _Node | None = self if tag in ("article", "main") else parent and parent.article


class _Block(NamedTuple):
    node: _Node
    text: str
    linked: int
    heading: str

    @property
    def points(self) -> float:
        return (1 + self.text.count(",") + min(len(self.text) / 100, 10)) * (1 - self.linked / len(self.text))


class _Page(HTMLParser):
    """Collects the blocks of text of a page, each with its container and its share in links."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.node = _Node("page", None)
        self.nodes = [self.node]
        self.open: Counter[str] = Counter()
        self.blocks: list[_Block] = []
        self.regions: list[_Node] = []
        self.text: list[str] = []
        self.tag = ""
        self.links, self.linked = 0, 0

    def close_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append(_Block(self.node, text, min(self.linked, len(text)), self.tag if self.tag in HEADINGS else ""))
        self.text, self.linked, self.tag = [], 0, ""

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS or tag in LEFT_OUT:
            self.close_block()
            self.links, self.tag = 0, tag
        if tag in CONTAINERS or tag in LEFT_OUT:
            words = frozenset([tag]) if tag in LEFT_OUT else frozenset()
            if not words and tag not in ("html", "body", "article", "main"):
                words = region_words(" ".join(v or "" for k, v in attrs if k in ("class", "id", "role")))
            self.node = _Node(tag, self.node, words)
            self.nodes.append(self.node)
            self.open[tag] += 1
            if words:
                self.regions.append(self.node)
        elif tag == "a":
            self.links = 1
        elif tag == "br":
            self.text.append(" ")

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS or tag in LEFT_OUT:
            self.close_block()
        if tag == "a":
            self.links = 0
        if self.open[tag]:  # a stray end tag closes nothing
            while self.node.tag != tag:
                self.close_node()
            self.close_node()

    def close_node(self) -> None:
        self.open[self.node.tag] -= 1
        self.node = self.node.parent

    def handle_data(self, data: str) -> None:
        if not self.node.unread:
            self.text.append(data)
            self.linked += self.links * len(data)


def _outside_regions(page: _Page) -> list[_Block]:
    """The blocks that stand in no left-out region, once those that wrap the article are opened."""
    if all(b.node.region is None for b in page.blocks):
        return page.blocks
    own: Counter[_Node | None] = Counter()
    for block in page.blocks:
        own[block.node.region] += block.points
    # Points and articles in each region, those in regions inside it included (these come later in the page).
    inside, articles = own.copy(), defaultdict(set)
    for article in {b.node.article for b in page.blocks} - {None}:
        articles[article.region].add(article.tag)
    for region in reversed(page.regions):
        inside[region.parent.region] += inside[region]
        articles[region.parent.region] |= articles[region]
    in_article = {b.node.region for b in page.blocks if b.node.article}
    opened, free = {None}, own[None]
    has_article = None in in_article
    for region in page.regions:
        if region.parent.region not in opened or region.unread:
            continue
        if "main" in articles[region]:
            wraps = True
        elif "article" in articles[region] and not region.words & COMMENTS:
            wraps = not has_article and inside[region] >= free
        else:  # a lone line in a header or menu is no article
            least = free if region.tag == "form" else max(free, 1)
            wraps = not region.words & LONG and (region.article or not has_article) and inside[region] > 3 * least
        if wraps:
            opened.add(region)
            free += own[region]
            has_article = has_article or region in in_article

    def is_title(block: _Block) -> bool:
        """Whether it is a heading in an article's own header."""
        region = block.node.region
        return bool(block.heading and region.tag == "header" and region.article and region.parent.region in opened)

    return [b for b in page.blocks if b.node.region in opened or is_title(b)]


def _path(node: _Node | None) -> list[_Node]:
    """The node and all that it stands in, from the inside out."""
    path = []
    while node is not None:
        path.append(node)
        node = node.parent
    return path


def _whole(best: _Node, blocks: list[_Block]) -> _Node:
    """The container of the whole text that ``best`` is the main part of."""
    path = _path(best)
    named = [n for n in path if n.tag in ("article", "main")]
    if named:
        return named[-1]
    level = {n: i for i, n in enumerate(path)}
    top = min((b.heading for b in blocks if b.heading), default=None)
    # Its parent at least: a text's parts stand side by side.
    height = min(1, len(path) - 1)
    for node in {b.node for b in blocks if b.heading == top}:
        climbed = []
        while node not in level:
            climbed.append(node)
            node = node.parent
        level.update(dict.fromkeys(climbed, level[node]))
        height = max(height, level[node])
    return path[height]


def main_blocks(html: str | None) -> list[str]:
    """The blocks of the page's main text, in page order."""
    page = _Page()
    page.feed(html or "")
    if page.rawdata.startswith("<!--"):  # a comment without an end is no text
        page.rawdata = ""
    page.close()
    page.close_block()
    blocks = _outside_regions(page)
    for block in blocks:
        block.node.points += block.points
    for node in reversed(page.nodes[1:]):  # the inner ones first
        node.parent.points += node.points / 2
    if not blocks:
        return []
    best = max((b.node for b in blocks), key=lambda n: n.points)
    while best.parent is not None and best.parent.points > best.points:
        best = best.parent

    whole = _whole(best, blocks)
    titles = {b.node for b in blocks if b.heading}
    sizes, linked_sizes = Counter(), Counter()
    for block in blocks:
        sizes[block.node] += len(block.text)
        linked_sizes[block.node] += block.linked

    # What each container stands in: the best one, the whole text, and which one beside the best.
    inside: dict[_Node | None, tuple[bool, bool, _Node | None]] = {None: (False, False, None)}
    for node in page.nodes:
        in_best, in_whole, beside = inside[node.parent]
        if node.parent is not None and node.parent is best.parent:
            beside = node
        inside[node] = in_best or node is best, in_whole or node is whole, beside

    def kept(block: _Block) -> bool:
        node = block.node
        in_best, in_whole, beside = inside[node]
        if in_best:
            return True
        if in_whole and (whole.tag in ("article", "main") or node in titles or 2 * linked_sizes[node] <= sizes[node]):
            return True  # outside an article, a container of links is a menu
        if beside is not None:
            return beside.points >= best.points / 5
        return best.parent is not None and len(block.text) > 80 and block.linked < len(block.text) / 4

    return [b.text for b in blocks if kept(b)]


def main_text(html: Column) -> Column:
    """The main text of each page, blocks separated by an empty line."""

    @arrow_udf("string")
    def extracted(pages: pa.Array) -> pa.Array:
        return pa.array(["\n\n".join(main_blocks(p.as_py())) for p in pages], pa.string())

    return extracted(html)
