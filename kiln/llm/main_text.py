"""Extracting the main text of web pages by a minimum cut between content and boilerplate.

A page is cut into blocks of text.  A classifier gives each block the odds of
being content, from the elements around it, its length and its links; these
are its ties to the two terminals.  Blocks that are neighbours on the page or
siblings in the document tree are tied to each other, the closer the
stronger.  The minimum cut then parts content from boilerplate where that
breaks the weakest ties, so a short paragraph stays with the long ones around it.
"""

from __future__ import annotations

import html
import math
import re
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

TAG = re.compile(r"""<(?:!--(?:.*?-->|.*\Z)|[!?][^>]*+>|(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>)""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=/]|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

BLOCKS = frozenset((
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header "
    "hgroup html li main menu nav ol p pre search section summary table tbody tfoot thead tr ul caption").split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Their content isn't shown as running text.
UNREAD = frozenset("script style title textarea noscript template iframe select button svg math canvas object audio video head".split())
RAW = frozenset("script style title textarea iframe".split())  # they end at their own end tag, whatever stands before it
# An element of the first kind ends an open one of the second kind, unless the third lies between.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"})}

# Elements and words in class names, ids and roles that tell boilerplate, reader comments and content.
ASIDE_TAGS = frozenset("nav aside footer form menu dialog search fieldset".split())
ASIDE_WORDS = frozenset((
    "ad ads advert adverts advertisement advertising alert alertdialog banner breadcrumb breadcrumbs byline complementary consent contentinfo cookie cookies "
    "copyright dialog disclaimer foot footer gdpr header legal login masthead menu meta modal nav navbar navigation newsletter notice "
    "notification overlay pager pagination paywall popup promo promotion recommended related search share sharing sidebar signup skip social "
    "sponsor sponsored subscribe subscription tags teaser toolbar topbar widget").split())
COMMENT_WORDS = frozenset("comment comments commentlist disqus discussion replies reply respond reviews".split())
CONTENT_WORDS = frozenset("article body content entry main post story text".split())

ASIDE, COMMENTS, ARTICLE, CONTENT = -9.0, -14.0, 5.0, 2.0
NEIGHBOURS, SIBLINGS = 0.8, 0.2


class Element:
    """An open block element with what its tag and names say about the text in it."""

    __slots__ = ("tag", "parent", "depth", "odds", "aside", "holds_article")

    def __init__(self, tag: str, attributes: str, parent: Element | None):
        self.tag, self.parent, self.depth = tag, parent, parent.depth + 1 if parent else 0
        self.odds, self.aside, self.holds_article = 0.0, False, False
        words = set()
        if attributes and tag not in ("html", "body"):
            words = {w.lower() for m in NAMES.finditer(attributes) for w in WORD.findall(m.group(m.lastindex))}
            if HIDDEN.search(attributes):
                self.odds = COMMENTS
        if words & COMMENT_WORDS:
            self.odds = COMMENTS
        elif tag in ASIDE_TAGS:
            self.odds += ASIDE
        elif words & ASIDE_WORDS or tag == "header":
            self.aside = True
        elif tag in ("article", "main"):
            self.odds += ARTICLE
            while parent and not parent.holds_article:
                parent.holds_article = True
                parent = parent.parent
        elif words & CONTENT_WORDS:
            self.odds += CONTENT


class Block:
    """A block of text and the element that it stands in."""

    __slots__ = ("text", "linked", "element")

    def __init__(self, text: str, linked: int, element: Element):
        self.text, self.linked, self.element = text, linked, element

    def odds(self) -> float:
        """Log odds that the block is content."""
        words = self.text.count(" ") + 1
        total = min(0.8 * math.log2(words + 1), 4.0) - 2.0 - 4.0 * self.linked / len(self.text)
        heading, element, praised = self.element.tag in HEADINGS, self.element, False
        while element:
            if element.aside:
                # A frame around the whole article says nothing, and an article's own header holds its title.
                if not element.holds_article and not (heading and element.tag == "header" and within_article(element)):
                    total += ASIDE
            elif element.odds <= 0 or not praised:
                total += element.odds
                praised |= element.odds > 0
            element = element.parent
        return total + heading


def within_article(element: Element) -> bool:
    while element := element.parent:
        if element.tag in ("article", "main"):
            return True
    return False


def text_blocks(page: str) -> list[Block]:
    """The page's blocks of text in order, with references decoded and white space joined."""
    found: list[Block] = []
    element = Element("html", "", None)
    parts: list[str] = []
    linked, link = 0, None  # letters inside links so far, and the element that an open link stands in
    at, size = 0, len(page)

    def read(text: str) -> None:
        nonlocal linked
        if "&" in text:
            text = html.unescape(text)
        parts.append(text)
        if link:
            linked += len(text)

    def close_block() -> None:
        nonlocal linked
        if parts:
            text = " ".join("".join(parts).split())
            if text:
                found.append(Block(text, min(linked, len(text)), element))
            parts.clear()
        linked = 0

    while at < size:
        mark = page.find("<", at)
        if mark < 0:
            read(page[at:])
            break
        if mark > at:
            read(page[at:mark])
        tag = TAG.match(page, mark)
        if not tag:
            read("<")
            at = mark + 1
            continue
        at = tag.end()
        closing, name, attributes = tag.group(1, 2, 3) if tag.group(2) else tag.group(4, 5, 6)
        if not name:
            continue
        name = name.lower()
        if name in UNREAD:
            if not closing and not attributes.endswith("/"):
                at = skipped(page, at, name)
            parts.append(" " * (name not in ("script", "style", "template")))
        elif name == "a":
            link = None if closing else element
        elif name == "br" or name in ("td", "th"):
            parts.append(" ")
        elif name == "hr":
            close_block()
        elif name in BLOCKS:
            close_block()
            if closing:
                open_one = element
                while open_one and open_one.tag != name:
                    open_one = open_one.parent
                if open_one and open_one.parent:
                    element = open_one.parent
            else:
                if element.tag == "p" or element.tag in HEADINGS:
                    element = element.parent
                if name in ENDS:
                    ended, bounds = ENDS[name]
                    open_one = element
                    while open_one and open_one.tag not in ended and open_one.tag not in bounds:
                        open_one = open_one.parent
                    if open_one and open_one.tag in ended:
                        element = open_one.parent
                element = Element(name, attributes, element)
            if link and element.depth < link.depth:
                link = None
    close_block()
    return found


def skipped(page: str, at: int, name: str) -> int:
    """Where the element ``name`` that was opened before ``at`` ends."""
    depth = 1
    for mark in re.compile(rf"<(/?){name}(?=[\s/>])[^>]*>", re.I).finditer(page, at):
        depth += -1 if mark.group(1) else name not in RAW
        if not depth:
            return mark.end()
    return len(page) if name in RAW else at


def proximity(a: Element, b: Element) -> int:
    """How many elements lie between two places in the document tree."""
    steps = 0
    while a is not b:
        if a.depth >= b.depth:
            a = a.parent
        else:
            b = b.parent
        steps += 1
    return steps


def ties(blocks: list[Block]) -> list[dict[int, float]]:
    """For each block, the blocks it is tied to and how strongly."""
    tied: list[dict[int, float]] = [{} for _ in blocks]
    last: dict[int, int] = {}  # by parent element, its last block so far
    for i, block in enumerate(blocks):
        parent = block.element.parent or block.element
        near = [(last[id(parent)], SIBLINGS)] if id(parent) in last else []
        if i:
            near.append((i - 1, NEIGHBOURS / max(1, proximity(block.element, blocks[i - 1].element) - 1)))
        for other, strength in near:
            tied[i][other] = tied[other][i] = tied[i].get(other, 0.0) + strength
        last[id(parent)] = i
    return tied


def minimum_cut(odds: list[float], tied: list[dict[int, float]]) -> list[bool]:
    """Which nodes lie on the side of the source in a minimum cut.

    A node's positive odds are its capacity from the source, negative ones that
    to the sink.
    """
    odds, side = list(odds), [None] * len(odds)
    # A node whose odds outweigh all its ties is on their side in every minimum cut; its ties then add to its neighbours' odds.
    due = deque(range(len(odds)))
    while due:
        i = due.popleft()
        if side[i] is None and abs(odds[i]) > sum(c for j, c in tied[i].items() if side[j] is None):
            side[i] = odds[i] > 0
            for j, capacity in tied[i].items():
                if side[j] is None:
                    odds[j] += capacity if side[i] else -capacity
                    due.append(j)
    rest = [i for i, s in enumerate(side) if s is None]
    if rest:
        for i, s in zip(rest, source_side(rest, odds, tied)):
            side[i] = s
    return side


def source_side(nodes: list[int], odds: list[float], tied: list[dict[int, float]]) -> list[bool]:
    """Dinic's maximum flow among ``nodes``; says which of them the source still reaches."""
    source, sink = -1, -2
    left: dict[int, dict[int, float]] = {source: {}, sink: {}}
    for i in nodes:
        left[i] = {j: c for j, c in tied[i].items()}
    for i in nodes:
        left[i] = {j: c for j, c in left[i].items() if j in left}
        left[source][i], left[i][source] = max(odds[i], 0.0), 0.0
        left[i][sink], left[sink][i] = max(-odds[i], 0.0), 0.0
    while True:
        level, queue = {source: 0}, deque([source])
        while queue:
            i = queue.popleft()
            for j, capacity in left[i].items():
                if capacity > 1e-9 and j not in level:
                    level[j] = level[i] + 1
                    queue.append(j)
        if sink not in level:
            return [i in level for i in nodes]
        ways, path = {i: list(left[i]) for i in level}, [source]
        while path:
            i = path[-1]
            if i == sink:
                flow = min(left[a][b] for a, b in zip(path, path[1:]))
                for a, b in zip(path, path[1:]):
                    left[a][b] -= flow
                    left[b][a] += flow
                path = [source]
            elif not ways[i]:
                level[i] = -1
                path.pop()
            elif left[i][j := ways[i][-1]] > 1e-9 and level.get(j) == level[i] + 1:
                path.append(j)
            else:
                ways[i].pop()


def main_text(page: str) -> str:
    """The page's article: its content blocks in order, parted by empty lines."""
    blocks = text_blocks(page)
    content = minimum_cut([block.odds() for block in blocks], ties(blocks))
    return "\n\n".join(block.text for block, kept in zip(blocks, content) if kept)


def extract(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Replace every whole page by its main text: all other columns and ``text``.

    Menus, headers, footers, sidebars, notices, adverts, forms and reader
    comments are left out.  A page without an article, or a NULL one, has an
    empty text; repeated rows each get a result.
    """
    others = [f for f in pages.schema.fields if f.name not in (html_col, "text")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page or "") for page in batch.column(len(others)).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], [*(f.name for f in others), "text"])

    columns = [pages[f"`{f.name}`"] for f in others]
    return pages.select(*columns, html_col).mapInArrow(run, T.StructType([*others, T.StructField("text", T.StringType(), False)]))
