"""The main text of web pages, cut from the rest by a minimum cut.

A page is read into text blocks (the text between block-level tags). A small
classifier gives each block a cost for calling it content and one for calling it
boilerplate, from the elements around it, their class and id names, its length
and the share of its text inside links. These costs are the capacities to the
two terminals of a graph; neighbouring blocks, and blocks under the same parent
more strongly, are joined by edges that cost something to separate. The minimum
cut, found by augmenting paths, is the cheapest labelling of the whole page.

Elements that never show article text (scripts, styles, forms, navigation) are
not read as blocks at all.
"""

from __future__ import annotations

import html
import re
from collections import deque
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|noscript|template|textarea|svg|title)\b.*?(?:</\1\s*>|$)"
    r"|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_PARTS = re.compile(r"[A-Za-z][a-z]*|[A-Z]+")
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none""", re.I)

#: Elements inside a line of text; every other one begins and ends a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark math "
                   "output q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Evidence of an element against (above 0) or for its text being part of the article.
ELEMENTS = {"nav": 9, "header": 5, "footer": 8, "aside": 8, "form": 9, "button": 9, "select": 9, "dialog": 8,
            "menu": 8, "iframe": 9, "head": 9, "article": -4, "main": -3, "p": -1, "h1": -2, "h2": -1, "h3": -1,
            "blockquote": -1, "pre": -1, "figcaption": -1}
#: The same for words in class, id and role names.
NAMES = dict.fromkeys(
    "ad ads advert advertisement advertising banner sponsor sponsored promo cookie cookies consent gdpr notice notices "
    "popup modal newsletter subscribe signup login nav navbar navigation menu breadcrumb breadcrumbs sidebar aside "
    "widget related recommended footer header masthead comment comments reply replies disqus respond share sharing "
    "social pagination pager toolbar search copyright legal alert contentinfo complementary".split(), 8) | {
    "article": -3, "content": -2, "post": -1, "entry": -2, "story": -3, "main": -3, "body": -1, "text": -1}
#: Elements around the whole page or article: names of other parts on them tell how the page looks.
WHOLE = frozenset(["html", "body", "main"])
#: Words that make a name tell of a state or a subject: has-header, nav-open, category-social.
STATES = frozenset("has with no without is open opened closed collapsed enabled disabled sticky fixed category tag".split())
_CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
           "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


class Block(NamedTuple):
    text: str
    evidence: float   # of the elements around it; above 0 speaks for boilerplate
    linked: float     # share of its characters inside links
    parent: int       # number of the element that holds the block's element


def _evidence(tag: str, attributes: str) -> float:
    found = ELEMENTS.get(tag, 0)
    if attributes:
        for match in _NAMES.finditer(attributes):
            names = [[w.lower() for w in _PARTS.findall(name)] for name in (match[1] or match[2] or match[3] or "").split()]
            values = [NAMES[w] for words in names if STATES.isdisjoint(words) for w in words if w in NAMES]
            if tag in WHOLE:
                values = [value for value in values if value < 0]
            if values:
                found += max(values) if max(values) > 0 else min(values)
        if _HIDDEN.search(attributes):
            found += 9
    return found


def read_blocks(page: str) -> list[Block]:
    """The text blocks of a page in order; character references decoded, white space made one space."""
    blocks: list[Block] = []
    #: (tag, number, evidence with that of all elements around)
    stack: list[tuple[str, int, float]] = [("", 0, 0.0)]
    pieces: list[str] = []
    links = linked = number = 0

    def close() -> None:
        nonlocal linked
        if pieces:
            if text := " ".join(html.unescape("".join(pieces)).split()):
                blocks.append(Block(text, stack[-1][2], min(1.0, linked / len(text)), stack[-2][1] if len(stack) > 1 else 0))
            pieces.clear()
        linked = 0

    at = 0
    for match in _TOKEN.finditer(page):
        if at < match.start():
            piece = page[at:match.start()]
            pieces.append(piece)
            linked += len(piece) * (links > 0)
        at = match.end()
        if not (tag := match[3]):
            continue
        tag, ends = tag.lower(), bool(match[2])
        if tag in INLINE:
            if tag == "a":
                links = max(0, links - 1) if ends else links + 1
            elif tag == "br":
                pieces.append(" ")
            continue
        close()
        if ends:
            if any(tag == s[0] for s in stack):
                while stack.pop()[0] != tag:
                    pass
                links = 0
        elif tag not in VOID:
            if stack[-1][0] in _CLOSES.get(tag, ()):
                stack.pop()
            number += 1
            stack.append((tag, number, stack[-1][2] + _evidence(tag, match[4])))
    pieces.append(page[at:])
    close()
    return blocks


def content_labels(blocks: list[Block], smooth: float = 0.6, kin: float = 0.9) -> list[bool]:
    """Whether each block is content: the minimum cut of the page's graph.

    ``smooth`` is the cost of parting two neighbours, ``kin`` that for neighbours under one parent in
    addition.
    """
    n = len(blocks)
    source, sink = n, n + 1
    edges: list[dict[int, float]] = [{} for _ in range(n + 2)]
    for k, b in enumerate(blocks):
        words = b.text.count(" ") + 1
        lean = 1.0 + min(words, 30) / 15 - b.evidence - 4 * b.linked  # above 0: content
        if lean > 0:
            edges[source][k], edges[k][source] = lean, 0.0
        else:
            edges[k][sink], edges[sink][k] = -lean, 0.0
        if k:
            cost = smooth + kin * (b.parent == blocks[k - 1].parent)
            edges[k][k - 1] = edges[k - 1][k] = cost
    while True:
        came = {source: source}
        queue = deque([source])
        while queue and sink not in came:
            a = queue.popleft()
            for b, room in edges[a].items():
                if room > 1e-12 and b not in came:
                    came[b] = a
                    queue.append(b)
        if sink not in came:
            return [k in came for k in range(n)]
        path, b = [], sink
        while b != source:
            path.append((came[b], b))
            b = came[b]
        flow = min(edges[a][b] for a, b in path)
        for a, b in path:
            edges[a][b] -= flow
            edges[b][a] += flow


def main_text(page: str) -> str:
    """The content blocks of a page, joined by an empty line; empty if it has none."""
    blocks = read_blocks(page)
    return "\n\n".join(b.text for b, content in zip(blocks, content_labels(blocks)) if content)


def main_text_column(page: Column) -> Column:
    """The main text of each page in a string column."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) if p else "" for p in pages], dtype=object)

    return extract(page)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text, n_chars (code points).

    A null or empty page, and one without content, has an empty text. Repeated rows are read each for
    itself; other columns of ``pages`` are not read.
    """
    return (pages.select("page_id", "url", main_text_column(F.col("html").cast("string")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
