"""Main text of raw web pages by the distribution of text over their blocks.

Markup is cut into blocks at block-level tags.  Text inside elements that hold
no article text by their kind (scripts, menus, footers, forms) is left out.  So is
that of elements whose class, id or role names page furniture (adverts, notices,
comments), unless they hold nearly all of the page's text.  Links have no weight.
Weights are summed over a sliding window of blocks; the text surges where the sum
first passes the threshold and dives where it falls back.  Stretches of one
container belong together, with the short blocks between them; those with most
text are the article, with the short closing blocks that follow directly.
Article marks only refine its bounds: marked text is kept or left as a whole.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements whose content is raw text up to their own end tag, never shown as text.
RAW_ELEMENTS = "script style template noscript textarea iframe svg math title object canvas xmp noembed noframes"
# Elements that hold menus, forms and page furniture.
FURNITURE_ELEMENTS = "head nav header footer aside form menu dialog select button fieldset"
# Words in class, id, role or label that name page furniture.
FURNITURE_NAMES = (
    "ad ads adv advert adverts advertisement advertising advertorial banner sponsor sponsored promo promotion "
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar tabs header masthead footer sidebar "
    "aside complementary contentinfo widget related recommended recommendations share sharing social follow newsletter "
    "subscribe subscription signup login search form cookie cookies consent gdpr notice notices alert popup modal "
    "overlay dialog disclaimer copyright comment comments commentlist respond replies reply disqus discussion "
    "hidden skip"
)
# Words that only say where or in what form such furniture stands, as in "ad-slot" or "site-footer".
PLACING_NAMES = (
    "area bar block body bottom box btn button buttons center column container content desktop fixed global group grid "
    "icon icons inline inner item items left link links list main mobile module page panel post posts primary right row "
    "secondary section site slot small sticky sub thread title top unit wrap wrapper x"
)
# Elements that flow within a line; every other tag ends a block.
INLINE_ELEMENTS = (
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr"
)
# Elements that divide a text but do not hold one of their own.
DIVIDING_ELEMENTS = (
    "p h1 h2 h3 h4 h5 h6 hgroup ul ol li dl dt dd blockquote pre figure figcaption table thead tbody tfoot tr td th "
    "caption center address details summary article section"
)
# Elements without content.
VOID_ELEMENTS = "area base br col embed hr img input link meta param source track wbr"

_RAW, _FURNITURE, _NAMES, _PLACING, _INLINE, _DIVIDING, _VOID = (
    frozenset(x.split())
    for x in (
        RAW_ELEMENTS,
        FURNITURE_ELEMENTS,
        FURNITURE_NAMES,
        PLACING_NAMES,
        INLINE_ELEMENTS,
        DIVIDING_ELEMENTS,
        VOID_ELEMENTS,
    )
)
_BLANK_BETWEEN = frozenset(("br", "td", "th", "option"))
_TAG = re.compile(
    r"""<!--.*?(?:--!?>|\Z)"""
    r"""|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<attrs>(?:[^>"']|"[^"]*"|'[^']*')*+)>"""
    r"""|<[!?/][^>]*>""",
    re.S,
)
# The same without regard to quotes, for pages in which a quote is never closed.
_PLAIN_TAG = re.compile(
    r"""<!--.*?(?:--!?>|\Z)|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<attrs>[^>]*)>|<[!?/][^>]*>""", re.S
)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|aria-label|hidden|style)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.I)
_WORDS = re.compile(r"[a-z]+")


class Block(NamedTuple):
    """One block of a page: text, weight, article (0: none), furniture passed before it, container, and named element."""

    text: str
    weight: int
    article: int
    section: int
    container: int
    named: int


def _names_furniture(value: str) -> bool:
    """Whether one of the names in a class, id, role or label stands for page furniture as a whole."""
    for name in value.split():
        words = set(_WORDS.findall(name))
        if not words.isdisjoint(_NAMES) and words <= _NAMES | _PLACING:
            return True
    return False


def _is_furniture(name: str, attributes: str) -> tuple[bool, bool]:
    """Whether an element is furniture by its kind or hidden, and whether it is by its names."""
    if name in ("html", "body", "article", "main"):
        return False, False
    if name in _FURNITURE:
        return True, False
    named = False
    for key, value in _ATTRIBUTE.findall(attributes) if "=" in attributes or "hidden" in attributes else ():
        key, value = key.lower(), value.lower()
        if key == "hidden" or key == "style" and "display:none" in value.replace(" ", ""):
            return True, False
        named = named or key != "style" and _names_furniture(value.strip("\"'"))
    return named and name in _INLINE, named and name not in _INLINE


class _Page:
    """Walks the markup of one page once and collects its blocks."""

    def __init__(self, markup: str) -> None:
        self.blocks: list[Block] = []
        self.pieces: list[str] = []
        self.linked = 0
        self.open: list[tuple[str, bool, int, int, int]] = []
        self.around = [0]  # for each element named as furniture, the one around it
        self.counts: dict[str, int] = {}
        self.inline: list[dict[str, int]] = [{}]  # for each open block-level element, the inline ones open in it
        self.furniture = self.articles = self.article = self.section = self.containers = 0
        self.named = 0
        at, last, tags = 0, markup.rfind(">") + 1, _TAG
        while (start := markup.find("<", at, last)) >= 0:
            tag = tags.match(markup, start, last)
            if not tag and tags is _TAG and markup[start + 1 : start + 3].strip("/")[:1].isalpha():
                tags = _PLAIN_TAG
                continue
            if not tag:
                self.text(markup[at : start + 1])
                at = start + 1
                continue
            self.text(markup[at:start])
            at = tag.end() if tag.end() < last or not tag[0].startswith("<!--") or tag[0].endswith(">") else len(markup)
            name = (tag["name"] or "").lower()
            if not name:
                continue
            if tag["end"]:
                self.end(name)
            elif name in _RAW:
                close = re.compile(f"</{re.escape(name)}[^>]*>", re.I).search(markup, at, last)
                at = close.end() if close else len(markup)
            else:
                self.start(name, tag["attrs"])
        self.text(markup[at:])
        self.close_block()

    def shown(self) -> list[Block]:
        """The blocks outside elements named as furniture, but for those that hold nearly all of the (marked) text."""
        held = [0] * len(self.around)
        marked = any(block.article and block.weight for block in self.blocks)
        for block in self.blocks:
            held[block.named] += block.weight if block.article or not marked else 0
        for named in range(len(held) - 1, 0, -1):
            held[self.around[named]] += held[named]
        shown = [True] * len(held)
        for named in range(1, len(held)):
            shown[named] = shown[self.around[named]] and 10 * held[named] > 9 * held[0]
        return [block for block in self.blocks if shown[block.named]]

    def text(self, raw: str) -> None:
        if raw and not self.furniture:
            self.pieces.append(html.unescape(raw))
            if self.counts.get("a"):
                self.linked += len(raw)

    def container(self) -> int:
        return self.open[-1][2] if self.open else 0

    def close_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.blocks.append(Block(text, max(0, len(text) - self.linked), self.article, self.section, self.container(), self.named))
        self.pieces, self.linked = [], 0

    def start(self, name: str, attributes: str) -> None:
        if name in _BLANK_BETWEEN:
            self.pieces.append(" ")
        elif name not in _INLINE:
            self.close_block()
        if name in _VOID:
            return
        if name in ("article", "main", "body") and not self.article:
            while self.furniture:
                self.pop()
        (furniture, named), outer, container, around = _is_furniture(name, attributes), self.article, self.container(), self.named
        if name not in _INLINE and name not in _DIVIDING:
            self.containers += 1
            container = self.containers
        if name in ("article", "main") and not self.furniture and (name == "article" or not self.article):
            if not self.counts.get("article"):
                self.articles += 1
                self.article = self.articles
        self.open.append((name, furniture, container, outer, around))
        self.counts[name] = self.counts.get(name, 0) + 1
        if name in _INLINE:
            self.inline[-1][name] = self.inline[-1].get(name, 0) + 1
        else:
            self.inline.append({})
        self.furniture += furniture
        self.section += furniture or named
        if named:
            self.around.append(around)
            self.named = len(self.around) - 1

    def pop(self) -> str:
        name, furniture, _, outer, self.named = self.open.pop()
        self.counts[name] -= 1
        if name in _INLINE:
            self.inline[-1][name] -= 1
        else:
            self.inline.pop()
        self.furniture -= furniture
        if name in ("article", "main"):
            self.article = outer
        return name

    def end(self, name: str) -> None:
        if name not in _INLINE and name not in _BLANK_BETWEEN:
            self.close_block()
        if not (self.inline[-1] if name in _INLINE else self.counts).get(name):
            return
        while self.pop() != name:
            pass


def _dense_stretches(weights: np.ndarray, window: int, threshold: int) -> list[tuple[int, int]]:
    """Blocks from each surge to its dive of the windowed sums."""
    sums = np.convolve(weights, np.ones(window, np.int64))[window - 1 :]
    dense = sums >= max(1, min(threshold, int(sums.max()) // 2))
    edges = np.flatnonzero(np.diff(np.concatenate(([False], dense, [False])).astype(np.int8)))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def _article_bounds(blocks: list[Block], window: int, threshold: int) -> tuple[int, int]:
    """First and last block of the joined stretches with most text."""
    stretches = _dense_stretches(np.array([b.weight for b in blocks]), window, threshold)
    held = [{b.container for b in blocks[first:last] if b.weight} for first, last in stretches]
    latest = {container: i for i, containers in enumerate(held) for container in containers}
    joined: list[tuple[int, int]] = []
    reach = -1
    for i, (first, last) in enumerate(stretches):
        if i <= reach:
            first = joined.pop()[0]
        joined.append((first, last))
        reach = max(reach, *(latest[container] for container in held[i]))
    total = np.concatenate(([0], np.cumsum([b.weight for b in blocks])))
    first, last = max(joined, key=lambda g: (total[g[1]] - total[g[0]], -g[0]))
    while not blocks[first].weight:
        first += 1
    while last < len(blocks) and blocks[last].weight and blocks[last].section == blocks[last - 1].section:
        last += 1
    return first, last


def main_text(markup: str | None, window: int = 3, threshold: int = 86) -> str:
    """The article of one page: its blocks in page order, joined by an empty line.

    White space inside a block becomes one blank and character references are
    decoded.  Null, empty and text-free pages give an empty text.
    """
    blocks = _Page(markup or "").shown()
    if not any(b.weight for b in blocks):
        return "\n\n".join(b.text for b in blocks if b.article)
    first, last = _article_bounds(blocks, window, threshold)
    marked: dict[int, int] = {}
    for block in blocks[first:last]:
        marked[block.article] = marked.get(block.article, 0) + block.weight
    most = max(marked, key=lambda article: (marked[article], -article))
    wanted = {article for article, weight in marked.items() if article and weight} if most else {0}
    kept = [b for i, b in enumerate(blocks) if b.article in wanted and (b.article or first <= i < last)]
    return "\n\n".join(b.text for b in kept)


def _extracted(batches: Iterator[pa.RecordBatch], window: int, threshold: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page.as_py(), window, threshold) for page in batch.column("html")]
        columns = [*batch.columns[:-1], pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["id", "url", "text", "n_chars"])


def extract_pages(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    window: int = 3,
    threshold: int = 86,
) -> DataFrame:
    """The main text of every page: one row (id, url, ``text``, ``n_chars``) per input row.

    ``n_chars`` counts code points.  Null or empty markup gives an empty text;
    ids and urls may be null or repeated; other columns are ignored.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    schema = f"id {kinds['id']}, url {kinds['url']}, text string, n_chars long"
    return (
        rows.mapInArrow(lambda batches: _extracted(batches, window, threshold), schema)
        .withColumnRenamed("id", id_col)
        .withColumnRenamed("url", url_col)
    )
