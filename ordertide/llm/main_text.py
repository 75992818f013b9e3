"""Main text of web pages by tag-path ratios.

A page is cut into blocks of text. For every root-to-leaf tag path the length of its text and
its punctuation are added up, links apart. Both are smoothed over neighbouring paths
in page order and fused into one score. Paths that reach a share of the best score are content,
and the elements that hold them select the blocks of the article. Parts that mark
themselves as something else (menus, footers, adverts, forms, comments ...) do not take part, unless they hold
most of the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Share of the best path's score from which a path counts as content.
THRESHOLD = 0.2

#: Elements whose text is never part of an article.
OTHER_TAGS = frozenset(
    "head title script style noscript template nav header footer aside form button select textarea"
    " iframe object svg canvas audio video dialog menu".split()
)
#: Words in a class, id or role that mark the same.
OTHER_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar"
    " navigation menu breadcrumb breadcrumbs pagination pager footer header masthead sidebar aside widget"
    " complementary contentinfo notice notices cookie cookies consent gdpr popup modal overlay newsletter subscribe"
    " signup login share sharing social related recommended comment comments reply replies respond disqus form search toolbar".split()
)
#: Those that can hold a whole page all the same. The text of the others is not even read.
WRAPPER_TAGS = frozenset(["form"])
UNREAD_TAGS = OTHER_TAGS - WRAPPER_TAGS
BLOCK_TAGS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td"
    " tfoot th thead tr ul caption".split()
)
EMPTY_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a start tag ends when one is open, and the elements past which it does not look.
ENDS = {
    "li": ("li", "ul ol menu"),
    "dt": ("dt dd", "dl"),
    "dd": ("dt dd", "dl"),
    "tr": ("tr", "table"),
    "td": ("td th", "table tr"),
    "th": ("td th", "table tr"),
    "option": ("option", "select"),
}
PARAGRAPH_SCOPE = "table td th caption button object html"
WORDS = re.compile(r"[a-z]+")
PUNCTUATION = re.compile(r"[.,;:!?¡¿…。，！？]")


class Element(NamedTuple):
    """An open element: its tag, its node, the path down to it and to the block-level element around it."""

    tag: str
    node: int
    path: int
    block_path: int


@dataclass
class Block:
    """Text between two block-level tags."""

    node: int
    path: int
    in_article: bool
    parts: list[str] = field(default_factory=list)
    leaves: list[tuple[int, str]] = field(default_factory=list)

    @property
    def text(self) -> str:
        return " ".join("".join(self.parts).split())


class PageReader(HTMLParser):
    """Collects the text blocks of a page with their elements and tag paths.

    Elements are nodes and paths are numbers that know their parent, so that work and memory grow with the page, not with
    its depth. Node 0 and path 0 stand for the page itself.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[Element] = []
        self.places: dict[str, list[int]] = {}
        self.node_parents, self.marked = [0], [False]
        self.path_parents, self.paths = [0], {}
        self.unread = 0
        self.blocks: list[Block] = []
        self.block: Block | None = None

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Marked sections mean nothing in HTML: they are comments up to the next bracket."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else -1

    def _last(self, tags: Iterable[str]) -> int:
        return max((self.places[t][-1] for t in tags if self.places.get(t)), default=-1)

    def _close(self, names: Iterable[str], scope: Iterable[str] = ()) -> None:
        at = self._last(names)
        if at < 0 or at < self._last(scope):
            return
        while len(self.open) > at:
            tag = self.open.pop().tag
            self.places[tag].pop()
            self.unread -= tag in UNREAD_TAGS
            if tag in BLOCK_TAGS:
                self.block = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ENDS:
            names, scope = ENDS[tag]
            self._close(names.split(), scope.split())
        if tag in BLOCK_TAGS:
            self._close(("p",), PARAGRAPH_SCOPE.split())
            self.block = None
        if tag in EMPTY_TAGS:
            if self.block and tag == "br":
                self.block.parts.append("\n")
            return
        named = [v for k, v in attrs if k in ("class", "id", "role") and v]
        marked = tag in WRAPPER_TAGS or (tag not in ("html", "body") and not OTHER_NAMES.isdisjoint(WORDS.findall(" ".join(named).lower())))
        around = self.open[-1] if self.open else Element("", 0, 0, 0)
        self.node_parents.append(around.node)
        self.marked.append(marked)
        path = self.paths.setdefault((around.path, ".".join([tag, *named])), len(self.path_parents))
        if path == len(self.path_parents):
            self.path_parents.append(around.path)
        self.places.setdefault(tag, []).append(len(self.open))
        self.open.append(Element(tag, len(self.marked) - 1, path, path if tag in BLOCK_TAGS else around.block_path))
        self.unread += tag in UNREAD_TAGS

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # a slash does not close an element in HTML

    def handle_endtag(self, tag: str) -> None:
        self._close((tag,), () if tag in BLOCK_TAGS else BLOCK_TAGS)

    def handle_data(self, data: str) -> None:
        if self.unread:
            return
        here = self.open[-1] if self.open else Element("", 0, 0, 0)
        if self.block is None:
            if not data.strip():
                return
            self.block = Block(here.node, here.block_path, bool(self.places.get("article") or self.places.get("main")))
            self.blocks.append(self.block)
        self.block.parts.append(data)
        self.block.leaves.append((here.path, "" if self.places.get("a") else data))

    def article_blocks(self) -> list[Block]:
        """Blocks with text outside the elements that mark themselves as something else.

        A form or a name is no such mark if the element holds half of the text around it or more, and no article lies outside:
        then it is a form around the whole page, or a wrapper named after the sidebar that it lacks.
        """
        blocks = [b for b in self.blocks if b.text]
        sizes, articles = [0] * len(self.marked), [0] * len(self.marked)
        for b in blocks:
            sizes[b.node] += len(b.text)
            articles[b.node] += b.in_article
        for node in range(len(sizes) - 1, 0, -1):
            sizes[self.node_parents[node]] += sizes[node]
            articles[self.node_parents[node]] += articles[node]
        dropped, around = [False] * len(sizes), [sizes[0]] * len(sizes)
        for node in range(1, len(sizes)):
            parent = self.node_parents[node]
            # What the text is compared with: that of the nearest marked element that stays, else of the page.
            around[node] = around[parent]
            dropped[node] = dropped[parent]
            if self.marked[node] and not dropped[parent]:
                dropped[node] = 2 * sizes[node] < around[parent] or articles[node] < articles[0]
                around[node] = sizes[node]
        return [b for b in blocks if not dropped[b.node]]


def smooth(values: np.ndarray) -> np.ndarray:
    """Weighted mean of each value and its two neighbours."""
    wide = np.pad(values, 1, mode="edge")
    return 0.25 * wide[:-2] + 0.5 * wide[1:-1] + 0.25 * wide[2:]


def path_scores(blocks: Iterable[Block]) -> dict[int, float]:
    """Score of every tag path: smoothed text length times smoothed punctuation."""
    length: dict[int, int] = {}
    marks: dict[int, int] = {}
    for path, text in (leaf for block in blocks for leaf in block.leaves):
        length[path] = length.get(path, 0) + len(text)
        marks[path] = marks.get(path, 0) + len(PUNCTUATION.findall(text))
    if not length:
        return {}
    fused = smooth(np.array([*length.values()], dtype=float)) * (1 + smooth(np.array([*marks.values()], dtype=float)))
    return dict(zip(length, np.sqrt(fused).tolist()))


def main_text(html: str | None, threshold: float = THRESHOLD) -> str:
    """The article of a page, its blocks joined by an empty line; empty if there is none."""
    reader = PageReader()
    reader.feed(html or "")
    reader.close()
    blocks = reader.article_blocks()
    scores = path_scores(blocks)
    best = max(scores.values(), default=0)
    if any(b.in_article for b in blocks):
        # Elements named article or main are believed if they hold the best path; else they are teasers beside a plain body.
        believed = any(b.in_article and any(scores[path] == best for path, _ in b.leaves) for b in blocks)
        blocks = [b for b in blocks if b.in_article == believed]
        scores = path_scores(blocks)
        best = max(scores.values(), default=0)
    # An element that holds a content path holds its headings, lists and short paragraphs too.
    inside = [False] * len(reader.path_parents)
    for b in blocks:
        if any(scores[path] >= threshold * best for path, _ in b.leaves):
            inside[reader.path_parents[b.path]] = True
    for path in range(1, len(inside)):
        inside[path] |= inside[reader.path_parents[path]]
    return "\n\n".join(b.text for b in blocks if inside[b.path])


def extract_main_text(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``pages`` with the columns ``text`` and ``n_chars`` (code points) instead of ``html``.

    White space inside a block becomes one space. A null, empty or unreadable page has an empty text. Repeated
    rows stay, an empty table gives an empty table, and other columns are carried along, but for
    those called ``text`` or ``n_chars``, which are replaced.
    """

    @F.pandas_udf("string")
    def text(html: pd.Series) -> pd.Series:
        return html.map(lambda page: main_text(page, threshold))

    others = [f"`{c}`" for c in pages.columns if c not in ("html", "text", "n_chars")]
    found = pages.select(*others, text.asNondeterministic()(F.col("html").cast("string")).alias("text"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet")).select("page_id", "url", "text", "n_chars")
