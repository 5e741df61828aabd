"""Main text of web pages by tag-path ratios.

Text is gathered per path of tags from the root to its block; steps that hold other blocks carry their
class and id.  A path's text length, without links, and its punctuation, both smoothed over the
neighbouring blocks of one container and multiplied, tell running text from furniture.  The blocks of the paths above a
threshold are the article.  Besides them only these stay: headings and other short blocks that lie in a container
of running text or between its blocks and aren't mainly links, and the page's title above that container.

A null or empty page, or one without running text, has an empty text.  Pages are worked on one by one, so repeated
rows give repeated results, and a very long page costs time in proportion to its length and depth.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tabscore.llm.text import small_batches

#: Elements whose text is never part of an article.
FURNITURE = frozenset(
    "head script style noscript template nav footer aside form button select textarea input label iframe "
    "object embed svg canvas audio video dialog menu".split())
#: The same, said by a class, an id or a role: alone, as the last part of a name (site-footer), or before a part of a page (ad-slot).
FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "contentinfo cookie cookies disclaimer dialog disqus footer menu modal nav navbar navigation newsletter notice "
    "notices notification pagination popup promo promoted promotion related replies respond search share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar widget".split())
PAGE_PARTS = frozenset(
    "area articles bar block body bottom box button buttons container content form header inner item items left link "
    "links list menu panel posts right section slot text thread title top unit widget wrap wrapper".split())
#: A name that begins so says what else is on the page, as in has-sidebar.
ABOUT_PAGE = frozenset("has is no with without".split())
#: Formatting inside a block; it neither ends one nor counts in a path.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: A new one of these ends an open one, up to the element that holds them.
SIBLINGS = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
            "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
HOLDERS = frozenset("article main section div ul ol dl table body blockquote".split())
ARTICLES = ("article", "main")
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that hold blocks; a path tells those of one tag apart by class and id.
CONTAINERS = frozenset("html body article main section div header table td center fieldset details".split())
#: The share of the best path's score that marks a path as running text: in the same container or article, and elsewhere.
THRESHOLD = 0.2
THRESHOLD_ELSEWHERE = 0.5
_PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？]")


def is_furniture_name(name: str) -> bool:
    """Whether a class, id or role says that its element isn't part of an article."""
    parts = [part for part in re.split(r"[_-]+", name.lower().rstrip("0123456789")) if part]
    if not parts or parts[0] in ABOUT_PAGE:
        return False
    return parts[-1] in FURNITURE_NAMES or (parts[0] in FURNITURE_NAMES and PAGE_PARTS.issuperset(parts[1:]))


@dataclass
class Block:
    path: tuple[str, ...]
    text: str
    link_chars: int

    @property
    def tag(self) -> str:
        return self.path[-1] if self.path else ""

    @property
    def container(self) -> tuple[str, ...]:
        """The path down to the innermost element that holds blocks."""
        depth = len(self.path)
        while depth and self.path[depth - 1].partition(".")[0] not in CONTAINERS:
            depth -= 1
        return self.path[:depth]

    @property
    def mainly_links(self) -> bool:
        return 2 * self.link_chars > len(self.text)


class _Blocks(HTMLParser):
    """The page's blocks outside furniture."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, bool]] = []  # tag, step of the path, furniture
        self.hidden = self.links = 0
        self.blocks: list[Block] = []
        self.text: list[str] = []
        self.link_chars = 0

    def _end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append(Block(tuple(step for _, step, _ in self.open if step), text, self.link_chars))
        self.text, self.link_chars = [], 0

    def _close(self, depth: int) -> None:
        if any(step or furniture for _, step, furniture in self.open[depth:]):
            self._end_block()
        self.hidden -= sum(furniture for _, _, furniture in self.open[depth:])
        self.links -= sum(tag == "a" for tag, _, _ in self.open[depth:])
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self._end_block()
            for depth in range(len(self.open) - 1, -1, -1):
                if self.open[depth][0] in SIBLINGS.get(tag, ()):
                    self._close(depth)
                elif self.open[depth][0] in HOLDERS:
                    break
            if tag == "body" and self.open and self.open[-1][0] == "head":
                self._close(len(self.open) - 1)
        if tag in VOID:
            return
        names = [name for key, value in attrs if key in ("class", "id", "role") and value for name in value.split()]
        page_header = tag == "header" and not any(t in ARTICLES for t, _, _ in self.open)
        named = tag not in ("html", "body", *ARTICLES) and any(map(is_furniture_name, names))
        furniture = tag in FURNITURE or page_header or named
        if furniture:
            self._end_block()
        step = "" if tag in INLINE else ".".join([tag, *sorted(names)]) if tag in CONTAINERS else tag
        self.open.append((tag, step, furniture))
        self.hidden += furniture
        self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                self._close(depth)
                return
            if tag in INLINE and self.open[depth][1]:
                return  # ends nothing in this block

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.text.append(data)
            if self.links:
                self.link_chars += len(data)


def _smooth(values: list[int], containers: list[tuple[str, ...]]) -> list[float]:
    """Each value with a quarter of either neighbour's in the same container."""
    near = lambda i, j: values[j] if 0 <= j < len(values) and containers[i] == containers[j] else values[i]
    return [0.25 * near(i, i - 1) + 0.5 * value + 0.25 * near(i, i + 1) for i, value in enumerate(values)]


def path_scores(blocks: list[Block]) -> dict[tuple[str, ...], tuple[float, int]]:
    """Per path, how much its blocks look like running text on average, and how many there are."""
    containers = [block.container for block in blocks]
    lengths = _smooth([max(0, len(block.text) - block.link_chars) for block in blocks], containers)
    marks = _smooth([len(_PUNCTUATION.findall(block.text)) for block in blocks], containers)
    sums: dict[tuple[str, ...], list[float]] = defaultdict(lambda: [0.0, 0.0, 0])
    for block, length, mark in zip(blocks, lengths, marks, strict=True):
        total = sums[block.path]
        total[0], total[1], total[2] = total[0] + length, total[1] + mark, total[2] + 1
    return {path: (length / n * (1 + mark / n), int(n)) for path, (length, mark, n) in sums.items()}


def _article(path: tuple[str, ...], container: tuple[str, ...]) -> tuple[str, ...]:
    """The path down to the article or main element around a block, or else its container."""
    return next((path[:i + 1] for i, step in enumerate(path) if step.partition(".")[0] in ARTICLES), container)


def select_blocks(blocks: list[Block]) -> list[Block]:
    """The blocks that belong to the article, in page order."""
    scores = path_scores(blocks)
    best = max(blocks, key=lambda block: scores[block.path][0] * scores[block.path][1], default=None)
    if best is None or not scores[best.path][0]:
        return []
    home, top = _article(best.path, best.container), scores[best.path][0]
    running = [scores[block.path][0] >= top * (THRESHOLD if block.path[:len(home)] == home else THRESHOLD_ELSEWHERE) for block in blocks]
    holders = {block.container for block, runs in zip(blocks, running, strict=True) if runs}
    first, last = running.index(True), len(running) - 1 - running[::-1].index(True)

    def belongs(i: int, block: Block) -> bool:
        if running[i]:
            return True
        if block.tag == "h1" and any(holder[:len(block.container)] == block.container for holder in holders):
            return True
        return not block.mainly_links and (block.container in holders or (first < i < last and block.path[:len(home)] == home))

    return [block for i, block in enumerate(blocks) if belongs(i, block)]


def extract_main_text(html: str | None) -> str:
    """The article's blocks in page order, joined by blanks; empty if there is none."""
    page = _Blocks()
    page.feed(html or "")
    page.close()
    page._end_block()
    return " ".join(block.text for block in select_blocks(page.blocks))


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, the main text of html, and n_chars, its length.  A null page has an empty text."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                texts = [extract_main_text(html.as_py()) for html in part.column(2)]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    kinds = dict(pages.dtypes)
    return pages.select("page_id", "url", "html").transform(small_batches).mapInArrow(extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long")


def extract_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of all pages."""
    return extract_pages(spark.read.parquet(f"{sf_dir}/pages.parquet"))
