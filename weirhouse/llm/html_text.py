"""Extract the main text of web pages using text-to-tag ratios.

The parser splits a page into lines, one per block element. Each line's text-to-tag ratio is
smoothed with a Gaussian, and the lines are clustered into sparse and dense ones (Weninger et al.,
"CETR: Content Extraction via Tag Ratios", 2010). The dense lines determine the content region,
which is expanded to their enclosing element so that titles and short paragraphs are not lost.

Ratios cannot distinguish an article from a long comment or notice, so text marked as boilerplate
by its tag, role or class is treated as having zero length.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from weirhouse.llm.arrays import lengths_to_offsets

# HTML tags grouped by their role in text extraction.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = set("article body center div form html main td".split())
_BLOCK_TAGS = {
    *_HEADING_TAGS,
    *_CONTAINER_TAGS,
    *"address aside blockquote caption dd details dialog dl dt fieldset figcaption figure".split(),
    *"footer header hgroup hr li menu nav ol p pre section summary table th tr ul".split(),
}
_BOILERPLATE_TAGS = {
    *"aside audio button canvas dialog footer iframe label menu nav noscript object".split(),
    *"script select style svg template textarea title video".split(),
}
# Maps a start tag to the tags it implicitly closes when they are the innermost open block.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tokens in a class, id or role that indicate boilerplate or article content.
_BOILERPLATE_NAMES = {
    *"ad ads advert advertisement advertising adverts alert alertdialog banner breadcrumb".split(),
    *"breadcrumbs comment comments complementary consent contentinfo cookie cookies".split(),
    *"copyright dialog disclaimer discussion foot footer gdpr login masthead menu modal".split(),
    *"nav navbar navigation newsletter notice pager pagination popup promo recommended".split(),
    *"related replies reply respond search share sharing side sidebar signup social".split(),
    *"sponsor sponsored subscribe toolbar topbar widget".split(),
}
_ARTICLE_NAMES = set("article content entry post story".split())
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

_MAX_LINES_AFTER_TITLE = 4


def extract_main_text(pages: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Add a ``text`` column with the main content of each full ``html`` page, one line per block.

    Character references are decoded and whitespace within a block is collapsed. Null, empty and
    boilerplate-only pages produce empty text; malformed markup is parsed on a best-effort basis.
    All rows and other columns are preserved, and an existing ``text`` column is replaced.
    ``smoothing`` is the Gaussian's standard deviation, in lines.
    """

    @arrow_udf("string")
    def extract(htmls: pa.Array) -> pa.Array:
        htmls = htmls.fill_null("").cast(pa.large_binary()).to_pylist()
        texts = [main_text(html.decode(errors="replace"), smoothing) for html in htmls]
        return pa.array(texts, pa.string())

    return pages.withColumn("text", extract("html"))


def main_text(html: str, smoothing: float = 1.0) -> str:
    """Return the main content of a single HTML page."""
    page = _PageParser(html)
    lengths = np.array(
        [0 if line.is_furniture() else len(line.text) for line in page.lines]
    )
    if not lengths.any():
        return ""
    raw_ratios = lengths / [max(1, line.tags) for line in page.lines]
    ratios = gaussian_smooth(raw_ratios, smoothing)
    # Cap the threshold so the best content line is dense even if smoothing favours its neighbours.
    threshold = min(cluster_threshold(ratios), ratios[lengths > 0].max())
    is_dense = (lengths > 0) & (ratios >= threshold)
    weights = np.ceil(lengths * ratios * is_dense).astype(np.int64)
    region = page.region(weights, is_dense & (raw_ratios >= threshold))
    indices = [i for i in region if lengths[i]]
    # Drop a trailing heading followed only by boilerplate, since it belongs to that boilerplate.
    if (
        len(indices) > 1
        and indices[-1] < region[-1]
        and page.lines[indices[-1]].block.tag in _HEADING_TAGS
    ):
        indices.pop()
    return "\n".join(page.lines[i].text for i in indices)


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Convolve ``values`` with a Gaussian kernel of standard deviation ``sigma``."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius : radius + len(values)]


def cluster_threshold(ratios: np.ndarray) -> float:
    """Return the minimum ratio of the upper cluster in the optimal two-way split on a log scale.

    A ratio of 0 is always included so that a content-only page is not split in half.
    """
    sorted_ratios = np.sort(np.append(ratios, 0))
    sums = np.cumsum(np.log1p(sorted_ratios))
    n_lower = np.arange(1, len(sorted_ratios))
    split_scores = (
        sums[:-1] ** 2 / n_lower + (sums[-1] - sums[:-1]) ** 2 / n_lower[::-1]
    )
    return sorted_ratios[split_scores.argmax() + 1]


@dataclass(eq=False)
class _Element:
    """An HTML element spanning the lines from ``first`` to ``end`` (exclusive).

    A ``hidden`` element never contributes content. A ``suspect`` element looks like boilerplate
    from its name, but may turn out to be a wrapper around the whole page.
    """

    tag: str
    parent: _Element | None
    first: int
    end: int = 0
    hidden: bool = False
    suspect: bool = False
    has_title: bool = False
    block: _Element | None = None
    article: _Element | None = None
    container: _Element | None = None
    classes: str | None = None

    @property
    def family(self) -> tuple:
        """Grouping key for siblings with the same class, across which an article may be split."""
        return self.parent, self.classes or self


class _Line(NamedTuple):
    text: str
    tags: int
    only_links: bool
    block: _Element

    def is_furniture(self) -> bool:
        is_prose = (
            self.block.tag in _HEADING_TAGS
            or self.block.tag == "p"
            and self.block.article
        )
        return self.block.suspect or self.only_links and not is_prose


class _PageParser(HTMLParser):
    """Event-based HTML parser that splits a page into lines of text."""

    def __init__(self, html: str) -> None:
        super().__init__()
        root = _Element("", None, 0)
        root.block = root.container = root
        self.lines: list[_Line] = []
        self._blocks = [root]
        self._open = [root]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._tags = 0
        self._linked = False
        self._unlinked = False
        # Marked sections mean nothing in HTML, and some versions of the parser raise on them.
        self.feed(html.removeprefix("\ufeff").replace("<![", "<! ["))
        self.close()
        self._close_through(root)
        self._settle_blocks()

    def region(self, weights: np.ndarray, is_paragraph: np.ndarray) -> list[int]:
        """Return the line indices of the innermost container with most of the dense-line weight.

        An article is included in full. Any other container is extended with its same-class siblings
        and a title just before it, excluding nested containers with no dense line. In both cases,
        siblings with paragraphs are added. ``is_paragraph`` marks lines dense even when unsmoothed.
        """
        sums = lengths_to_offsets(weights).tolist()
        group_weights = Counter()
        for block in self._blocks:
            group_weights[block.family] += sums[block.end] - sums[block.first]
        candidates = (
            block
            for block in reversed(self._blocks)
            if sums[block.end] > sums[block.first]
        )
        main_block = next(
            block for block in candidates if group_weights[block.family] > sums[-1] / 2
        )
        if main_block.article:
            in_article = [line.block.article is not None for line in self.lines]
            parts = self._with_neighbours(
                [main_block.article], is_paragraph & in_article
            )
            return [
                i
                for part in parts
                for i in range(part.first, part.end)
                if in_article[i]
            ]
        parts = [
            block
            for block in self._blocks
            if block.family == main_block.container.family
        ]
        parts = self._with_neighbours(parts, is_paragraph)
        containers = {
            *parts,
            *(self.lines[i].block.container for i in np.flatnonzero(weights)),
        }
        line_indices = (i for part in parts for i in range(part.first, part.end))
        body = [i for i in line_indices if self.lines[i].block.container in containers]
        title_range = range(max(0, body[0] - _MAX_LINES_AFTER_TITLE), body[-1] + 1)
        titles = [i for i in title_range if self.lines[i].block.tag == "h1"]
        return [*range(max(titles, default=body[0]), body[0]), *body]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _BLOCK_TAGS:
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                block := self._open[-1].block
            ).tag == "p" or block.tag in tags_to_close:
                self._close_through(block)
        if tag in _BLOCK_TAGS or tag == "br":
            self._end_line()
        self._tags += 1
        if tag not in _VOID_TAGS:
            self._push(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if self._open_tags[tag]:
            self._close_through(next(e for e in reversed(self._open) if e.tag == tag))
        elif tag == "p":
            self._end_line()

    def handle_data(self, data: str) -> None:
        if self._open[-1].hidden:
            return
        self._pieces.append(data)
        if self._open_tags["a"]:
            self._linked = True
        elif not self._unlinked:
            self._unlinked = any(map(str.isalnum, data))

    def _with_neighbours(
        self, parts: list[_Element], is_paragraph: np.ndarray
    ) -> list[_Element]:
        """Return ``parts`` and the sibling containers that continue their text, in document order.

        A sibling with at least one link-only line per paragraph is skipped as a teaser or comment
        list. Multiple same-class parts delimit the article, so only siblings between them are added.
        """
        outer = parts[0]
        while outer.parent and (outer.parent.first, outer.parent.end) == (
            outer.first,
            outer.end,
        ):
            outer = outer.parent
        first, end = (
            (parts[0].first, parts[-1].end) if parts[1:] else (0, len(self.lines))
        )
        is_link = [
            line.is_furniture() and not line.block.suspect for line in self.lines
        ]
        score_sums = lengths_to_offsets(is_paragraph.astype(np.int64) - is_link)
        selected = {outer, *parts}
        siblings = (
            b for b in self._blocks if b.parent is outer.parent and b not in selected
        )
        neighbours = [
            block
            for block in siblings
            if (block.container is block or block.tag in ("article", "section"))
            and first <= block.first < end
            and score_sums[block.end] > score_sums[block.first]
        ]
        return sorted([*parts, *neighbours], key=lambda block: block.first)

    def _push(self, tag: str, attrs: dict) -> None:
        parent = self._open[-1]
        element = _Element(
            tag, parent.block, len(self.lines), has_title=tag in ("h1", "main")
        )
        element.block = element if tag in _BLOCK_TAGS else parent.block
        element.article = parent.article or (element if tag == "article" else None)
        element.classes = None if tag == "article" else attrs.get("class")
        labels = " ".join(attrs.get(name) or "" for name in ("class", "id", "role"))
        names = {
            name.lower()
            for name in _NAME_TOKEN_PATTERN.findall(
                _MODIFIER_CLASS_PATTERN.sub("", labels)
            )
        }
        in_content = (
            element.article or self._open_tags["main"] or names & _ARTICLE_NAMES
        )
        is_page_header = "header" in {tag, *names} and not in_content
        if tag not in ("html", "body", "main"):
            element.suspect = bool(
                tag == "form" or is_page_header or names & _BOILERPLATE_NAMES
            )
        element.hidden = bool(
            parent.hidden
            or tag in _BOILERPLATE_TAGS
            or (element.suspect and tag not in _BLOCK_TAGS)
            or "hidden" in attrs
            or attrs.get("aria-hidden") == "true"
            or _HIDDEN_STYLE_PATTERN.search(attrs.get("style") or "")
        )
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag in _BLOCK_TAGS:
            self._blocks.append(element)

    def _close_through(self, element: _Element) -> None:
        closed = None
        while closed is not element:
            if self._open[-1].block is self._open[-1]:
                self._end_line()
            closed = self._open.pop()
            closed.end = len(self.lines)
            self._open_tags[closed.tag] -= 1
            if closed.has_title and closed.parent:
                closed.parent.has_title = True

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            only_links = self._linked and not self._unlinked
            self.lines.append(_Line(text, self._tags, only_links, self._open[-1].block))
            self._tags = 0
        self._pieces, self._linked, self._unlinked = [], False, False

    def _settle_blocks(self) -> None:
        """Clear ``suspect`` on page wrappers, propagate it to children, and assign containers."""
        sums = lengths_to_offsets([len(line.text) for line in self.lines]).tolist()
        for block in self._blocks[1:]:
            has_most_text = sums[block.end] - sums[block.first] > sums[-1] / 2
            is_wrapper = block.has_title and has_most_text and block.tag != "header"
            block.suspect = block.parent.suspect or block.suspect and not is_wrapper
            is_container = block.tag in _CONTAINER_TAGS and block.end - block.first > 1
            block.container = block if is_container else block.parent.container
