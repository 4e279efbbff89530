"""The main text of web pages.

A streaming parser turns a page into lines of text, each with the tags that
came with it and the elements around it.  Content has much text and few tags,
so the ratio of the two, smoothed over neighbouring lines by a Gaussian, splits
lines at a threshold into content and boilerplate.  The content region is the
article or main element with most of the content lines, or without those the
smallest element that holds them all.  All its lines are returned, short ones
as well, except those inside elements marked as boilerplate.  On pages without
an article or main element, so are earlier lines that are not just links, such
as headings and introductions; what follows the last content line is left out.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterable
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements within a line of text; all others end it.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rb rp rt s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)
BOILERPLATE = frozenset(
    "head script style noscript template nav header footer aside form button select textarea iframe object svg canvas"
    " menu dialog".split()
)
REGIONS = frozenset("article main section div td body".split())
MARKED = re.compile(
    r"(?<![a-z])(ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?\w*|consent|gdpr|notices?|sidebar|side-bar|menu|nav"
    r"|navbar|navigation|breadcrumbs?|masthead|footer|comments?|disqus|replies|respond|share|sharing|social|related"
    r"|recommended|newsletter|subscribe|signup|popup|modal|widget|pagination|complementary|contentinfo|search)(?![a-z])"
)
# "no-sidebar" or "page-with-comments" tells how an element is laid out, not what it is.
MODIFIER = re.compile(r"(?<![a-z])(has|have|no|not|with|without)-[\w-]*")
# Page-wide elements carry marks such as "has-sidebar" that say nothing about their text.
UNMARKED = frozenset("html body main article".split())
SMOOTHING = 1.0


# Sections such as "<![endif]>" hold no text.  The parser knows only some of them, and fails on the others.
SECTION = re.compile(r"<!\[(?!CDATA\[)")


class Tree:
    """Elements that contain each other, numbered in page order, so that those inside one follow it."""

    def __init__(self):
        self.parents: list[int] = []
        self.now = -1

    def enter(self) -> int:
        self.parents.append(self.now)
        self.now = len(self.parents) - 1
        return self.now

    def leave(self) -> None:
        self.now = self.parents[self.now]

    def around(self, element: int) -> list[int]:
        """The element and all elements around it, from the inside out."""
        found = []
        while element >= 0:
            found.append(element)
            element = self.parents[element]
        return found

    def sums(self, values: Iterable[tuple[int, int]]) -> list[int]:
        """For each element, the sum of the values at it and inside it."""
        sums = [0] * (len(self.parents) + 1)  # the last one, at -1, stands for the whole page
        for element, value in values:
            sums[element] += value
        for element in range(len(self.parents) - 1, -1, -1):
            sums[self.parents[element]] += sums[element]
        return sums

    def inherited(self, marked: Iterable[bool]) -> list[bool]:
        """For each element, whether it or an element around it is marked."""
        found = [False] * (len(self.parents) + 1)
        for element, mark in enumerate(marked):
            found[element] = mark or found[self.parents[element]]
        return found


class Line(NamedTuple):
    text: str
    tags: int
    region: int
    mark: int
    linked: bool


class Lines(HTMLParser):
    """Collects the ``lines`` outside boilerplate elements, with the region and the marked element around each."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.open: list[tuple[str, bool, bool, bool]] = []
        self.opened: Counter = Counter()
        self.regions = Tree()
        self.names: list[str] = []
        self.text: list[str] = []
        self.tags = 0
        self.hidden = 0
        self.links = 0
        # Elements whose id, class or role tells of boilerplate.
        self.marks = Tree()
        # Rank, region and mark of each article and main element.
        self.bodies: list[tuple[int, int, int]] = []
        self.plain = False

    def end_line(self) -> None:
        if text := " ".join("".join(self.text).split()):
            if not self.hidden:
                self.lines.append(Line(text, self.tags, self.regions.now, self.marks.now, not self.plain))
            self.tags = 0
        self.text = []
        self.plain = False

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self.end_line()
        self.tags += 1
        if tag in VOID:
            return
        given = dict(attrs)
        # The head of an article belongs to it.
        drops = tag in BOILERPLATE and not (tag == "header" and (self.opened["article"] or self.opened["main"]))
        marked = False
        if not drops and tag not in UNMARKED:
            marks = " ".join(given.get(x) or "" for x in ("id", "class", "role")).lower()
            marked = bool(MARKED.search(MODIFIER.sub("", marks.replace("_", "-"))))
        style = (given.get("style") or "").replace(" ", "").lower()
        drops = drops or "hidden" in given or "display:none" in style
        link = tag == "a" and "href" in given
        if marked:
            self.marks.enter()
        if tag in ("article", "main") and not self.hidden and not drops:
            rank = 1 if tag == "main" else 0 if self.opened["main"] else 2
            self.bodies.append((rank, len(self.names), self.marks.now))
        self.open.append((tag, drops, link, marked))
        self.opened[tag] += 1
        self.hidden += drops
        self.links += link
        if tag in REGIONS:
            self.regions.enter()
            self.names.append(tag)

    def handle_startendtag(self, tag, attrs):
        # Only void elements close themselves; "<div/>" opens a div.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.end_line()
        self.tags += 1
        while self.opened[tag]:
            name, drops, link, marked = self.open.pop()
            self.opened[name] -= 1
            if marked:
                self.marks.leave()
            self.hidden -= drops
            self.links -= link
            if name in REGIONS:
                self.regions.leave()
            if name == tag:
                break

    def handle_data(self, data):
        self.text.append(data)
        self.plain = self.plain or not self.links and any(map(str.isalnum, data))


def visible_lines(page: Lines) -> list[Line]:
    """Lines that no mark hides.

    A mark hides nothing if its element contains the body of the page, or most
    of the body's text.  The body is the first article in a main element, else
    the main element, else the first article, else the whole page.
    """
    _, body, around_body = min(page.bodies, default=(0, -1, -1))
    inside = page.regions.inherited(region == body for region in range(len(page.names)))
    sizes = page.marks.sums((line.mark, len(line.text)) for line in page.lines if body < 0 or inside[line.region])
    spared = {*page.marks.around(around_body), *(mark for mark, size in enumerate(sizes[:-1]) if size > sizes[-1] / 2)}
    hides = page.marks.inherited(mark not in spared for mark in range(len(page.marks.parents)))
    return [line for line in page.lines if not hides[line.mark]]


def smoothed(ratios: np.ndarray) -> np.ndarray:
    reach = np.arange(-3, 4)
    kernel = np.exp(-(reach**2) / (2 * SMOOTHING**2))
    weights = np.convolve(np.ones(len(ratios)), kernel)[3:-3]
    return np.convolve(ratios, kernel)[3:-3] / weights


def main_text(html: str) -> str:
    """The main text of a page, its lines joined by one space; empty if there is none."""
    page = Lines()
    page.feed(SECTION.sub("<?", html))
    page.close()
    page.end_line()
    lines = visible_lines(page)
    if not lines:
        return ""
    in_body = page.regions.inherited(name in ("article", "main") for name in page.names)
    named = [line for line in lines if in_body[line.region]]
    sizes = np.array([len(line.text) for line in named or lines])
    ratios = smoothed(sizes / np.maximum(1, [line.tags for line in named or lines]))
    content = ratios >= min(ratios.mean(), ratios.max())

    def inside(region: int) -> list[bool]:
        return page.regions.inherited(other == region for other in range(len(page.names)))

    if not named:
        counts = page.regions.sums((line.region, int(counted)) for line, counted in zip(lines, content.tolist()))
        # The innermost element with all content lines; elements are numbered from the outside in.
        region = max((x for x, n in enumerate(counts[:-1]) if n == counts[-1]), default=-1)
        if region < 0:
            return " ".join(line.text for line in lines)
        held, last = inside(region), int(np.flatnonzero(content)[-1])
        return " ".join(line.text for at, line in enumerate(lines) if held[line.region] or at <= last and not line.linked)
    inner = page.regions.sums((line.region, size) for line, size, counted in zip(named, sizes.tolist(), content.tolist()) if counted)
    # The innermost element with most of the content.
    region = max((x for x, size in enumerate(inner[:-1]) if size > inner[-1] / 2), default=-1)
    if region < 0:
        return " ".join(line.text for line in named)
    # A section of an article or main element is not the whole of it.
    around = page.regions.around(region)[::-1]
    held = inside(next((x for tag in ("article", "main") for x in around if page.names[x] == tag), region))
    return " ".join(line.text for line in named if held[line.region])


@F.pandas_udf(StringType())
def _main_text(pages: pd.Series) -> pd.Series:
    return pages.map(main_text)


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add ``text``, the main text of ``html``, to every row; a column of that name is replaced.

    Character references are decoded, white space within a line becomes one
    space, and lines are joined by one space in page order.  A null or empty
    page, or one without content, has an empty text.
    """
    return pages.withColumn("text", _main_text(F.coalesce(F.col(html), F.lit(""))))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text and its length for every page."""
    pages = spark.read.parquet(os.path.join(data_dir, "pages.parquet")).select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
