"""Main text of web pages by text-to-tag ratios.

The standard library's parser streams a page as events, which are gathered into lines: the text
between two block tags. A line's ratio is its text length by its number of tags. The ratios are
smoothed by a Gaussian, so that a short paragraph between long ones counts as content, and the lines
above a threshold form clusters. The content region is the article that holds the heaviest cluster.
Without an article, it is the smallest part of the page that holds the cluster, widened as long as
that adds headings or dense text rather than links. Its lines are the main text, except for parts
that say they are something else, such as menus, forms and comments. What a form, or a word in a
class, id or role, says is ignored if the element holds most of the page's dense text or its article.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Elements that start a new line.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " head header hr html li main menu nav ol p pre search section summary table tbody td tfoot th thead title tr ul".split()
)
#: Elements that can hold a content region.
REGIONS = frozenset("article body div main section td".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements without main text.
SILENT = frozenset(
    "aside audio button canvas datalist dialog footer head iframe menu nav noscript object script search select style svg"
    " template textarea title video".split()
)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that may stand in a head.
HEAD_PARTS = frozenset("base link meta noscript script style template title".split())
#: Elements whose end tag may be left out, with the elements that keep an outer one of them open.
CELL = SILENT | {"caption", "table", "td", "th"}
WITHIN = {
    "p": CELL,
    "li": CELL | {"menu", "ol", "ul"},
    **dict.fromkeys(("dd", "dt"), CELL | {"dl"}),
    **dict.fromkeys(("tbody", "td", "tfoot", "th", "thead", "tr"), frozenset(["table", "template"])),
}
#: The open elements that a start tag ends; any other block ends a paragraph.
ENDS = {
    "li": ("li", "p"),
    **dict.fromkeys(("dd", "dt"), ("dd", "dt", "p")),
    **dict.fromkeys(("td", "th"), ("td", "th")),
    "tr": ("tr", "td", "th"),
    **dict.fromkeys(("tbody", "tfoot", "thead"), ("tbody", "tfoot", "thead", "tr", "td", "th")),
}
#: Words in a class, id or role that mark something other than main text.
SIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie"
    " cookies dialog disclaimer footer form header login menu modal nav navbar navigation newsletter notice notices notification"
    " popup promo promoted related reply replies respond search share sharing sidebar signup social sponsor sponsored subscribe"
    " toolbar widget".split()
)
#: Those of them that mark texts of their own, which may be longer than the main text.
OTHER_TEXTS = frozenset(
    "ad ads advert adverts advertisement comment comments consent contentinfo cookie cookies disclaimer footer modal newsletter popup"
    " promo promoted related replies reply respond sponsor sponsored".split()
)
SPREAD = 2.0


@dataclass
class Line:
    """Text between block tags, with the innermost region it lies in."""

    region: int
    heading: bool = False
    parts: list[tuple[str, int, bool]] = field(default_factory=list)
    tags: int = 1
    linked: int = 0
    text: str = ""

    def join(self, left_out: list[bool]) -> None:
        """Set the text to that of all parts whose mark is not left out."""
        parts = [part for part in self.parts if not left_out[part[1]]]
        self.text = " ".join("".join(text for text, _, _ in parts).split())
        self.linked = sum(len(text) for text, _, linked in parts if linked)


class Element(NamedTuple):
    """An open element, with what holds for the text in it."""

    name: str
    silent: bool
    region: int
    linked: bool
    mark: int


class Mark(NamedTuple):
    """An element that says it is something other than main text."""

    other_text: bool
    outer: int
    in_article: bool


class _Lines(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[Element] = []
        #: Where in ``open`` the elements of each name are.
        self.names: defaultdict[str, list[int]] = defaultdict(list)
        self.lines: list[Line] = [Line(0)]
        #: The name of each region and the region around it; number 0 is the whole page.
        self.regions: list[tuple[str, int]] = [("", 0)]
        #: Number 0 stands for no mark.
        self.marks: list[Mark] = [Mark(False, 0, False)]
        #: The marks around each main element and outermost article.
        self.mains: list[int] = []
        self.articles: list[int] = []

    def _top(self) -> Element:
        return self.open[-1] if self.open else Element("", False, 0, False, 0)

    def _new_line(self) -> None:
        top = self._top()
        self.lines.append(Line(top.region, top.name in HEADINGS))

    def _close(self, at: int) -> None:
        for element in self.open[at:]:
            self.names[element.name].pop()
        del self.open[at:]

    def _end(self, names: tuple[str, ...]) -> None:
        """Close the open elements of these names, as far as nothing around the place keeps them open."""
        for name in names:
            places = self.names[name]
            if places and all(not self.names[other] or self.names[other][-1] < places[-1] for other in WITHIN[name]):
                self._close(places[-1])

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._top().name == "head" and tag not in HEAD_PARTS:
            self._close(-1)
        if tag in BLOCKS:
            self._end(ENDS.get(tag, ("p",)))
        if tag in VOID:
            self.lines[-1].tags += 1
            if tag == "hr":
                self._new_line()
            elif tag == "br":
                self.lines[-1].parts.append((" ", 0, False))
            return
        _, silent, region, linked, mark = self._top()
        if tag in SILENT or any(name == "hidden" for name, _ in attrs):
            silent = True
        elif tag == "header":
            silent = silent or not self.names["article"]
        if silent:
            pass
        elif tag == "main":
            self.mains.append(mark)
        elif tag == "article":
            if not self.names["article"]:
                self.articles.append(mark)
        elif tag not in ("html", "body"):
            words = _side_words(tag, attrs)
            if words or tag == "form":
                in_article = bool(self.names["article"] or self.names["main"])
                self.marks.append(Mark(self.marks[mark].other_text or not words.isdisjoint(OTHER_TEXTS), mark, in_article))
                mark = len(self.marks) - 1
        if tag in REGIONS:
            self.regions.append((tag, region))
            region = len(self.regions) - 1
        linked = linked or tag == "a" and any(name == "href" for name, _ in attrs)
        self.names[tag].append(len(self.open))
        self.open.append(Element(tag, silent, region, linked, mark))
        if tag in BLOCKS:
            self._new_line()
        self.lines[-1].tags += 1

    def handle_endtag(self, tag: str) -> None:
        self.lines[-1].tags += 1
        for at in range(len(self.open) - 1 if self.names[tag] else -1, -1, -1):
            name = self.open[at].name
            if name == tag:
                self._close(at)
                break
            if name in WITHIN.get(tag, ()) or name in REGIONS and tag not in BLOCKS or name in SILENT and tag not in ("body", "html"):
                break
        if tag in BLOCKS:
            self._new_line()

    def handle_data(self, data: str) -> None:
        top = self._top()
        if not top.silent:
            self.lines[-1].parts.append((data, top.mark, top.linked))


def _side_words(tag: str, attrs: list[tuple[str, str | None]]) -> set[str]:
    """The words that mark an element as something other than main text.

    Headings and sections have ids made from their titles: a heading's id says nothing, and a section's only as a whole.
    """
    found: set[str] = set()
    for name, value in attrs:
        if name in ("class", "id", "role") and value and not (name == "id" and tag in HEADINGS):
            value = value.lower()
            if name != "id" or tag != "section":
                value = value.replace("-", " ").replace("_", " ")
            found |= SIDE_WORDS.intersection(value.split())
    return found


def _left_out(page: _Lines) -> list[bool]:
    """Whether the text under each mark is left out.

    A mark is ignored around the page's only article or main element, or if it holds most of the dense text and no
    article lies elsewhere. A text of its own also needs next to no other text beside it.
    """
    marks = page.marks
    articles = page.mains or [mark for mark in page.articles if not marks[mark].other_text]
    around = [0] * len(marks)
    for mark in articles:
        around[mark] += 1
    _add_up(around, [mark.outer for mark in marks])
    holding = [bool(articles) and count == len(articles) for count in around]
    if not any(holding[1:]) and all(articles and not mark.in_article for mark in marks[1:]):
        return [False] + [True] * (len(marks) - 1)

    for line in page.lines:
        line.join([False] * len(marks))
    lines = [line for line in page.lines if line.text]
    dense_text, plain_text = [0] * len(marks), [0] * len(marks)
    for line, dense in zip(lines, _dense(lines)[0].tolist() if lines else [], strict=True):
        for text, mark, linked in line.parts:
            size = len(text.strip())
            dense_text[mark] += size * (dense and not marks[mark].other_text)
            plain_text[mark] += size * (not linked and not line.heading)
    inside, whole = dense_text.copy(), plain_text.copy()
    for sizes in (inside, whole):
        _add_up(sizes, [mark.outer for mark in marks])

    left_out = [False] * len(marks)
    for number, mark in enumerate(marks[1:], 1):
        most = 2 * inside[number] > inside[0] and not mark.other_text
        sole = holding[number] and (page.mains or len(articles) == 1)
        left_out[number] = left_out[mark.outer] or not (sole or most and (holding[number] or mark.in_article or not articles))
    rest = sum(size for size, out in zip(plain_text, left_out, strict=True) if not out)
    for number, mark in enumerate(marks[1:], 1):
        if mark.other_text and left_out[number] and (mark.in_article or not articles):
            left_out[number] = left_out[mark.outer] or whole[number] <= 20 * rest
    return left_out


def _add_up(counts: list[int], outer: list[int]) -> None:
    """Add the count of each part to that of the part around it, which has a smaller number."""
    for part in range(len(counts) - 1, 0, -1):
        counts[outer[part]] += counts[part]


def smooth(ratios: np.ndarray, spread: float = SPREAD) -> np.ndarray:
    """``ratios`` smoothed by a Gaussian of standard deviation ``spread``; the ends count as continued."""
    reach = int(3 * spread)
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / spread) ** 2)
    return np.convolve(np.pad(ratios, reach, mode="edge"), weights / weights.sum(), mode="valid")


def _dense(lines: list[Line]) -> tuple[np.ndarray, np.ndarray]:
    """Whether the ratio of each line reaches the threshold: smoothed, and on its own."""
    ratios = np.array([len(line.text) / line.tags for line in lines])
    smoothed = smooth(ratios)
    least = min(smoothed.std(), smoothed.mean())
    return smoothed >= least, ratios >= least


def main_text(html: str | None) -> str:
    """The main text of one page: its lines joined by spaces, white space runs as one space.

    A null or blank page, or one without a line of text, has an empty main text.
    """
    html = html or ""
    # A tag that never ends holds no text; the parser would look for its end at each further "<".
    unfinished = re.compile("<[a-zA-Z/!?]").search(html, html.rfind(">") + 1)
    parser = _Lines()
    parser.feed(html[: unfinished.start()] if unfinished else html)
    parser.close()
    left_out = _left_out(parser)
    for line in parser.lines:
        line.join(left_out)
    lines = [line for line in parser.lines if line.text]
    if not lines:
        return ""
    dense, alone = _dense(lines)
    edges = np.flatnonzero(np.diff(np.r_[False, dense, False]))
    sizes = np.r_[0, np.cumsum([len(line.text) for line in lines])]
    first, last = max(zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True), key=lambda c: sizes[c[1]] - sizes[c[0]])
    inside = _content(parser.regions, lines, range(first, last), alone.tolist())
    return " ".join(line.text for line in lines if inside[line.region])


def _content(regions: list[tuple[str, int]], lines: list[Line], cluster: range, dense: list[bool]) -> list[bool]:
    """Whether each region is part of the content region, which holds over half of the cluster's text."""
    clustered, size, linked, telling = ([0] * len(regions) for _ in range(4))
    for at, line in enumerate(lines):
        length = len(line.text)
        clustered[line.region] += length * (at in cluster)
        size[line.region] += length
        linked[line.region] += min(line.linked, length)
        telling[line.region] += length * (line.heading or dense[at])
    half = sum(clustered) / 2
    for counts in (clustered, size, linked, telling):
        _add_up(counts, [outer for _, outer in regions])
    chosen = max(region for region, inside in enumerate(clustered) if inside > half)
    around = [chosen]
    while around[-1]:
        around.append(regions[around[-1]][1])
    if articles := [region for region in around if regions[region][0] == "article"]:
        chosen = articles[-1]
        # A main element may hold a heading or more articles beside it.
        around = [region for region in around if regions[region][0] == "main"]
    for region in around:
        if telling[region] > telling[chosen] and 2 * (linked[region] - linked[chosen]) <= size[region] - size[chosen]:
            chosen = region
    inside = [False] * len(regions)
    for region, (_, outer) in enumerate(regions):
        inside[region] = region == chosen or inside[outer]
    return inside


def main_text_of(html: Column) -> Column:
    """``main_text`` as a column function."""

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array((main_text(page.as_py()) for page in batch), pa.string())

    return extract(html)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (page_id, url, html)."""
    found = pages.select("page_id", "url", main_text_of(F.col("html")).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
