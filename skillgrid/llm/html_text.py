"""Extract the main text of web pages from parser events and the text-to-tag ratio of their lines.

The standard library's streaming parser reports tags and text. A page becomes a
list of lines, one per block element, each with its characters, the tags met
since the line before, and the element that holds it. Elements that are never main text
are skipped as a whole: menus, footers, sidebars, forms, scripts, and those
whose class, id or role names an advert, a notice or reader comments.

A line's ratio is its characters per tag. The ratios are smoothed with a
Gaussian, so short paragraphs between long ones stand out too, and lines above a
threshold form clusters. The smallest element around most of their text is the content region,
and every line in it is kept, however short, but for lists of nothing but links. An ``article`` or
``main`` element is taken whole as the region where a page has one.

A null, empty or text-free page has an empty text. Repeated rows are extracted each;
an unclosed element ends with its parent or the page.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillgrid.functions.shipping import ship_with_tasks

ship_with_tasks(__name__)

SMOOTHING = 1.5  # standard deviation of the Gaussian, in lines
REGION_SHARE = 0.6  # share of the clusters' text that the content region must hold

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead title "
    "tr ul".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SKIPPED = frozenset(
    "aside audio button canvas datalist dialog fieldset footer form head iframe map menu nav noembed noframes noscript object script "
    "select style svg template textarea title video".split()
)
SKIPPED_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
# Words of a class or id that mark what surrounds the main text.
SURROUNDING = frozenset(
    "ad ads advert adverts advertisement advertisements advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disclaimer discussion disqus dropdown footer gdpr masthead menu modal nav navbar navigation newsletter notice "
    "notices notification overlay pager pagination popup promo promoted promotion related replies respond share sharing sidebar "
    "signup skyscraper social sponsor sponsored subscribe toolbar widget widgets".split()
)
CONTENT = frozenset(("article", "main"))
# A start tag of the key ends an open element of the values, as HTML lets authors leave out their end tags.
CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "option": {"option"}, "body": {"head"},
}
NAME_WORDS = re.compile("[A-Z]?[a-z]+|[A-Z]+")
MODIFIERS = ("has", "with", "no", "without")  # such a name tells of something elsewhere: with-sidebar


class Line(NamedTuple):
    text: str
    tags: int  # tags since the line before
    element: int  # number of the element that holds the line
    linked: bool  # all of it is link text


class PageLines(HTMLParser):
    """Collects the lines of a page and the elements around them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parents, self.names = [-1], ["page"]  # all elements that can hold lines
        self.open, self.open_names = [("page", 0)], Counter()
        self.skipped = ""  # the tag of a skipped element while inside it
        self.skipped_names: Counter[str] = Counter()
        self.lines: list[Line] = []
        self.text: list[str] = []
        self.tags = self.links = self.unlinked = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text.clear()
        if text:
            self.lines.append(Line(text, self.tags, self.open[-1][1], not self.unlinked))
            self.tags = self.unlinked = 0

    def close(self) -> None:
        super().close()
        self.end_line()

    def leave(self) -> None:
        self.open_names[self.open.pop()[0]] -= 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if self.skipped == "head" and tag == "body":
            self.skipped = ""
        if self.skipped:
            self.skipped_names[tag] += tag not in EMPTY
            return
        if tag in BLOCKS:
            self.end_line()
            self.links = 0
            if self.open[-1][0] == "p":
                self.leave()
            while self.open[-1][0] in CLOSES.get(tag, ()):
                self.leave()
        elif tag == "br":
            self.text.append(" ")
        elif tag == "a":
            self.links = 1
        if tag in EMPTY:
            return
        if self.surrounds(tag, dict(attrs)):
            self.skipped, self.skipped_names = tag, Counter([tag])
        elif tag in BLOCKS:
            self.parents.append(self.open[-1][1])
            self.names.append(tag)
            self.open.append((tag, len(self.names) - 1))
            self.open_names[tag] += 1

    def surrounds(self, tag: str, attrs: dict[str, str | None]) -> bool:
        """Whether an element holds what surrounds the main text."""
        if tag in SKIPPED or "hidden" in attrs or (attrs.get("role") or "").lower() in SKIPPED_ROLES:
            return True
        if tag == "header" and not any(self.open_names[name] for name in CONTENT):
            return True
        if tag in ("body", "html"):
            return False
        for name in f"{attrs.get('class') or ''} {attrs.get('id') or ''}".split():
            words = [word.lower() for word in NAME_WORDS.findall(name)]
            if words and words[0] not in MODIFIERS and not SURROUNDING.isdisjoint(words[:1] if tag in CONTENT else words):
                return True
        return False

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # a slash at the end of a start tag has no meaning in HTML

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if self.skipped:
            if self.skipped_names[tag]:
                self.skipped_names[tag] -= 1
                if tag == self.skipped and not self.skipped_names[tag]:
                    self.skipped = ""
                return
            if tag == "p" or not self.open_names[tag]:
                return
            self.skipped = ""  # it was left open inside an element that ends here
        if tag == "a":
            self.links = 0
        elif tag in BLOCKS:
            self.end_line()
            if self.open_names[tag]:
                while self.open[-1][0] != tag:
                    self.leave()
                self.leave()

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.text.append(data)
            self.unlinked += not self.links and not data.isspace()


def smoothed(values: np.ndarray, deviation: float) -> np.ndarray:
    """``values`` averaged with a Gaussian over their neighbours; ends count only the neighbours they have."""
    reach = int(3 * deviation) + 1
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / deviation) ** 2)

    def spread(series: np.ndarray) -> np.ndarray:
        return np.convolve(series, kernel)[reach : reach + len(series)]

    return spread(values) / spread(np.ones(len(values)))


def content_region(page: PageLines) -> list[bool]:
    """Which lines of a page belong to the main text."""
    lines, parents, names = page.lines, page.parents, page.names
    sizes = np.array([len(line.text) for line in lines], dtype=float)
    ratios = smoothed(sizes / np.maximum([line.tags for line in lines], 1), SMOOTHING)
    dense = ratios >= min(ratios.std(), ratios.max())
    held, links_only = np.zeros(len(parents)), np.ones(len(parents), dtype=bool)
    for size, chosen, line in zip(sizes, dense, lines):
        held[line.element] += size * chosen
        links_only[line.element] &= line.linked
    for element in range(len(parents) - 1, 0, -1):  # parents come before their children
        held[parents[element]] += held[element]
        links_only[parents[element]] &= links_only[element]
    marked = {names[e] for e in range(len(names)) if names[e] in CONTENT and held[e]}
    inside = np.zeros(len(parents), dtype=bool)
    menus = np.zeros(len(parents), dtype=bool)
    if marked:
        inside[[e for e, name in enumerate(names) if name == ("article" if "article" in marked else "main")]] = True
    else:
        region = max(e for e in range(len(parents)) if held[e] >= REGION_SHARE * held[0])
        if region not in parents and held[parents[region]] > held[region]:
            region = parents[region]  # a single long paragraph of a text that has more
        inside[region] = True
        menus = links_only & np.isin(names, ["ul", "ol"])
    for element in range(1, len(parents)):
        inside[element] |= inside[parents[element]]
        menus[element] |= menus[parents[element]]
    return [bool(inside[line.element] and not menus[line.element]) for line in lines]


def main_text(html: str) -> str:
    """The blocks of a page's main text, joined by blank lines."""
    page = PageLines()
    page.feed(html)
    page.close()
    if not page.lines:
        return ""
    return "\n\n".join(line.text for line, kept in zip(page.lines, content_region(page)) if kept)


def extract_text(pages: DataFrame, id_column: str = "page_id", html_column: str = "html") -> DataFrame:
    """The main ``text`` of every page, with its id and url, and its length in code points as ``n_chars``."""
    rows = pages.select(F.col(id_column).alias("id"), "url", F.coalesce(F.col(html_column), F.lit("")).alias("html"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch["html"]]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["id", "url", "text", "n_chars"],
            )

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(extract, f"id {id_type}, url string, text string, n_chars bigint").withColumnRenamed("id", id_column)
