"""Main text of web pages, by the density of text between tags.

The standard library's parser streams through the page.  Its events become lines, one per
block of text, with their characters and tags.  The ratio of the two is smoothed with a
Gaussian over neighbouring lines, and the lines above a threshold form the clusters of
dense text.  The innermost element that holds nearly all of them is the article: all its lines belong
to the text, short ones too.  Elements for menus, adverts and the like never do.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser
from statistics import pstdev

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tickframe.llm.rows import add_columns

#: Lines on either side that smoothing takes in, and the Gaussian's width in lines.
REACH, WIDTH = 2, 1.0

#: Elements that start a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that can hold an article or surround it.
HOLDERS = frozenset("article aside body div dialog fieldset footer form header main menu nav section table td ul ol".split())
#: Parts of an article, unless all dense text is in them, as where a table lays out the page.  Lists never hold one.
CELLS, LISTS = frozenset(("table", "td")), frozenset(("ul", "ol"))
#: Share of the dense text that an element without a telling name must hold to be the article.
NEARLY_ALL = 0.95
#: Elements whose text is never part of an article.
OTHER = frozenset("aside button dialog fieldset footer form header iframe menu nav noscript object script select style svg template textarea title".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a new one ends, as their end tags may be left out, and the elements that this doesn't reach beyond.
ENDED = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
#: What a paragraph doesn't reach beyond; any other block ends it.
PARAGRAPH = ({"p"}, {"td", "th", "table", "button", "caption"})
#: Names that mark an element as no part of an article, as one of its classes, its id or its role.
OTHER_NAMES = frozenset(
    "ad ads advert adverts advertisement advertisements advertising banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie "
    "cookies consent disqus footer menu nav navbar navigation newsletter notice notices popup promo related replies share sharing sidebar social "
    "sponsored subscribe toolbar widget".split()
)
#: What such a name may be followed by, as in `share-buttons`.  With any other word it names something else, as `social-impact` does.
NEUTRAL = frozenset("area bar block box button buttons container content inner item items links list outer section slot unit wrap wrapper".split())
NEGATED = frozenset("has no with without".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


def names_other(value: str) -> bool:
    """Whether a class, id or role says that an element is no part of an article."""
    for name in value.lower().split():
        words = [x for x in re.split("[-_]+", name) if x]
        while len(words) > 1 and words[-1] in NEUTRAL:
            words.pop()
        if words and words[-1] in OTHER_NAMES and words[0] not in NEGATED:
            return True
    return False


@dataclass
class Line:
    """A block's text, its tags, and the elements that hold it, outermost first."""

    holders: tuple[int, ...]
    parts: list[str] = field(default_factory=list)
    tags: int = 1

    @property
    def text(self) -> str:
        return " ".join("".join(self.parts).split())


class PageLines(HTMLParser):
    """Collects a page's lines from parser events, without those of menus, adverts and the like."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool]] = []  # tag, number, whether its text counts
        self.lines: list[Line] = []
        self.articles: set[int] = set()
        self.cells: set[int] = set()
        self.lists: set[int] = set()
        self.number = 0
        self._new_line()

    def _new_line(self) -> None:
        if self.lines and not self.lines[-1].parts:
            self.lines.pop()
        self.lines.append(Line(tuple(number for tag, number, _ in self.open if tag in HOLDERS)))

    def _end(self, tags: set[str], within: set[str]) -> None:
        """Ends the innermost open element of ``tags``, unless one of ``within`` is open inside it."""
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] in tags:
                del self.open[at:]
                return
            if self.open[at][0] in within:
                return

    def _counts(self) -> bool:
        return not self.open or self.open[-1][2]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.lines[-1].tags += 1
        if tag in VOID:
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        if tag in BLOCKS or tag in OTHER:
            self.number += 1
            if tag in BLOCKS:
                self._end(*PARAGRAPH)
            if tag in ENDED:
                self._end(*ENDED[tag])
                if tag == "tr":
                    self._end(*ENDED[tag])  # the row, once its last cell has ended
            named = tag not in ("body", "article", "main", *HEADINGS) and any(k in ("class", "id", "role") and v and names_other(v) for k, v in attrs)
            self.open.append((tag, self.number, self._counts() and tag not in OTHER and not named))
            if tag in ("article", "main"):
                self.articles.add(self.number)
            if tag in CELLS:
                self.cells.add(self.number)
            if tag in LISTS:
                self.lists.add(self.number)
            self._new_line()

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # as browsers do: the slash means nothing

    def handle_endtag(self, tag: str) -> None:
        self.lines[-1].tags += 1
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                break
        if tag in BLOCKS or tag in OTHER:
            self._new_line()

    def handle_data(self, data: str) -> None:
        if self._counts():
            self.lines[-1].parts.append(data)


def smoothed(ratios: list[float]) -> np.ndarray:
    """Gaussian average of each ratio with its neighbours; missing neighbours don't count."""
    kernel = np.exp(-0.5 * (np.arange(-REACH, REACH + 1) / WIDTH) ** 2)
    whole = lambda values: np.convolve(np.pad(values, REACH), kernel, "valid")
    return whole(np.asarray(ratios)) / whole(np.ones(len(ratios)))


def main_text(html: str) -> str:
    """The article's blocks, one to a line, white space within a block made one space; empty if there is none."""
    page = PageLines()
    page.feed(re.sub(r"<!\[[^>]*>", "", html))
    page.close()
    lines = [(line, text) for line in page.lines if (text := line.text)]
    if not lines:
        return ""
    ratios = [len(text) / line.tags for line, text in lines]
    density = smoothed(ratios)
    dense = density >= min(pstdev(ratios), density.max())

    weights: dict[int, int] = {}
    for (line, text), is_dense in zip(lines, dense, strict=True):
        if is_dense:
            for holder in line.holders:
                weights[holder] = weights.get(holder, 0) + len(text)
    total = sum(len(text) for (_, text), is_dense in zip(lines, dense, strict=True) if is_dense)
    articles = [x for x in page.articles if weights.get(x, 0) > total / 2]
    # The innermost element that still holds enough of the dense text; elements are numbered in page order.
    holding = articles or [x for x, weight in weights.items() if x not in page.lists and weight >= total * (1 if x in page.cells else NEARLY_ALL)]
    article = max(holding, default=None)
    return "\n".join(text for line, text in lines if article is None or article in line.holders)


def extract_page_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of each whole page.

    Null and empty pages, and pages with nothing but menus and the like, have empty text.
    Pages cut off or with unclosed elements are read as far as they go.
    """
    column = StructType([StructField("text", StringType())])
    return add_columns(pages, [F.col(html)], column, lambda: lambda rows: [[main_text(x) if x else "" for x in rows.to_pylist()]])


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: its url, main text and the text's length in characters."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return extract_page_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
