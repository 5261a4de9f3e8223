"""The main text of web pages.

A standard-library parser streams a page's events. They make up lines, one for
each block of text, with their number of characters and tags. The text-to-tag
ratios of the lines are smoothed by a Gaussian, so that a short paragraph among
long ones counts as text, and lines above a threshold form clusters. The
smallest part of the page that holds all clustered text is the content region;
all its lines are kept. Quotes, lists, tables and sections are never the region,
as they are parts of a text.

Lines in menus, headers, footers, sidebars, notices, adverts, forms and reader
comments, known by their element or by whole names in class, id and role, don't
count. A name never hides an article element, the only articles of a page or most
of its text. Of a page with a single article, nothing outside it counts.
A null or empty page, or one without any text, gives an empty text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.shared import with_fields


_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_SKIPPED = frozenset("head script style template noscript iframe object svg math canvas audio video map nav footer aside form button select textarea dialog menu".split())
_CONTAINERS = frozenset("body main article section div header ul ol dl table tbody thead tfoot tr td th blockquote figure fieldset details center hgroup".split()) | _SKIPPED
_BLOCKS = _CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre figcaption caption summary address legend hr title".split())
#: What can be the content region; the root has no name.
_REGIONS = frozenset(("", "body", "main", "article", "div", "center"))
#: Names in class, id or role that mark what is not the article. Names such as no-sidebar or category-social say nothing of the kind.
_ASIDE_WORDS = frozenset(
    "ad ads adsense banner nav navbar navigation menu breadcrumb breadcrumbs sidebar aside complementary contentinfo footer masthead topbar toolbar cookie cookies consent gdpr notice alert popup modal "
    "overlay newsletter subscribe signup login search share sharing social related trending widget comment comments commentlist disqus replies respond pagination pager skip copyright legal disclaimer hidden".split()
)
_ASIDE_STARTS = ("advert", "sponsor", "promo", "recommend")
#: Words that may stand before or after those.
_PLACES = frozenset("site page main top bottom left right post article".split())
_PARTS = frozenset("area bar box button buttons link links list form post posts article articles section container wrapper left right top bottom".split())
_HEADERS = frozenset(("header", "siteheader", "pageheader", "site-header", "page-header"))
#: Elements that hold one line and end where any other block begins or ends.
_ONE_LINE = frozenset("p h1 h2 h3 h4 h5 h6 dt pre figcaption caption summary address legend".split())
_SPACES = re.compile(r"\s+")


def _is_aside(name: str) -> bool:
    """Whether all words of a class, id or role speak of something beside the article."""
    first, *others = re.split("[-_]+", name)
    if first in _PLACES and others:
        first, *others = others
    return (first in _ASIDE_WORDS or first.startswith(_ASIDE_STARTS)) and all(w in _ASIDE_WORDS or w in _PARTS or w.isdigit() or w.startswith(_ASIDE_STARTS) for w in others)


def _names(attrs: dict[str, str]) -> list[str]:
    return " ".join(attrs.get(k, "") for k in ("class", "id", "role")).split()


class _Element:
    __slots__ = ("parent", "tag", "skipped", "named", "inside", "in_form", "depth", "mass")

    def __init__(self, parent: _Element | None, tag: str, skipped: bool, named: bool, inside: bool, in_form: bool = False):
        self.in_form = in_form  # skipped for nothing but a form around it
        self.parent, self.tag, self.skipped, self.named, self.inside = parent, tag, skipped, named, inside
        self.depth, self.mass = parent.depth + 1 if parent else 0, 0.0


class _Lines(HTMLParser):
    """Collects lines as (text, tags, element, heading)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = _Element(None, "", False, False, False)
        self.articles: list[_Element] = []
        self.lines: list[tuple[str, int, _Element, bool]] = []
        self.parts: list[str] = []
        self.tags, self.heading = 0, False
        self.line: _Element | None = None  # a paragraph or the like with a name
        self.muted: list[str] = []  # open tags from a named inline element on

    def end_line(self) -> None:
        if self.parts and (text := _SPACES.sub(" ", "".join(self.parts)).strip()):
            self.lines.append((text, self.tags, self.line or self.at, self.heading))
            self.tags = 0
        self.parts.clear()
        self.line = None
        self.muted.clear()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag == "br":
            self.parts.append(" ")
        named = {k: (v or "").lower() for k, v in attrs}
        aside = tag not in ("html", "body", "main", "article") and any(map(_is_aside, _names(named)))
        if tag not in _BLOCKS:
            if tag not in _VOID and (self.muted or aside):
                self.muted.append(tag)
            return
        self.end_line()
        self.heading = tag == "h1"
        if tag in _VOID:
            return
        if tag in _ONE_LINE:
            self.line = _Element(self.at, tag, self.at.skipped, True, self.at.inside) if aside else None
            return
        if tag not in _CONTAINERS and not aside:
            return
        inside = self.at.inside or tag in ("article", "main")
        hidden = "hidden" in named or named.get("aria-hidden") == "true" or "display:none" in named.get("style", "").replace(" ", "")
        # Some pages are one large form, with the article in it.
        around = self.at.skipped and not (tag in ("article", "main") and self.at.in_form)
        skipped = around or tag in _SKIPPED or tag == "header" and not inside or hidden
        aside = aside or tag not in ("main", "article") and not inside and not _HEADERS.isdisjoint(_names(named))
        form = (self.at.in_form if around else tag == "form") and not hidden and (tag == "form" or tag not in _SKIPPED)
        self.at = _Element(self.at, tag, skipped, aside, inside, form)
        if tag in ("article", "main") and not skipped:
            self.articles.append(self.at)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in _VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag not in _BLOCKS:
            if tag in self.muted:
                while self.muted.pop() != tag:
                    pass
            return
        self.end_line()
        self.heading = False
        if tag in _CONTAINERS or tag == self.at.tag:
            at = self.at
            while at.parent and at.tag != tag:
                at = at.parent
            if at.parent:
                self.at = at.parent

    def handle_data(self, data: str) -> None:
        if not self.at.skipped and not self.muted:
            self.parts.append(data)


def _smoothed(ratios: np.ndarray, sigma: float) -> np.ndarray:
    reach = min(int(3 * sigma + 0.5), len(ratios) - 1)
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    return np.convolve(ratios, weights, "full")[reach : reach + len(ratios)] / np.convolve(np.ones(len(ratios)), weights, "full")[reach : reach + len(ratios)]


def _shown(parser: _Lines) -> list[tuple[str, int, _Element, bool]]:
    """The lines outside of elements that their names mark as something else than the article."""
    marked = {e for x in parser.lines for e in _ancestors(x[2]) if e.named}
    if not marked:
        return parser.lines
    held = dict.fromkeys(marked, 0)
    for text, _, element, _ in parser.lines:
        for e in _ancestors(element):
            if e.named:
                held[e] += len(text)
    around = [{e for e in _ancestors(a) if e.named} for a in parser.articles]
    if not around or all(around):
        most = sum(len(x[0]) for x in parser.lines) / 2
        marked -= set().union(*around) | {e for e, size in held.items() if size > most}
    return [x for x in parser.lines if marked.isdisjoint(_ancestors(x[2]))]


def main_text(html: str | None, sigma: float = 1.0) -> str:
    """The lines of the page's content region, joined by line feeds."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    lines = _shown(parser)
    articles = {a for a in parser.articles if a.tag == "article" and not any(e.tag == "article" for e in _ancestors(a)[1:])}
    if len(held := articles & {e for x in lines for e in _ancestors(x[2])}) == 1:
        lines = [x for x in lines if held & set(_ancestors(x[2]))]
    if not lines:
        return ""
    sizes = np.array([len(x[0]) for x in lines], float)
    ratios = _smoothed(sizes / np.array([max(x[1], 1) for x in lines]), sigma)
    content = ratios >= min(ratios.std(), ratios.max())
    for (_, _, element, _), size in zip(lines, np.where(content, sizes, 0).tolist(), strict=True):
        while element:
            element.mass += size
            element = element.parent
    whole = parser.root.mass
    region = max((e for x in lines for e in _ancestors(x[2]) if e.tag in _REGIONS and e.mass >= whole), key=lambda e: e.depth)
    region = next((e for e in _ancestors(region) if e.tag == "article"), None) or next((e for e in _ancestors(region) if e.tag == "main"), region)
    kept = [region in _ancestors(x[2]) for x in lines]
    first = kept.index(True)
    # A page's title often stands just before the element with its paragraphs.
    return "\n".join(x[0] for i, x in enumerate(lines) if kept[i] or x[3] and i < first)


def _ancestors(element: _Element) -> list[_Element]:
    out = []
    while element:
        out.append(element)
        element = element.parent
    return out


def extract_main_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """Replace the markup column by the page's main text; all other columns stay."""
    others = [c for c in pages.columns if c not in (html, text)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 500):
                part = batch.slice(i, 500)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in others), pa.array([main_text(h.as_py()) for h in part.column(html)], pa.string())], names=[*others, text])

    return pages.select(*others, html).mapInArrow(run, with_fields(pages, others, f"`{text}` string"))


def page_texts(pages: DataFrame) -> DataFrame:
    """Each page's address, main text and number of characters."""
    return extract_main_text(pages.select("page_id", "url", "html")).withColumn("n_chars", F.char_length("text").cast("long"))
