"""The main text of web pages.

Pages stream through the standard library's parser, which yields lines: the text
between two tags that start or end a block.  Lines of an article hold much text
for each tag; these ratios are smoothed over neighbouring lines and split into
two clusters.  The smallest element that holds nearly all text of the upper
cluster is the content region, and its short lines stay too.  It widens to the
article or main element around it or, on a page without one, until no heading or
text block is left beside it, only lists of links.  Parts that pages
name as something else (menus, adverts, comments and the like) don't count, unless
they hold most of the text: such names also stand on what is around an article.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements without main text.  A header in an article or main element is part of it.
ASIDE = set("head title script style noscript template nav header footer aside menu button select textarea iframe object svg dialog".split())
#: Words of a class, id or role that mark such a part.
ASIDE_WORDS = set(
    "ad ads advert adverts advertisement sponsored promo banner sidebar menu nav navbar navigation breadcrumb breadcrumbs header footer "
    "comment comments respond replies notice notices cookie cookies consent popup modal newsletter subscribe share sharing social related".split()
)
BLOCKS = set(
    "html body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th caption blockquote pre figure "
    "figcaption address details summary fieldset hr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose start ends an open one of the same kind.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Share of the upper cluster's text that the content region must hold.
REGION_SHARE = 0.9
IN_HEAD = set("base basefont bgsound link meta noframes noscript script style template title".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())

#: How an element is named: like an article, with a word of ASIDE_WORDS in a longer name
#: ("has-sidebar") or as a form, or with such a word alone ("sidebar").
PLAIN, PARTLY, WHOLLY = range(3)

_GAUSS = np.exp(-0.5 * np.arange(-2, 3) ** 2)


class _Lines(HTMLParser):
    """Lines as (text, tags, elements around it, characters in links)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, tuple[int, ...], int]] = []
        self.kinds = ["page"]  # of the elements by number; 0 is around all
        self.names = [PLAIN]
        self.has_article = False  # outside the elements that are WHOLLY something else
        self.open: list[tuple[str, int, bool]] = [("page", 0, False)]  # whether to leave it out
        self.text: list[str] = []
        self.tags = 0
        self.in_link = False
        self.linked = 0

    def end_line(self) -> None:
        if text := " ".join("".join(self.text).split()):
            self.lines.append((text, self.tags, tuple(number for _, number, _ in self.open), self.linked))
            self.tags = 0
        self.text = []
        self.in_link, self.linked = False, 0

    def end_head(self) -> None:
        """A head ends, with or without its end tag, where something stands that it can't hold."""
        if self.open[-1][0] == "head":
            self.end_line()
            self.open.pop()

    def left_out(self) -> bool:
        return self.open[-1][2]

    def within(self, *kinds: str) -> bool:
        return any(kind in kinds for kind, _, _ in self.open)

    def name(self, tag: str, attrs: list[tuple[str, str | None]]) -> int:
        named = " ".join([v for k, v in attrs if v and k in ("class", "id", "role")]).lower() if attrs else ""
        if not named or tag in ("html", "body", "main"):
            return PARTLY if tag == "form" else PLAIN
        words = ASIDE_WORDS.intersection(re.split(r"[^a-z]+", named))
        if "header" in words and self.within("article", "main"):
            words.remove("header")
        if tag != "article" and not words.isdisjoint(x.strip("-_0123456789") for x in named.split()):
            return WHOLLY
        return PARTLY if words or tag == "form" else PLAIN

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag not in IN_HEAD:
            self.end_head()
        aside = tag in ASIDE and not (tag == "header" and self.within("article", "main"))
        name = self.name(tag, attrs)
        if tag in BLOCKS or tag in ASIDE or name:
            self.end_line()
            closed = SIBLINGS.get(tag, set()) | {"p"}
            if tag in BLOCKS and self.open[-1][0] in closed:
                self.open.pop()
            if tag not in VOID:
                self.open.append((tag, len(self.kinds), aside or self.left_out()))
                self.kinds.append(tag)
                self.names.append(name)
                if tag in ("article", "main") and not self.left_out():
                    self.has_article |= all(self.names[number] != WHOLLY for _, number, _ in self.open)
        elif tag == "br":
            self.text.append(" ")
        elif tag == "a":
            self.in_link = any(k == "href" for k, _ in attrs)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag == "a":
            self.in_link = False
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                self.end_line()
                del self.open[i:]
                break

    def handle_data(self, data: str) -> None:
        if not data.isspace():
            self.end_head()
        if not self.left_out():
            self.text.append(data)
            if self.in_link:
                self.linked += len(data.strip())


def _without_asides(parser: _Lines) -> list[tuple[str, int, tuple[int, ...], int]]:
    """The lines outside elements named as something else.  An element with most of
    the text is no such part, whatever its name, unless the page has an article
    beside it: adverts and comments can be longer than that."""
    lines, names = parser.lines, parser.names
    if not any(names):
        return lines
    outside = lambda lines, dropped: [x for x in lines if dropped.isdisjoint(x[2])]
    wholly = {x for x, name in enumerate(names) if name == WHOLLY}
    if parser.has_article:
        lines = outside(lines, wholly)
    held: Counter[int] = Counter()
    for text, _, around, _ in lines:
        held.update(dict.fromkeys(around, len(text)))
    small = {x for x, name in enumerate(names) if name and 2 * held[x] <= held[0]}
    # A title stays in a "post-header"; and if each part of the text has such a name, the names say nothing.
    titled = [x for x in lines if small.isdisjoint(x[2]) or (parser.kinds[x[2][-1]] == "h1" and wholly.isdisjoint(x[2]))]
    return titled if outside(titled, small) else outside(lines, wholly)


def _upper_cluster(ratios: np.ndarray) -> np.ndarray:
    """Smooth the ratios and split them where the means of both sides are equally far."""
    around = np.convolve(np.ones(len(ratios)), _GAUSS)[2:-2]
    smooth = np.convolve(ratios, _GAUSS)[2:-2] / around
    limit, before = smooth.mean(), None
    while limit != before and smooth.min() < limit:
        before, limit = limit, (smooth[smooth < limit].mean() + smooth[smooth >= limit].mean()) / 2
    return smooth >= min(limit, smooth.max())


def main_text(html: str) -> str:
    """The content region's blocks, joined by newlines."""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    lines = _without_asides(parser)
    if not lines:
        return ""
    sizes = np.array([len(text) for text, _, _, _ in lines])
    content = _upper_cluster(sizes / np.maximum([tags for _, tags, _, _ in lines], 1))
    held: Counter[int] = Counter()
    for (_, _, around, _), size in zip([x for x, c in zip(lines, content) if c], sizes[content]):
        held.update(dict.fromkeys(around, int(size)))
    region = max(x for x, size in held.items() if size >= REGION_SHARE * sizes[content].sum())
    around = next(a[: a.index(region) + 1] for _, _, a, _ in lines if region in a)
    kinds = [parser.kinds[x] for x in around]
    if "article" in kinds or "main" in kinds:
        region = around[max(i for i, kind in enumerate(kinds) if kind == ("article" if "article" in kinds else "main"))]
    else:
        for text, _, a, linked in lines:
            if 2 * linked <= len(text) or parser.kinds[a[-1]] in HEADINGS:
                while around[-1] not in a:
                    around = around[:-1]
        region = around[-1]
        if parser.kinds[region] not in ("body", "section") and len(around) > 1 and all(a[-1] == region for _, _, a, _ in lines if region in a):
            region = around[-2]  # one long paragraph is no region: take the element around it
    return "\n".join(text for text, _, a, _ in lines if region in a)


def extract(html: Column) -> Column:
    """The main text of each page: character references decoded, white space
    within a block as one space, one line for each block.  A null, empty or
    textless page gives an empty text; broken markup is read as far as it goes."""

    @F.arrow_udf("string")
    def extracted(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(x.as_py() or "") for x in pages], pa.string())

    return extracted(html)
