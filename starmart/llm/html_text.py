"""Main text of web pages by the line-block distribution.

Markup is stripped so that each block of text is one line, and what never
belongs to an article (scripts, menus, forms, notices and the like) leaves
empty lines. Text lengths are then summed over sliding windows of lines. Where
the sums surge from nothing a stretch of text begins, and where they dive to
nothing it ends, unless the text goes on in the same container; stretches that
are dense enough are the article.

Names such as "sidebar" also stand on elements around a whole page, and some
pages lie in one form. Such elements are kept if they hold the article or most
of the page's text; the page is then read again with them open. The ids of an
article's sections come from their headings, so a section called "discussion"
is dropped for its id only if links make up most of it.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, functions as F

#: Lines in a window.
WINDOW = 3
#: Characters outside links that some window of a stretch must hold; the densest stretch is always kept.
SURGE = 80

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br button cite code data del dfn em font i img ins kbd label mark math q rp rt ruby s samp small"
    " span strike strong sub sup svg time tt u var wbr".split()
)
#: Elements in which every other one is part of the line as well.
_FORMULAS = frozenset(["math", "svg"])
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements whose text is never article text.
_DROPPED = frozenset(
    "head script style noscript template nav aside footer form button select textarea input label fieldset dialog menu"
    " iframe object svg canvas audio video map annotation".split()
)
#: Words in an element's class, id or role that mark it as no part of the article.
_MARKS = frozenset(
    "ad ads advert advertisement adverts advertising sponsor sponsored promo promotion banner menu nav navbar navigation"
    " breadcrumb breadcrumbs sidebar complementary widget footer contentinfo masthead cookie cookies consent gdpr notice"
    " notification popup modal overlay dialog newsletter subscribe signup login search comment comments disqus reply"
    " replies respond discussion social share sharing related recommended pagination pager toolbar".split()
)
_WHOLE = frozenset("html body main article".split())
_COMMENTS = frozenset("comment comments reply replies".split())
#: Words among the marks that name a box of its own, however long its text, and never what surrounds a page.
_BOXES = frozenset(
    "ad ads advert advertisement adverts advertising sponsor sponsored promo promotion cookie cookies consent gdpr notice"
    " notification popup modal overlay dialog newsletter subscribe signup login disqus respond discussion related recommended"
    " comment comments reply replies".split()
)
#: Blocks of running text; what holds them is their container.
_TEXT = frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption table tbody thead tr td th".split())
#: Elements that close an open one of their own kind.
_REPEATING = frozenset("p li dt dd tr td th option".split())
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SPACE = re.compile(r"\s+")


class _Element(NamedTuple):
    tag: str
    #: Whether its text is left out, and whether that holds whatever the element contains.
    dropped: bool
    closed: bool
    #: Its number, and that of the element that holds the running text it belongs to.
    number: int
    container: int
    #: Whether it may surround the page's text, and the page's text before it.
    around: bool
    before: int
    #: Whether it is an article's section, marked by its id alone, and all text before it, links included.
    section: bool
    all_before: int


class _Lines(HTMLParser):
    """Collects a page's lines: their text, its length outside links, its container and whether an article holds it.

    Elements whose numbers are in ``kept`` are not dropped for their names.
    """

    def __init__(self, kept: frozenset[int] = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, bool]] = []
        self._kept = kept
        self._parts: list[str] = []
        self._plain = 0
        self._open: list[_Element] = []
        self._names: Counter[str] = Counter()
        self._dropped = self._closed = self._number = 0
        # Text outside links: all that could belong to an article, and what is not dropped.
        self._possible = self._shown = self._all = 0
        # Number, last number inside and text of what was dropped for its name; number and text of articles.
        self._wrappers: list[tuple[int, int, int, bool]] = []
        self._articles: list[tuple[int, int]] = []
        self._sections: list[int] = []

    def end_line(self, gap: bool = False) -> None:
        text = _SPACE.sub(" ", "".join(self._parts)).strip()
        if text:
            container = self._open[-1].container if self._open else 0
            self.lines.append((text, min(self._plain, len(text)), container, self._in_article()))
        if gap:
            self.lines.extend([("", 0, -1, False)] * WINDOW)
        self._parts, self._plain = [], 0

    def _in_article(self) -> bool:
        return bool(self._names["article"] or self._names["main"])

    def _is_inline(self, tag: str) -> bool:
        return tag in _INLINE or any(self._names[formula] for formula in _FORMULAS)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if not self._is_inline(tag):
            self.end_line(gap=self._is_edge(tag))
        elif tag == "br":
            self._parts.append(" ")
        if tag in _VOID:
            return
        if tag in _REPEATING and self._open and self._open[-1].tag == tag:
            self._pop()
        if tag in ("main", "article"):
            self._keep_forms()
        self._number += 1
        closed, marks = self._drops(tag, dict(attrs))
        dropped = closed or ((tag == "form" or bool(marks)) and self._number not in self._kept)
        running = tag in _TEXT or self._is_inline(tag)
        container = (self._open[-1].container if self._open else 0) if running else self._number
        section = tag in ("section", "div") and self._in_article() and not self._marks(dict(attrs), "class", "role")
        self._open.append(_Element(tag, dropped, closed, self._number, container, not marks & _BOXES, self._possible, section, self._all))
        self._names[tag] += 1
        self._dropped += dropped
        self._closed += closed

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # browsers ignore the slash

    def handle_endtag(self, tag: str) -> None:
        if not self._is_inline(tag):
            self.end_line(gap=self._is_edge(tag))
        if self._names[tag]:
            while self._open[-1].tag != tag:
                self._pop()
            self._pop()

    def handle_data(self, data: str) -> None:
        size = 0 if self._names["a"] else len(data.strip())
        if not self._closed:
            self._possible += size
            self._all += len(data.strip())
        if not self._dropped:
            self._parts.append(data)
            self._plain += size
            self._shown += size

    def finish(self) -> None:
        self.close()
        self.end_line()
        while self._open:
            self._pop()

    def wrappers(self) -> frozenset[int]:
        """Dropped elements that hold an article longer than all text shown, or most of the page's text, and an article's sections."""
        main = [number for number, size in self._articles if size > self._shown]
        return frozenset(self._sections) | frozenset(
            first
            for first, last, size, around in self._wrappers
            if (around and 2 * size > self._possible) or any(first < number <= last for number in main)
        )

    def _pop(self) -> None:
        element = self._open.pop()
        self._names[element.tag] -= 1
        self._dropped -= element.dropped
        self._closed -= element.closed
        size = self._possible - element.before
        if element.dropped and not element.closed:
            self._wrappers.append((element.number, self._number, size, element.around))
            if element.section and 2 * size > self._all - element.all_before:
                self._sections.append(element.number)
        elif element.tag in ("main", "article") and size:
            self._articles.append((element.number, size))

    def _is_edge(self, tag: str) -> bool:
        """Whether text before and after this tag belongs to different parts of the page."""
        return tag in _WHOLE or (tag in ("nav", "header", "footer", "aside", "form") and not self._in_article())

    @staticmethod
    def _marks(attrs: dict[str, str | None], *names: str) -> frozenset[str]:
        """The words in these attributes that mark an element as no part of the article."""
        named = " ".join(attrs.get(k) or "" for k in names)
        return frozenset(word.lower() for word in _NAME.findall(named)) & (_MARKS | _COMMENTS) if named.strip() else frozenset()

    def _drops(self, tag: str, attrs: dict[str, str | None]) -> tuple[bool, frozenset[str]]:
        """Whether the element is dropped whatever it holds, and the marks for which it may be dropped."""
        if tag in ("html", "body"):
            return False, frozenset()
        if (tag in _DROPPED and tag != "form") or (tag == "header" and not self._names["article"]):
            return True, frozenset()
        if "hidden" in attrs or attrs.get("aria-hidden") == "true" or _HIDDEN.search(attrs.get("style") or ""):
            return True, frozenset()
        marks = self._marks(attrs, "class", "id", "role")
        if tag in _HEADINGS:
            marks = self._marks(attrs, "class", "role")
        if marks & _COMMENTS:
            return True, frozenset()
        return False, frozenset() if tag in _WHOLE else marks

    def _keep_forms(self) -> None:
        """An article inside a form: the form wraps the page and is no form to drop."""
        for i, element in enumerate(self._open):
            if element.tag == "form" and element.dropped and not element.closed:
                self._open[i] = element._replace(dropped=False)
                self._dropped -= 1


def main_text(html: str | None) -> str:
    """The article's blocks in page order, joined by two line breaks; empty if there is none."""
    parser = _Lines()
    parser.feed(html or "")
    parser.finish()
    if kept := parser.wrappers():
        parser = _Lines(kept)
        parser.feed(html or "")
        parser.finish()
    lines = parser.lines
    sizes = [size for _, size, _, _ in lines]
    sums = [sum(sizes[i : i + WINDOW]) for i in range(len(lines))]
    stretches: list[tuple[int, list[str]]] = []
    empty, last = WINDOW, -1
    for (text, _, container, _), window in zip(lines, sums, strict=True):
        if text:
            if empty >= WINDOW and container != last:  # a surge
                stretches.append((0, []))
            stretches[-1][1].append(text)
            stretches[-1] = (max(stretches[-1][0], window), stretches[-1][1])
            last = container
        empty = 0 if text else empty + 1  # a full window of empty lines is a dive
    densest = max((peak for peak, _ in stretches), default=0)
    if not densest:  # all text is links; an article's are its text
        return "\n\n".join(text for text, _, _, inside in lines if text and inside)
    return "\n\n".join(t for peak, texts in stretches if peak and peak >= min(SURGE, densest) for t in texts)


def _main_texts(pages: pd.Series) -> pd.Series:
    return pages.map(main_text)


def page_texts(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with its HTML column replaced by ``text`` and ``n_chars``, the text's length in code points.

    Null, empty and text-free pages get an empty text. Repeated rows stay, and
    an empty table gives no rows. Columns already named ``text`` or ``n_chars``
    are replaced.
    """
    kept = pages.drop("text", "n_chars") if html_col not in ("text", "n_chars") else pages
    others = [c for c in kept.columns if c != html_col]
    extract = F.pandas_udf(_main_texts, "string")
    return kept.select(*others, extract(F.coalesce(F.col(html_col), F.lit(""))).alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long")
    )
