"""Visible text of web pages, laid out as a browser would show it.

A tree builder follows the tags, closing elements whose end tags may be left out.
Hidden elements give no text; blocks start new lines, list items get a marker, and
the cells of a table row stand side by side in aligned columns.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashladder.llm.tables import map_batches, texts_of

#: A comment, a declaration, or a tag up to its first ">"; and a tag whose quoted attribute values may hold ">".
_MARKUP = re.compile(r"<!--(?:.*?-->|.*)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>", re.S)
_QUOTED_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*+)>""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]*))?""")
_SPACE = re.compile(r"[ \t\n\r\f]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title xmp noscript iframe".split())
#: Elements that a browser doesn't show.
UNSEEN = frozenset("head script style template noscript iframe title datalist".split())
#: Blocks, and those with an empty line around them.
BLOCKS = frozenset("address article aside blockquote body details dialog dd div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tr ul".split())
SPACED = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre table ul".split())
#: A start tag closes the open elements named here, unless one of the limits lies between.
CLOSES = {
    **dict.fromkeys(BLOCKS - {"li", "dd", "dt", "tr", "body", "html"}, (("p",), ("td", "th", "table", "button"))),
    "li": (("p", "li"), ("ul", "ol", "td", "th")),
    "dd": (("p", "dd", "dt"), ("dl", "td", "th")),
    "dt": (("p", "dd", "dt"), ("dl", "td", "th")),
    "td": (("p", "td", "th"), ("tr", "table")),
    "th": (("p", "td", "th"), ("tr", "table")),
    "tr": (("td", "th", "tr"), ("table",)),
    "tbody": (("td", "th", "tr", "thead", "tbody"), ("table",)),
    "tfoot": (("td", "th", "tr", "thead", "tbody"), ("table",)),
    "option": (("option",), ("select",)),
}
#: Cells wider than this don't widen their column, and lists nested deeper than this are not moved in further.
WIDEST_COLUMN, DEEPEST_LIST = 60, 20


class Lines:
    """Text under construction: words run on within a line, blocks ask for line breaks.

    Parts may be the lines of a table or cell, so that text in nested tables is joined only once.
    """

    def __init__(self):
        self.parts: list[str | Lines] = []
        self.breaks = 0  # line feeds due before the next text
        self.space = False
        self.width, self.several = 0, False  # characters so far, and whether they take several lines
        self.last = "\n"

    def text(self, text: str) -> None:
        words = _SPACE.sub(" ", text)
        if words == " " or not words:
            self.space |= bool(words)
            return
        lead = words[0] == " " or self.space
        self._put(words.strip(" "), lead)
        self.space = words[-1] == " "

    def exact(self, text: str | Lines) -> None:
        if text if isinstance(text, str) else text.parts:
            self._put(text, self.space)
            self.space = False

    def _put(self, text: str | Lines, lead: bool) -> None:
        if self.parts and self.breaks:
            self._add("\n" * self.breaks)
        elif self.parts and lead and self.last not in "\n ":
            self._add(" ")
        self.breaks = 0
        self._add(text)

    def _add(self, text: str | Lines) -> None:
        self.parts.append(text)
        if isinstance(text, str):
            self.width, self.several, self.last = self.width + len(text), self.several or "\n" in text, text[-1]
        else:
            self.width, self.several, self.last = self.width + text.width, self.several or text.several, text.last

    def new_line(self, n: int = 1) -> None:
        self.breaks, self.space = max(self.breaks, n), False

    def __str__(self) -> str:
        out, waiting = [], [iter(self.parts)]
        while waiting:
            part = next(waiting[-1], None)
            if part is None:
                waiting.pop()
            elif isinstance(part, str):
                out.append(part)
            else:
                waiting.append(iter(part.parts))
        return "".join(out)


def _laid_out(rows: list[list[Lines]]) -> Lines:
    """Cells of one line each stand side by side in columns; a row with longer cells has them one below the other."""
    width: dict[int, int] = {}
    for row in rows:
        if not any(cell.several for cell in row):
            for k, cell in enumerate(row):
                width[k] = max(width.get(k, 0), cell.width if cell.width <= WIDEST_COLUMN else 0)
    table = Lines()
    for row in rows:
        if any(cell.several for cell in row):
            for cell in row:
                table.new_line(2)
                table.exact(cell)
            table.new_line(2)
            continue
        table.new_line()
        gap = 0
        for k, cell in enumerate(row):
            if cell.parts:
                table.exact(" " * gap)
                table.exact(cell)
                gap = 0
            gap += max(width[k] - cell.width, 0) + 2
    return table


class Page:
    """Builds the tree of one page, as far as it is open, and renders it on the way."""

    def __init__(self):
        self.open: list[tuple[str, bool]] = []  # element and whether it hides its content
        self.places: dict[str, list[int]] = {}  # where in ``open`` the elements of each name stand
        self.hidden = 0
        self.out = [Lines()]  # the page, and each open cell
        self.tables: list[list[list[Lines]]] = []
        self.lists: list[int | None] = []

    def _last(self, names: Iterable[str]) -> int:
        """Place of the innermost open element with one of these names; -1 if there is none."""
        place = -1
        for name in names:
            if (places := self.places.get(name)) and places[-1] > place:
                place = places[-1]
        return place

    def start(self, tag: str, attributes: str) -> None:
        if tag in CLOSES:
            names, limits = CLOSES[tag]
            if self._last(names) > (limit := self._last(limits)):
                places = (self.places.get(name, ()) for name in names)
                self._close_to(min(x[k] for x in places if (k := bisect_right(x, limit)) < len(x)))
        if tag == "br" and not self.hidden:
            self.out[-1].new_line(min(2, self.out[-1].breaks + 1))
        if tag in BLOCKS and not self.hidden:
            self.out[-1].new_line(2 if tag in SPACED and not (tag in ("ul", "ol") and self.lists) else 1)
        if tag in VOID:
            return
        hides = tag in UNSEEN
        if attributes and not hides and ("hidden" in (low := attributes.lower()) or "style" in low):
            values = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
            hides = "hidden" in values or bool(_HIDDEN_STYLE.search(values.get("style", "")))
        self.places.setdefault(tag, []).append(len(self.open))
        self.open.append((tag, hides))
        self.hidden += hides
        if tag == "table":
            self.tables.append([])
        elif tag == "tr" and self.tables:
            self.tables[-1].append([])
        elif tag in ("td", "th") and self.tables:
            self.out.append(Lines())
        elif tag in ("ul", "ol"):
            self.lists.append(0 if tag == "ol" else None)
        elif tag == "li" and not self.hidden:
            marker = "-"
            if self.lists and self.lists[-1] is not None:
                self.lists[-1] += 1
                marker = f"{self.lists[-1]}."
            self.out[-1].exact("  " * min(max(0, len(self.lists) - 1), DEEPEST_LIST) + marker)
            self.out[-1].space = True

    def end(self, tag: str) -> None:
        place = self._last([tag])
        structure = tag in ("td", "th", "tr", "tbody", "thead", "tfoot", "table", "body", "html")
        # a stray end tag doesn't reach out of its cell
        if place >= 0 and (structure or place > self._last(("td", "th", "table"))):
            self._close_to(place)

    def _close_to(self, k: int) -> None:
        while len(self.open) > k:
            tag, hides = self.open.pop()
            self.places[tag].pop()
            seen = not self.hidden
            self.hidden -= hides
            if tag in ("td", "th") and self.tables:
                if not self.tables[-1]:
                    self.tables[-1].append([])
                self.tables[-1][-1].append(self.out.pop())
            elif tag == "table":
                self.out[-1].exact(_laid_out(self.tables.pop()))
            elif tag in ("ul", "ol"):
                self.lists.pop()
            if tag in BLOCKS and seen:
                self.out[-1].new_line(2 if tag in SPACED and not (tag in ("ul", "ol") and self.lists) else 1)

    def finished(self) -> str:
        self._close_to(0)
        return str(self.out[0])

    def text(self, text: str) -> None:
        if not self.hidden and text:
            text = unescape(text) if "&" in text else text
            if self.places.get("pre"):
                self.out[-1].exact(text.strip("\n"))
            else:
                self.out[-1].text(text)


def visible_text(html: str | None) -> str:
    """All visible text of a page; empty for a null or empty one.

    From the first tag on whose quotes are never closed, quotes are not heeded any more.  Time grows with the length of
    the page only, however deep its elements are nested and however many tags are cut off.
    """
    html = html or ""
    page, at, last, quotes = Page(), 0, html.rfind(">") + 1, True
    while found := _MARKUP.search(html, at, last):
        if quotes and found[3] and ('"' in found[3] or "'" in found[3]):
            whole = _QUOTED_TAG.match(html, found.start(), last)
            found, quotes = whole or found, whole is not None
        page.text(html[at : found.start()])
        at = found.end()
        closing, name, attributes = found.groups()
        if not name:
            if html.startswith("<!--", found.start()) and not found[0].endswith("-->"):
                return page.finished()
            continue
        name = name.lower()
        if closing:
            page.end(name)
            continue
        page.start(name, attributes)
        if name in RAW:
            stop = re.compile(rf"</{re.escape(name)}[^>]*>", re.I).search(html, at, max(at, last))
            page.text(html[at : stop.start() if stop else len(html)])
            page.end(name)
            at = stop.end() if stop else len(html)
    page.text(html[at:].partition("<!--")[0])
    return page.finished()


def _rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [visible_text(html.as_py()) for html in batch.column("html")]
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(texts, pa.string())], ["id", "url", "text"])


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Each page's id, url and visible ``text``, one row per row of ``pages``; other columns are ignored."""
    rows = texts_of(pages, id_col, html_col, F.col(url_col).alias("url")).withColumnRenamed("text", "html")
    return rows.transform(map_batches, _rendered, "id long, url string, text string").withColumnRenamed("id", id_col)
