"""Auction announcement pages and notice documents.

Of a page only the first ``<table>`` counts; it gives the auction date text
(first child of the first cell) and the first ``.docx`` link.  Notice documents are .docx archives; the
paragraphs of ``word/document.xml`` are read on the executors with
``mapInPandas`` (Spark has no unzip function), one document at a time.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator
from html.parser import HTMLParser
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashladder.config import DEFAULT_BASE_URL
from cashladder.operators.joins import spread_for_python
from cashladder.operators.register import latest_rows

VOID_ELEMENTS = frozenset("area base br col embed hr img input link meta source track wbr".split())


class _Announcement(HTMLParser):
    """Date text and notice link of a page's first table."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tables = 0  # open tables, while inside the first
        self.found = self.done = False
        self.link: str | None = None
        self.cell: str | None = None  # "open" until its first child is complete, then "read"
        self.child: list[str] = []
        self.inside: list[str] = []  # elements open within the first cell

    def handle_starttag(self, tag, attrs):
        if tag == "table" and not self.done:
            self.found = True
            self.tables += 1
        if not self.tables or self.done:
            return
        href = dict(attrs).get("href") or ""
        if tag == "a" and self.link is None and ".docx" in href:
            self.link = href
        if self.cell == "open":
            if self.child and not self.inside:
                self.cell = "read"  # a text came first
            elif tag not in VOID_ELEMENTS:
                self.inside.append(tag)
            elif not self.inside:
                self.cell = "read"
        elif tag == "td" and self.cell is None:
            self.cell = "open"

    def handle_endtag(self, tag):
        if self.cell == "open":
            if tag in self.inside:
                while self.inside.pop() != tag:
                    pass
                self.cell = "open" if self.inside else "read"
            elif tag in ("td", "tr", "table"):
                self.cell = "read"
        if tag == "table" and self.tables:
            self.tables -= 1
            self.done = not self.tables

    def handle_data(self, data):
        if self.cell == "open" and self.tables and not self.done:
            self.child.append(data)


def _read_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for html in pdf["html"]:
            page = _Announcement()
            page.feed(html or "")
            page.close()
            error = "no_table" if not page.found else "no_link" if page.link is None else None
            rows.append(("".join(page.child) if page.cell else None, page.link, error))
        found = pd.DataFrame(rows, columns=["auction_date_text", "link", "error"], dtype=object)
        yield pd.concat([pdf[["auction_id", "fetched_at"]].reset_index(drop=True), found], axis=1)


def extract_auction_notices(pages: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Per auction (latest fetched page): date text, notice link and an error code.

    ``error`` is ``no_table`` without a table, ``no_link`` when the first table
    has no ``.docx`` link, else NULL.  A bad page yields a row, never a failure.
    """
    latest = latest_rows(pages.select("auction_id", "fetched_at", "html"), ["auction_id"], ["fetched_at"])
    schema = "auction_id long, fetched_at timestamp, auction_date_text string, link string, error string"
    read = spread_for_python(latest, "auction_id").mapInPandas(_read_pages, schema)
    return read.select("auction_id", "fetched_at", "auction_date_text", F.concat(F.lit(base_url), "link").alias("doc_url"), "error")


WORD_NS = "{http://schemas.openxmlformats.org/wordprocessingml/2006/main}"
PARAGRAPH_SCHEMA = "auction_id long, para_no int, text string, error string"


def docx_paragraphs(content: bytes) -> tuple[list[str], str | None]:
    """Non-empty paragraph texts of a .docx in document order, or an error code.

    A paragraph's text joins its ``w:t`` runs with no separator (table cells
    included); white space is kept exactly.
    """
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except (zipfile.BadZipFile, ValueError, OSError):
        return [], "not_archive"
    with archive:
        try:
            xml = archive.read("word/document.xml")
        except KeyError:
            return [], "missing_document"
        except (zipfile.BadZipFile, OSError, ValueError, EOFError, NotImplementedError):
            return [], "not_archive"
    try:
        root = ElementTree.fromstring(xml)
    except ElementTree.ParseError:
        return [], "bad_document"
    texts = []
    for para in root.iter(f"{WORD_NS}p"):
        text = "".join(node.text for node in para.iter(f"{WORD_NS}t") if node.text)
        if text:
            texts.append(text)
    return texts, None


def _paragraph_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        ids, nos, texts, errors = [], [], [], []
        for auction_id, content in zip(batch["auction_id"], batch["content"]):
            paragraphs, error = docx_paragraphs(bytes(content) if content is not None else b"")
            if error is not None:
                ids.append(auction_id)
                nos.append(None)
                texts.append(None)
                errors.append(error)
                continue
            for i, text in enumerate(paragraphs, start=1):
                ids.append(auction_id)
                nos.append(i)
                texts.append(text)
                errors.append(None)
        yield pd.DataFrame(
            {
                "auction_id": pd.array(ids, dtype="Int64"),
                "para_no": pd.array(nos, dtype="Int32"),
                "text": pd.array(texts, dtype=object),
                "error": pd.array(errors, dtype=object),
            }
        )


def extract_notice_paragraphs(notices: DataFrame) -> DataFrame:
    """One row per non-empty paragraph of each notice (``para_no`` from 1).

    A document that is not an archive, or lacks ``word/document.xml``, gives
    one row with NULL paragraph and the error code.  Work is spread by
    document: each task opens only the documents of its partition.
    """
    docs = spread_for_python(notices.select("auction_id", "content"), "auction_id")
    return docs.mapInPandas(_paragraph_rows, PARAGRAPH_SCHEMA)
