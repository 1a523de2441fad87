"""Saved pages, notice documents and uploaded workbooks."""

from __future__ import annotations

import base64
import datetime as dt
import io
import zipfile
from html.parser import HTMLParser

import pyarrow.parquet as pq
import pytest

from cashladder import schemas
from cashladder.sources import notices as N
from tests.golden import notice_docx

BASE = "https://treasury.example.org"


class _FirstTable(HTMLParser):
    """Independent reading of a page: first table, first cell's first child, first .docx link."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.depth = 0
        self.table_seen = False
        self.in_first_table = False
        self.cell_state = None  # None: no cell yet; list: collecting first cell children
        self.cell_done = False
        self.child_text = None
        self.child_depth = 0
        self.href = None

    def handle_starttag(self, tag, attrs):
        if tag == "table" and not self.table_seen:
            self.table_seen = True
            self.in_first_table = True
            self.depth = 0
        if not self.in_first_table:
            return
        if tag == "table":
            self.depth += 1
        if tag == "td" and self.cell_state is None and not self.cell_done:
            self.cell_state = []
            return
        if self.cell_state is not None and not self.cell_done:
            if self.child_text is None:
                self.child_text = ""
                self.child_depth = 1
            elif self.child_depth > 0:
                self.child_depth += 1
        if tag == "a" and self.href is None:
            href = dict(attrs).get("href") or ""
            if ".docx" in href:
                self.href = href

    def handle_endtag(self, tag):
        if not self.in_first_table:
            return
        if self.cell_state is not None and not self.cell_done:
            if tag == "td" and self.child_depth == 0:
                self.cell_done = True
                return
            if self.child_depth > 0:
                self.child_depth -= 1
                if self.child_depth == 0:
                    self.cell_done = True
        if tag == "table":
            self.depth -= 1
            if self.depth == 0:
                self.in_first_table = False

    def handle_data(self, data):
        if self.in_first_table and self.cell_state is not None and not self.cell_done:
            if self.child_text is None:
                self.child_text = data
                self.cell_done = True
            elif self.child_depth > 0:
                self.child_text += data


def _expected_page(html: str):
    p = _FirstTable()
    p.feed(html)
    if not p.table_seen:
        return None, None, "no_table"
    return p.child_text, (BASE + p.href) if p.href else None, None if p.href else "no_link"


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_pages_match_an_independent_parser(spark, folder):
    import os

    from tests.conftest import data_root

    path = os.path.join(data_root(), folder, "auction_pages.parquet")
    if not os.path.exists(path):
        pytest.skip("no pages")
    pages = pq.read_table(path).to_pandas()
    latest = pages.sort_values("fetched_at").groupby("auction_id").tail(1)
    expected = {int(r.auction_id): _expected_page(r.html) for r in latest.itertuples()}
    df = spark.read.schema(schemas.AUCTION_PAGES).parquet(path)
    got = {r.auction_id: (r.auction_date_text, r.doc_url, r.error) for r in N.extract_auction_notices(df, BASE).collect()}
    assert got == expected


def test_page_variants(spark):
    # Made-up pages covering the layouts seen on the announcement site.
    pages = [
        (1, '<a href="/x/early.docx">x</a><table><tr><td><b>04.03.2026</b> w</td>'
            '<td><a href="/n/a.docx?v=2">N</a><a href="/n/b.docx">M</a></td></tr></table>'
            '<table><tr><td><a href="/n/c.docx">C</a></td></tr></table>'),
        (2, "<p>no table here</p>"),
        (3, "<table><tr><td>11.03.2026 <i>x</i></td><td>no link</td></tr></table>"),
    ]
    rows = [(i, dt.datetime(2026, 3, 1), f"{BASE}/a/{i}", h) for i, h in pages]
    df = spark.createDataFrame(rows, schemas.AUCTION_PAGES)
    got = {r.auction_id: (r.auction_date_text, r.doc_url, r.error) for r in N.extract_auction_notices(df, BASE).collect()}
    assert got == {
        1: ("04.03.2026", BASE + "/n/a.docx?v=2", None),
        2: (None, None, "no_table"),
        3: ("11.03.2026 ", None, "no_link"),
    }


def test_notice_paragraph_variants(spark):
    good = notice_docx([["UA4000", "ABC123"], ["  "], ["Offer UA4000XYZ789 and UA4000ABC123 again"], ["UA4000ABC123"]])
    missing = io.BytesIO()
    with zipfile.ZipFile(missing, "w") as z:
        z.writestr("word/other.xml", "<x/>")
    rows = [
        (1, "u", dt.datetime(2026, 1, 1), good),
        (2, "u", dt.datetime(2026, 1, 1), b"not a zip"),
        (3, "u", dt.datetime(2026, 1, 1), missing.getvalue()),
    ]
    df = spark.createDataFrame(rows, schemas.AUCTION_NOTICES)
    paras = N.extract_notice_paragraphs(df)
    got = sorted((r.auction_id, r.para_no, r.text, r.error) for r in paras.collect())
    assert got == [
        (1, 1, "UA4000ABC123", None),
        (1, 2, "  ", None),
        (1, 3, "Offer UA4000XYZ789 and UA4000ABC123 again", None),
        (1, 4, "UA4000ABC123", None),
        (2, None, None, "not_archive"),
        (3, None, None, "missing_document"),
    ]
    from cashladder.operators.auctions import auction_offers

    offers = sorted((r.offer_pos, r.isin, r.raw_text) for r in auction_offers(paras).collect())
    assert offers == [(1, "UA4000ABC123", "UA4000ABC123"), (2, "UA4000XYZ789", "Offer UA4000XYZ789 and UA4000ABC123 again")]


def _xlsx(rows, shared=True, second_sheet=False):
    """A made-up workbook: ``rows`` of cells, strings shared or inline."""
    strings: list[str] = []
    sheet_rows = []
    for r, row in enumerate(rows, start=1):
        cells = []
        for c, v in enumerate(row):
            ref = f"{chr(65 + c)}{r}"
            if v is None:
                continue
            if isinstance(v, str):
                if shared:
                    strings.append(v)
                    cells.append(f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>')
                else:
                    cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>')
            else:
                cells.append(f'<c r="{ref}"><v>{v}</v></c>')
        sheet_rows.append(f'<row r="{r}">{"".join(cells)}</row>')
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        sheets = '<sheet name="Bag" sheetId="1" r:id="rId1"/>' + ('<sheet name="Other" sheetId="2" r:id="rId2"/>' if second_sheet else "")
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{ns}" xmlns:r="{rel}"><sheets>{sheets}</sheets></workbook>')
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            f'<Relationship Id="rId1" Type="{rel}/worksheet" Target="worksheets/sheet1.xml"/>'
            f'<Relationship Id="rId2" Type="{rel}/worksheet" Target="worksheets/sheet2.xml"/></Relationships>',
        )
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{ns}"><sheetData>{"".join(sheet_rows)}</sheetData></worksheet>')
        if second_sheet:
            z.writestr("xl/worksheets/sheet2.xml", f'<worksheet xmlns="{ns}"><sheetData/></worksheet>')
        if shared:
            sst = "".join(f"<si><t>{s}</t></si>" for s in strings)
            z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{ns}">{sst}</sst>')
    return buf.getvalue()


H = list(schemas.REQUIRED_HEADERS)


def _upload(uid, pid, payload: bytes | str, pad=True):
    text = payload if isinstance(payload, str) else base64.b64encode(payload).decode()
    if not pad:
        text = text.rstrip("=")
    return (uid, pid, f"p{uid}.xlsx", dt.datetime(2026, 1, 1) + dt.timedelta(days=uid), f"data:application/xlsx;base64,{text}")


def test_offer_history_counts_auctions(spark):
    from cashladder.operators.auctions import auction_offer_history

    # Made-up offers, pages and register.
    offers = spark.createDataFrame(
        [(1, 1, "UA4000000001", "t"), (2, 1, "UA4000000001", "t"), (2, 2, "UA4000999999", "t")],
        "auction_id long, offer_pos int, isin string, raw_text string",
    )
    pages = spark.createDataFrame(
        [(1, "04.03.2026 ", None), (2, "<b>11.03.2026</b>", None)], "auction_id long, auction_date_text string, error string"
    )
    current = spark.createDataFrame([("UA4000000001",)], "cpcode string")
    got = {r.isin: (r.auctions, str(r.first_offered), str(r.last_offered), r.in_register)
           for r in auction_offer_history(offers, pages, current).collect()}
    assert got == {
        "UA4000000001": (2, "2026-03-04", "2026-03-11", True),
        "UA4000999999": (1, "2026-03-11", "2026-03-11", False),
    }


def test_pages_are_read_as_markup(spark):
    # Made-up pages: a nested table, look-alike links, a nested date element and a character reference.
    def page(body):
        return f"<p><a href='/before.docx'>x</a><table>{body}</table>"

    pages = {
        1: page("<tr><td><span>01<i>.02</i>.2026</span> rest<table><tr><td>n</td></tr></table></td><td><a href='/n.docx?v=2'>n</a></td></tr>"),
        2: page("<tr><td>5 &#8211; 6</td><td><a href='/n.DOCX'>n</a><a data-href='/n.docx'>n</a></td></tr>"),
        3: "<p>nothing",
    }
    df = spark.createDataFrame([(k, dt.datetime(2026, 1, 1), v) for k, v in pages.items()], "auction_id long, fetched_at timestamp, html string")
    got = {r.auction_id: (r.auction_date_text, r.doc_url, r.error) for r in N.extract_auction_notices(df, BASE).collect()}
    assert got == {1: ("01.02.2026", BASE + "/n.docx?v=2", None), 2: ("5 \u2013 6", None, "no_link"), 3: (None, None, "no_table")}
