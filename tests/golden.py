"""A tiny hand-made market and book whose results are worked out by hand.

All values are invented for the tests: eight bonds A-H, three exchange
rates, two portfolios and one auction notice, valued at 2025-01-15.
"""

from __future__ import annotations

import datetime as dt
import io
import zipfile
from decimal import Decimal
from types import SimpleNamespace

from cashladder import schemas

AS_OF = dt.date(2025, 1, 15)
FETCHED = dt.datetime(2025, 1, 10, 9, 0)


def _bond(code, cptype, currency, payments):
    return (
        code, FETCHED, Decimal("1000.00"), 10.0, "2030-01-01", "2020-01-01", cptype, f"bond {code}", 182,
        currency, "1", "Treasury", "sovereign", "DBFTFR", 1000000,
        [{"pay_date": d, "pay_val": Decimal(v)} for d, v in payments],
    )


ISIN = {
    "A": "UA4000000001", "B": "UA4000000002", "C": "UA4000000003", "D": "UA4000000004",
    "E": "UA4000000005", "F": "UA4000000006", "G": "XS0000000007", "H": "UA4000000008",
}

BONDS = [
    _bond(ISIN["A"], "DCP", "UAH", [("2025-01-15", "80"), ("2025-02-12", "80"), ("2025-05-14", "80"), ("2025-05-14", "1000")]),
    _bond(ISIN["B"], "DCP", "USD", [("2025-02-28", "20"), ("2025-04-30", "20"), ("2025-04-30", "1000")]),
    _bond(ISIN["C"], None, "UAH", [("2025-03-19", "1050")]),
    _bond(ISIN["D"], "DCP", "UAH", [("2024-12-18", "1060")]),
    _bond(ISIN["E"], "DCP", "UAH", [("2025-06-11", "770"), ("2025-09-10", "330")]),
    _bond(ISIN["F"], "DCP", "EUR", [("2025-08-20", "1030")]),
    _bond(ISIN["G"], "OZDP", "USD", [("2025-03-03", "1040")]),
    _bond(ISIN["H"], "DCP", "UAH", [("2025-01-29", "1010")]),
]

FX = [
    (840, "US dollar", Decimal("40.0000"), "USD", "14.01.2025"),
    (978, "Euro", Decimal("44.0000"), "EUR", "14.01.2025"),
    (826, "Pound sterling", Decimal("50.0000"), "GBP", "14.01.2025"),
]

RECORDED = dt.datetime(2025, 1, 12, 8, 0)
LOTS = [
    (1, 1, 1, ISIN["A"], 10, Decimal("10000.00"), Decimal("0.1800"), RECORDED),
    (2, 1, 2, ISIN["B"], 2, Decimal("80000.00"), Decimal("0.0000"), RECORDED),
    (3, 1, 3, ISIN["D"], 5, Decimal("4900.00"), Decimal("0.1800"), RECORDED),
    (4, 2, 1, ISIN["A"], 10, Decimal("12000.00"), Decimal("0.1800"), RECORDED),
    (5, 2, 2, ISIN["A"], 5, Decimal("6000.00"), Decimal("0.1800"), RECORDED),
    (5, 2, 2, ISIN["A"], 5, Decimal("6000.00"), Decimal("0.1800"), RECORDED),
]

UNKNOWN_OFFER = "UA4000999999"


def notice_docx(paragraphs: list[list[str]]) -> bytes:
    """A minimal .docx whose paragraphs consist of the given text runs."""
    ns = "http://schemas.openxmlformats.org/wordprocessingml/2006/main"
    body = "".join(
        "<w:p>" + "".join(f'<w:r><w:t xml:space="preserve">{t}</w:t></w:r>' for t in runs) + "</w:p>"
        for runs in paragraphs
    )
    xml = f'<?xml version="1.0" encoding="UTF-8"?><w:document xmlns:w="{ns}"><w:body>{body}</w:body></w:document>'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("word/document.xml", xml)
    return buf.getvalue()


NOTICE = notice_docx(
    [["Notice of placement on ", "22.01.2025"], [ISIN["C"]], ["Term: 63 days"], [ISIN["F"]], [UNKNOWN_OFFER]]
)

SCENARIOS = [
    (1, 7, 1, ISIN["C"], 200),
    (1, 7, 1, ISIN["F"], 0),
    (1, 7, 1, UNKNOWN_OFFER, 400),
]


def tables(spark) -> SimpleNamespace:
    """The golden inputs as DataFrames with the production schemas."""
    return SimpleNamespace(
        bond_register=spark.createDataFrame(BONDS, schemas.BOND_REGISTER),
        fx_feed=spark.createDataFrame(FX, schemas.FX_FEED),
        holding_lots=spark.createDataFrame(LOTS, schemas.HOLDING_LOTS),
        auction_notices=spark.createDataFrame(
            [(1, "https://example.org/n.docx", FETCHED, NOTICE)], schemas.AUCTION_NOTICES
        ),
        auction_pages=spark.createDataFrame([], schemas.AUCTION_PAGES),
        purchase_scenarios=spark.createDataFrame(SCENARIOS, schemas.PURCHASE_SCENARIOS),
        portfolio_uploads=spark.createDataFrame([], schemas.PORTFOLIO_UPLOADS),
    )
