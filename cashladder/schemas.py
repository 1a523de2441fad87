"""Fixed schemas of the input tables and the labels used in reports.

Inputs are always read with these schemas, never inferred, so a changed feed
fails loudly instead of silently changing types.
"""

from pyspark.sql import types as T

PAYMENT = T.StructType(
    [
        T.StructField("pay_date", T.StringType()),
        T.StructField("pay_val", T.DecimalType(12, 2)),
    ]
)

# Securities feed of the central depository: one row per bond per download.
BOND_REGISTER = T.StructType(
    [
        T.StructField("cpcode", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("nominal", T.DecimalType(12, 2)),
        T.StructField("auk_proc", T.DoubleType()),
        T.StructField("pgs_date", T.StringType()),
        T.StructField("razm_date", T.StringType()),
        T.StructField("cptype", T.StringType()),
        T.StructField("cpdescr", T.StringType()),
        T.StructField("pay_period", T.IntegerType()),
        T.StructField("val_code", T.StringType()),
        T.StructField("emit_okpo", T.StringType()),
        T.StructField("emit_name", T.StringType()),
        T.StructField("cptype_nkcpfr", T.StringType()),
        T.StructField("cpcode_cfi", T.StringType()),
        T.StructField("total_bonds", T.LongType()),
        T.StructField("payments", T.ArrayType(PAYMENT)),
    ]
)

# Official exchange rates: one row per currency and business day.
FX_FEED = T.StructType(
    [
        T.StructField("r030", T.IntegerType()),
        T.StructField("txt", T.StringType()),
        T.StructField("rate", T.DecimalType(10, 4)),
        T.StructField("cc", T.StringType()),
        T.StructField("exchangedate", T.StringType()),
    ]
)

# Holdings loaded from portfolio workbooks: one row per lot.
HOLDING_LOTS = T.StructType(
    [
        T.StructField("lot_id", T.LongType()),
        T.StructField("portfolio_id", T.LongType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("isin", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("expenditure", T.DecimalType(18, 2)),
        T.StructField("tax", T.DecimalType(5, 4)),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

# Workbooks submitted through the upload form, as data URIs.
PORTFOLIO_UPLOADS = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("portfolio_id", T.LongType()),
        T.StructField("filename", T.StringType()),
        T.StructField("uploaded_at", T.TimestampType()),
        T.StructField("contents", T.StringType()),
    ]
)

# Saved copies of the auction announcement page.
AUCTION_PAGES = T.StructType(
    [
        T.StructField("auction_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("url", T.StringType()),
        T.StructField("html", T.StringType()),
    ]
)

# Auction notice documents (.docx archives).
AUCTION_NOTICES = T.StructType(
    [
        T.StructField("auction_id", T.LongType()),
        T.StructField("doc_url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("content", T.BinaryType()),
    ]
)

# What-if purchases: one row per scenario and offered ISIN.
PURCHASE_SCENARIOS = T.StructType(
    [
        T.StructField("portfolio_id", T.LongType()),
        T.StructField("scenario_id", T.LongType()),
        T.StructField("auction_id", T.LongType()),
        T.StructField("isin", T.StringType()),
        T.StructField("amount", T.LongType()),
    ]
)

BOND_REDEMPTIONS = "cpcode string, redeem_date date, principal decimal(12,2)"

AUCTION_RESULTS = "auction_id long, isin string, settle_date date, price decimal(12,2)"

SAVED_DOWNLOADS = "file_name string, saved_at timestamp, body string"

INPUT_SCHEMAS = {
    "bond_register": BOND_REGISTER,
    "fx_feed": FX_FEED,
    "holding_lots": HOLDING_LOTS,
    "portfolio_uploads": PORTFOLIO_UPLOADS,
    "auction_pages": AUCTION_PAGES,
    "auction_notices": AUCTION_NOTICES,
    "purchase_scenarios": PURCHASE_SCENARIOS,
    "bond_redemptions": BOND_REDEMPTIONS,
    "auction_results": AUCTION_RESULTS,
    "saved_downloads": SAVED_DOWNLOADS,
}

# Column headers a holdings workbook must carry, in check order:
# ISIN, quantity held, total purchase cost (UAH), profit-tax rate (fraction).
HEADER_ISIN = "ISIN"
HEADER_QUANTITY = "Кілть в портфелі"
HEADER_COST = "Загальна сума придбання"
HEADER_TAX = "Податок на прибуток ЮО (ПнПр)"
REQUIRED_HEADERS = (HEADER_ISIN, HEADER_QUANTITY, HEADER_COST, HEADER_TAX)

# Class code of external (Eurobond) issues, which the valuation leaves out.
EXTERNAL_CLASS = "OZDP"

# Prefix of domestic sovereign ISINs, used to spot offers in notices.
DOMESTIC_ISIN_PREFIX = "UA4000"

# Numeric ISO codes of the two foreign currencies valued: US dollar, euro.
SUPPORTED_FX_CODES = (840, 978)

# Ukrainian labels of the statement: total row and redeemed-position marker.
TOTAL_LABEL = "Разом"
REDEEMED_LABEL = "Погашена"

# Ukrainian report headings for English column names (statement and bond
# fact sheets).  Note that "Дата погашення" (maturity date) and
# "Дата погашеня" (payment date) differ by one letter, as in the original
# report; both spellings are kept.
REPORT_HEADINGS = {
    "nominal": "Номінал",
    "auk_proc": "Процентна ставка",
    "maturity_date": "Дата погашення",
    "issue_date": "Дата випуску",
    "type": "Вид",
    "pay_period": "Купонний період",
    "currency": "Валюта",
    "emit_name": "Назва емітента",
    "cptype_nkcpfr": "Вид НКЦПФР",
    "total_bonds": "Кількість облігацій",
    "profitability": "Прибутковість, %",
    "quantity": "Кількість",
    "expenditure": "Загальна сума придбання",
    "tax": "Податок (ПнПр)",
    "pay_date": "Дата погашеня",
    "expected return": "Сума погашення, UAH",
    "profit before tax": "Прибуток без податку",
    "profit after tax": "Прибуток після податку",
    "profit per bond": "Прибуток на облігацію",
    "exchange_rate": "Курс валют",
}

# Ukrainian headings of the payment schedule sheet.
SCHEDULE_HEADINGS = {
    "type": "Вид",
    "currency": "Валюта",
    "pay_date": "Дата",
    "total_pay_val": "Сума, UAH",
}
