"""Reference SQL (DuckDB dialect) stating what several queries return.

Each constant computes one query over the raw tables registered as views
under their own names, at the default valuation date.  They are used as
independent checks of the Spark jobs: the SQL is written from the definition
of each result, not from the Spark plan.  Percent-style ratios are computed
in floating point on both sides and compared with a tolerance.
"""

AS_OF = "2026-07-01"

# Building blocks shared by the statements below.
_MARKET_CTES = r"""
current_register AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY cpcode ORDER BY fetched_at DESC, total_bonds DESC NULLS LAST) AS rn
    FROM bond_register WHERE cpcode IS NOT NULL)
  WHERE rn = 1
),
domestic AS (SELECT * FROM current_register WHERE cptype IS DISTINCT FROM 'OZDP'),
raw_payments AS (SELECT cpcode AS isin, unnest(payments) AS p FROM domestic),
parsed_payments AS (
  SELECT isin,
         CASE WHEN regexp_full_match(p.pay_date, '\d{4}-\d{2}-\d{2}')
              THEN CAST(try_strptime(p.pay_date, '%Y-%m-%d') AS DATE) END AS pay_date,
         p.pay_val AS pay_val
  FROM raw_payments
),
consolidated AS (
  SELECT isin, pay_date, CAST(sum(pay_val) AS DECIMAL(22,2)) AS pay_val
  FROM parsed_payments WHERE pay_date IS NOT NULL GROUP BY isin, pay_date
),
fx_parsed AS (
  SELECT r030, cc, rate,
         CASE WHEN regexp_full_match(exchangedate, '\d{2}\.\d{2}\.\d{4}')
              THEN CAST(try_strptime(exchangedate, '%d.%m.%Y') AS DATE) END AS rate_date
  FROM fx_feed
),
rates AS (
  SELECT r030, arg_max(cc, rate_date) AS cc, arg_max(rate, rate_date) AS rate, max(rate_date) AS rate_date
  FROM fx_parsed WHERE r030 IN (840, 978) AND rate_date <= DATE '2026-07-01' GROUP BY r030
  UNION ALL
  SELECT CAST(NULL AS INTEGER), 'UAH', CAST(1 AS DECIMAL(10,4)), CAST(NULL AS DATE)
),
remaining AS (SELECT * FROM consolidated WHERE pay_date > DATE '2026-07-01'),
bond_sums AS (SELECT isin, CAST(sum(pay_val) AS DECIMAL(32,2)) AS sum_pay_val FROM remaining GROUP BY isin),
market AS (
  SELECT r.isin, r.pay_date, r.pay_val, last_day(r.pay_date) AS month_end,
         CASE WHEN regexp_full_match(d.pgs_date, '\d{4}-\d{2}-\d{2}')
              THEN CAST(try_strptime(d.pgs_date, '%Y-%m-%d') AS DATE) END AS maturity_date,
         d.val_code AS currency, d.cptype, d.nominal, x.rate AS exchange_rate, s.sum_pay_val,
         CASE WHEN d.nominal IS NULL OR d.nominal = 0 THEN NULL
              ELSE (CAST(s.sum_pay_val AS DOUBLE) - CAST(d.nominal AS DOUBLE)) / CAST(d.nominal AS DOUBLE) * 100
         END AS profitability,
         d.cpdescr AS type
  FROM remaining r
  JOIN domestic d ON d.cpcode = r.isin
  JOIN bond_sums s ON s.isin = r.isin
  LEFT JOIN rates x ON x.cc = d.val_code
)
"""

_BOOK_CTES = _MARKET_CTES + r""",
lots AS (SELECT DISTINCT portfolio_id, lot_id, row_no, isin, quantity, expenditure, tax FROM holding_lots),
flows AS (
  SELECT l.portfolio_id, l.lot_id, l.row_no, l.isin, l.quantity, l.expenditure, l.tax,
         m.pay_date, m.pay_val, m.month_end, m.type, m.currency, m.exchange_rate,
         CAST(m.pay_val * l.quantity * m.exchange_rate AS DECIMAL(38,6)) AS total_pay_val
  FROM lots l LEFT JOIN market m ON m.isin = l.isin
),
monthly AS (
  SELECT portfolio_id, month_end, CAST(sum(coalesce(total_pay_val, 0)) AS DECIMAL(38,6)) AS total_pay_val
  FROM flows WHERE month_end IS NOT NULL GROUP BY portfolio_id, month_end
),
ladder_bounds AS (
  SELECT portfolio_id, min(month_end) AS first_m, max(month_end) AS last_m FROM monthly GROUP BY portfolio_id
),
calendar AS (
  SELECT b.portfolio_id,
         last_day(CAST(unnest(generate_series(
           CAST(date_trunc('month', b.first_m) AS TIMESTAMP),
           CAST(date_trunc('month', b.last_m) AS TIMESTAMP) + INTERVAL 1 MONTH,
           INTERVAL 1 MONTH)) AS DATE)) AS month_end
  FROM ladder_bounds b
),
ladder AS (
  SELECT c.portfolio_id, c.month_end, coalesce(mp.total_pay_val, CAST(0 AS DECIMAL(38,6))) AS total_pay_val
  FROM calendar c LEFT JOIN monthly mp ON mp.portfolio_id = c.portfolio_id AND mp.month_end = c.month_end
),
stats AS (
  SELECT portfolio_id, count(*) AS months, CAST(sum(total_pay_val) AS DECIMAL(38,6)) AS total,
         CAST(sum(total_pay_val) AS DOUBLE) / count(*) AS mean_pay_val,
         min(month_end) AS first_month, max(month_end) AS last_month
  FROM ladder GROUP BY portfolio_id
),
positions AS (
  SELECT portfolio_id, isin, tax, count(*) AS lots, sum(quantity) AS quantity,
         CAST(sum(expenditure) AS DECIMAL(28,2)) AS expenditure,
         CAST(sum(er) AS DECIMAL(38,6)) AS expected_return, max(final_pay_date) AS final_pay_date,
         max(final_pay_date) IS NULL AS is_redeemed,
         max(currency) AS currency, max(type) AS type, max(exchange_rate) AS exchange_rate
  FROM (
    SELECT l.portfolio_id, l.lot_id, l.isin, l.tax, l.quantity, l.expenditure,
           coalesce(sum(f.total_pay_val), 0) AS er, max(f.pay_date) AS final_pay_date,
           max(f.currency) AS currency, max(f.type) AS type, max(f.exchange_rate) AS exchange_rate
    FROM lots l LEFT JOIN flows f ON f.lot_id = l.lot_id
    GROUP BY l.portfolio_id, l.lot_id, l.isin, l.tax, l.quantity, l.expenditure
  ) GROUP BY portfolio_id, isin, tax
),
profit AS (
  SELECT portfolio_id, isin, tax, quantity, expenditure, expected_return,
         CAST(expected_return - expenditure AS DECIMAL(38,6)) AS profit_before_tax,
         CAST((expected_return - expenditure) * (1 - tax) AS DECIMAL(38,6)) AS profit_after_tax
  FROM positions WHERE NOT is_redeemed
),
peaks AS (
  SELECT isin, pay_date, pay_val, month_end, currency, exchange_rate, profitability FROM (
    SELECT *, row_number() OVER (PARTITION BY isin ORDER BY pay_val DESC NULLS LAST, pay_date DESC) AS rn
    FROM market) WHERE rn = 1
)
"""

MARKET_CASHFLOWS_REFRESH_SQL = "WITH " + _MARKET_CTES + r"""
SELECT isin, pay_date, pay_val, month_end, maturity_date, currency, cptype, nominal, exchange_rate,
       sum_pay_val, profitability
FROM market
"""

SUPPORTED_FX_RATES_SQL = "WITH " + _MARKET_CTES + "SELECT r030, cc, rate, rate_date FROM rates"

DOMESTIC_SECURITIES_SQL = "WITH " + _MARKET_CTES + r"""
SELECT cpcode AS isin, fetched_at, cptype, val_code, nominal, pgs_date, total_bonds FROM domestic
"""

SECURITY_CATALOG_SQL = "WITH " + _MARKET_CTES + "SELECT cpcode AS isin FROM domestic"

REGISTER_SNAPSHOT_UPSERT_SQL = "WITH " + _MARKET_CTES + r"""
SELECT c.cpcode, c.fetched_at, c.total_bonds, s.first_seen_at, s.downloads
FROM current_register c JOIN (
  SELECT cpcode, min(fetched_at) AS first_seen_at, count(DISTINCT fetched_at) AS downloads
  FROM bond_register WHERE cpcode IS NOT NULL GROUP BY cpcode) s ON s.cpcode = c.cpcode
"""

NORMALIZE_CASHFLOWS_SQL = "WITH " + _MARKET_CTES + r"""
SELECT r.isin, r.pay_date, r.pay_val, last_day(r.pay_date) AS month_end, d.val_code AS currency, d.nominal, d.cptype
FROM remaining r JOIN domestic d ON d.cpcode = r.isin
"""

BOND_PROFITABILITY_SQL = "WITH " + _MARKET_CTES + r"""
SELECT isin, pay_date, pay_val, nominal, sum_pay_val, profitability FROM market
"""

PEAK_PAYMENT_SQL = "WITH " + _BOOK_CTES + "SELECT * FROM peaks"

PORTFOLIO_CASHFLOWS_SQL = "WITH " + _BOOK_CTES + r"""
SELECT portfolio_id, lot_id, row_no, isin, quantity, expenditure, tax, pay_date, pay_val, month_end, type,
       currency, exchange_rate, total_pay_val
FROM flows
"""

MONTHLY_PAYMENTS_SQL = "WITH " + _BOOK_CTES + "SELECT portfolio_id, month_end, total_pay_val FROM monthly"

MONTHLY_LADDER_SQL = "WITH " + _BOOK_CTES + "SELECT portfolio_id, month_end, total_pay_val FROM ladder"

LADDER_STATS_SQL = "WITH " + _BOOK_CTES + "SELECT * FROM stats"

ANNUAL_RECEIPTS_SQL = "WITH " + _BOOK_CTES + r"""
SELECT portfolio_id, CAST(year(month_end) AS INTEGER) AS year,
       CAST(sum(total_pay_val) AS DECIMAL(38,6)) AS total_pay_val, count(*) AS months
FROM monthly GROUP BY portfolio_id, year(month_end)
"""

PORTFOLIO_POSITIONS_SQL = "WITH " + _BOOK_CTES + r"""
SELECT portfolio_id, isin, tax, lots, quantity, expenditure, expected_return, final_pay_date, is_redeemed,
       currency, type, exchange_rate
FROM positions
"""

POSITION_PROFIT_SQL = "WITH " + _BOOK_CTES + r"""
SELECT portfolio_id, isin, tax, quantity, expenditure, expected_return, profit_before_tax, profit_after_tax,
       CASE WHEN quantity = 0 THEN NULL ELSE CAST(profit_after_tax AS DOUBLE) / quantity END AS profit_per_bond,
       CASE WHEN expenditure = 0 THEN NULL
            ELSE CAST(profit_after_tax AS DOUBLE) / CAST(expenditure AS DOUBLE) * 100 END AS profitability
FROM profit
"""

PORTFOLIO_TOTALS_SQL = "WITH " + _BOOK_CTES + r"""
SELECT portfolio_id, sum(quantity) AS quantity, CAST(sum(expenditure) AS DECIMAL(38,2)) AS expenditure,
       CAST(sum(expected_return) AS DECIMAL(38,6)) AS expected_return,
       CAST(sum(profit_before_tax) AS DECIMAL(38,6)) AS profit_before_tax,
       CAST(sum(profit_after_tax) AS DECIMAL(38,6)) AS profit_after_tax,
       CASE WHEN sum(expenditure) = 0 THEN NULL
            ELSE CAST(sum(profit_after_tax) AS DOUBLE) / CAST(sum(expenditure) AS DOUBLE) * 100 END AS profitability
FROM profit GROUP BY portfolio_id
"""

GAP_CANDIDATES_SQL = "WITH " + _BOOK_CTES + r"""
SELECT l.portfolio_id, p.isin, p.pay_date, p.pay_val, p.month_end, l.total_pay_val AS ladder_pay_val,
       p.currency, p.profitability
FROM ladder l JOIN stats s ON s.portfolio_id = l.portfolio_id
JOIN peaks p ON p.month_end = l.month_end
WHERE l.total_pay_val * s.months <= s.total
"""

HORIZON_CANDIDATES_SQL = "WITH " + _BOOK_CTES + r"""
SELECT s.portfolio_id, p.isin, p.pay_date, p.pay_val, p.month_end, p.currency, p.profitability
FROM stats s JOIN peaks p ON p.month_end > s.last_month
"""

DUPLICATE_LOTS_SQL = r"""
SELECT lot_id, any_value(portfolio_id) AS portfolio_id, count(*) AS copies
FROM holding_lots GROUP BY lot_id HAVING count(*) > 1
"""

HOLDING_LOTS_VALIDATION_SQL = "WITH " + _MARKET_CTES + r""",
lots AS (SELECT DISTINCT lot_id, portfolio_id, isin, quantity, expenditure, tax FROM holding_lots),
codes AS (SELECT DISTINCT cpcode FROM current_register)
SELECT lot_id, portfolio_id, 'null_isin' AS problem FROM lots WHERE isin IS NULL
UNION ALL SELECT lot_id, portfolio_id, 'unknown_isin' FROM lots
  WHERE isin IS NOT NULL AND isin NOT IN (SELECT cpcode FROM codes)
UNION ALL SELECT lot_id, portfolio_id, 'nonpositive_quantity' FROM lots WHERE quantity <= 0
UNION ALL SELECT lot_id, portfolio_id, 'bad_cost' FROM lots WHERE expenditure IS NULL OR expenditure <= 0
UNION ALL SELECT lot_id, portfolio_id, 'null_tax' FROM lots WHERE tax IS NULL
UNION ALL SELECT lot_id, portfolio_id, 'tax_out_of_range' FROM lots WHERE tax < 0 OR tax > 1
"""

UNKNOWN_ISIN_LOTS_SQL = "WITH " + _MARKET_CTES + r""",
lots AS (SELECT DISTINCT lot_id, portfolio_id, isin FROM holding_lots),
codes AS (SELECT DISTINCT cpcode FROM current_register)
SELECT l.lot_id, l.portfolio_id, l.isin, c.cpcode AS suggested_isin
FROM lots l LEFT JOIN codes c ON c.cpcode = upper(trim(l.isin))
WHERE l.isin IS NULL OR l.isin NOT IN (SELECT cpcode FROM codes)
"""

BOND_HOLDER_CONCENTRATION_SQL = "WITH " + _MARKET_CTES + r""",
lots AS (SELECT DISTINCT lot_id, portfolio_id, isin, quantity FROM holding_lots)
SELECT l.isin, count(DISTINCT l.portfolio_id) AS portfolios, count(*) AS lots, sum(l.quantity) AS quantity,
       any_value(c.cpcode) IS NOT NULL AS in_register,
       CASE WHEN any_value(c.total_bonds) IS NULL OR any_value(c.total_bonds) = 0 THEN NULL
            ELSE CAST(sum(l.quantity) AS DOUBLE) / any_value(c.total_bonds) END AS share_of_placed
FROM lots l LEFT JOIN current_register c ON c.cpcode = l.isin
WHERE l.isin IS NOT NULL GROUP BY l.isin
"""

MARKET_MONTHLY_RECEIPTS_SQL = "WITH " + _BOOK_CTES + r"""
SELECT month_end, currency, CAST(sum(coalesce(total_pay_val, 0)) AS DECIMAL(38,6)) AS total_pay_val,
       count(DISTINCT lot_id) AS lots, count(DISTINCT portfolio_id) AS portfolios
FROM flows WHERE month_end IS NOT NULL GROUP BY month_end, currency
"""

PAYMENT_SCHEDULE_SQL = "WITH " + _BOOK_CTES + r"""
SELECT portfolio_id, lot_id, row_no, isin, pay_date, strftime(pay_date, '%d-%m-%Y') AS pay_date_text, type,
       currency, total_pay_val
FROM flows WHERE pay_date IS NOT NULL
"""

REGISTER_QUARANTINE_SQL = r"""
WITH r AS (SELECT DISTINCT cpcode, fetched_at, nominal, pgs_date, payments FROM bond_register)
SELECT DISTINCT cpcode, fetched_at, reason FROM (
  SELECT cpcode, fetched_at, 'null_isin' AS reason FROM r WHERE cpcode IS NULL
  UNION ALL SELECT cpcode, fetched_at, 'no_payments' FROM r WHERE payments IS NULL OR len(payments) = 0
  UNION ALL SELECT cpcode, fetched_at, 'bad_payment_date' FROM r
    WHERE len(list_filter(payments, lambda x: x.pay_date IS NULL
      OR NOT regexp_full_match(x.pay_date, '\d{4}-\d{2}-\d{2}')
      OR try_strptime(x.pay_date, '%Y-%m-%d') IS NULL)) > 0
  UNION ALL SELECT cpcode, fetched_at, 'bad_payment_value' FROM r
    WHERE len(list_filter(payments, lambda x: x.pay_val IS NULL)) > 0
  UNION ALL SELECT cpcode, fetched_at, 'bad_maturity' FROM r
    WHERE pgs_date IS NULL OR NOT regexp_full_match(pgs_date, '\d{4}-\d{2}-\d{2}')
      OR try_strptime(pgs_date, '%Y-%m-%d') IS NULL
  UNION ALL SELECT cpcode, fetched_at, 'no_par' FROM r WHERE nominal IS NULL OR nominal = 0
)
"""

PORTFOLIO_CURRENCY_EXPOSURE_SQL = "WITH " + _BOOK_CTES + r"""
, per_ccy AS (
  SELECT portfolio_id, currency, CAST(sum(coalesce(total_pay_val, 0)) AS DECIMAL(38,6)) AS total_pay_val,
         count(*) FILTER (WHERE exchange_rate IS NULL) AS unrated_flows
  FROM flows WHERE pay_date IS NOT NULL GROUP BY portfolio_id, currency
)
SELECT portfolio_id, currency, total_pay_val, unrated_flows,
       CASE WHEN sum(total_pay_val) OVER (PARTITION BY portfolio_id) = 0 THEN NULL
            ELSE CAST(total_pay_val AS DOUBLE) / CAST(sum(total_pay_val) OVER (PARTITION BY portfolio_id) AS DOUBLE)
       END AS share
FROM per_ccy
"""

MISSING_FX_POSITIONS_SQL = "WITH " + _BOOK_CTES + r"""
, flow_counts AS (
  SELECT portfolio_id, isin, tax, count(*) AS flows FROM flows WHERE pay_date IS NOT NULL
  GROUP BY portfolio_id, isin, tax
)
SELECT p.portfolio_id, p.isin, p.tax, p.currency, p.quantity, p.expenditure, f.flows
FROM positions p JOIN flow_counts f
  ON f.portfolio_id = p.portfolio_id AND f.isin IS NOT DISTINCT FROM p.isin AND f.tax IS NOT DISTINCT FROM p.tax
WHERE NOT p.is_redeemed AND p.exchange_rate IS NULL
"""

PORTFOLIO_WEAKEST_MONTHS_SQL = "WITH " + _BOOK_CTES + r"""
SELECT portfolio_id, CAST(rank AS INTEGER) AS rank, month_end, total_pay_val, shortfall FROM (
  SELECT l.portfolio_id, l.month_end, l.total_pay_val,
         s.mean_pay_val - CAST(l.total_pay_val AS DOUBLE) AS shortfall,
         row_number() OVER (PARTITION BY l.portfolio_id ORDER BY l.total_pay_val, l.month_end) AS rank
  FROM ladder l JOIN stats s ON s.portfolio_id = l.portfolio_id)
WHERE rank <= 3
"""

LABEL_REDEEMED_SQL = "WITH " + _BOOK_CTES + r"""
SELECT portfolio_id, isin, tax, quantity, expenditure, 'Погашена' AS pay_date_text,
       CAST(NULL AS DECIMAL(5,4)) AS tax_shown, CAST(NULL AS DECIMAL(38,6)) AS expected_return
FROM positions WHERE is_redeemed
"""

EXPECTED_RETURN_SQL = "WITH " + _BOOK_CTES + r"""
SELECT portfolio_id, lot_id, isin, pay_date,
       CAST(coalesce(sum(total_pay_val) OVER (PARTITION BY portfolio_id, isin), 0) AS DECIMAL(38,6)) AS expected_return
FROM flows
"""

SPLIT_ACTIVE_REDEEMED_SQL = "WITH " + _BOOK_CTES + r"""
SELECT portfolio_id, lot_id, isin, pay_date, total_pay_val, pay_date IS NULL AS is_redeemed FROM flows
"""

ATTACH_FX_SQL = "WITH " + _MARKET_CTES + r"""
SELECT r.isin, r.pay_date, r.pay_val, last_day(r.pay_date) AS month_end, d.val_code AS currency,
       x.rate AS exchange_rate, x.rate IS NULL AS fx_missing
FROM remaining r JOIN domestic d ON d.cpcode = r.isin LEFT JOIN rates x ON x.cc = d.val_code
"""

FUTURE_CASHFLOWS_SQL = "WITH " + _MARKET_CTES + r"""
SELECT isin, pay_date, pay_val, last_day(pay_date) AS month_end FROM consolidated WHERE pay_date > DATE '2026-07-01'
"""

FIND_BY_ISIN_SQL = "WITH " + _MARKET_CTES + r"""
SELECT isin, pay_date, pay_val, month_end, currency, exchange_rate, profitability FROM market
WHERE isin = 'UA4000Z4KOW6'
"""

RECOMMEND_BONDS_SQL = "WITH " + _BOOK_CTES + r"""
, candidates AS (
  SELECT l.portfolio_id, p.isin, 'gap' AS reason, p.pay_date, p.pay_val, p.month_end, p.currency, p.profitability
  FROM ladder l JOIN stats s ON s.portfolio_id = l.portfolio_id JOIN peaks p ON p.month_end = l.month_end
  WHERE l.total_pay_val * s.months <= s.total
  UNION ALL
  SELECT s.portfolio_id, p.isin, 'horizon', p.pay_date, p.pay_val, p.month_end, p.currency, p.profitability
  FROM stats s JOIN peaks p ON p.month_end > s.last_month
)
SELECT portfolio_id, CAST(row_number() OVER (PARTITION BY portfolio_id ORDER BY pay_date, isin) AS INTEGER) AS rec_no,
       isin, reason, pay_date, pay_val, month_end, currency, profitability
FROM candidates
"""

PORTFOLIO_RECONCILIATION_SQL = "WITH " + _BOOK_CTES + r"""
, sched AS (
  SELECT portfolio_id,
         CAST(coalesce(sum(coalesce(total_pay_val, 0)) FILTER (WHERE pay_date IS NOT NULL), 0) AS DECIMAL(38,6)) AS schedule_total,
         count(*) FILTER (WHERE pay_date IS NOT NULL AND exchange_rate IS NULL) AS missing_fx_flows
  FROM flows GROUP BY portfolio_id
),
lad AS (SELECT portfolio_id, CAST(sum(total_pay_val) AS DECIMAL(38,6)) AS ladder_total FROM ladder GROUP BY portfolio_id),
stmt AS (
  SELECT portfolio_id, CAST(sum(expected_return) AS DECIMAL(38,6)) AS statement_total
  FROM positions WHERE NOT is_redeemed GROUP BY portfolio_id
)
SELECT s.portfolio_id, s.schedule_total, coalesce(l.ladder_total, 0) AS ladder_total,
       coalesce(t.statement_total, 0) AS statement_total,
       s.schedule_total = coalesce(l.ladder_total, 0) AND coalesce(l.ladder_total, 0) = coalesce(t.statement_total, 0) AS agree,
       s.missing_fx_flows
FROM sched s LEFT JOIN lad l ON l.portfolio_id = s.portfolio_id LEFT JOIN stmt t ON t.portfolio_id = s.portfolio_id
"""

PORTFOLIO_STATEMENT_SQL = "WITH " + _BOOK_CTES + r"""
, active AS (
  SELECT p.*, CAST(p.expected_return - p.expenditure AS DECIMAL(38,6)) AS pbt,
         CAST((p.expected_return - p.expenditure) * (1 - p.tax) AS DECIMAL(38,6)) AS pat
  FROM positions p WHERE NOT p.is_redeemed
),
lines AS (
  SELECT portfolio_id, 0 AS section, final_pay_date AS k1, isin AS k2, tax AS k3, 'position' AS row_kind, isin,
         quantity, CAST(expenditure AS DECIMAL(38,2)) AS expenditure, tax,
         strftime(final_pay_date, '%d-%m-%Y') AS pay_date_text, currency, expected_return,
         pbt AS profit_before_tax, pat AS profit_after_tax,
         CASE WHEN quantity = 0 THEN NULL ELSE CAST(pat AS DOUBLE) / quantity END AS profit_per_bond,
         CASE WHEN expenditure = 0 THEN NULL ELSE CAST(pat AS DOUBLE) / CAST(expenditure AS DOUBLE) * 100 END AS profitability
  FROM active
  UNION ALL
  SELECT portfolio_id, 1, NULL, NULL, NULL, 'total', 'Разом', sum(quantity), CAST(sum(expenditure) AS DECIMAL(38,2)),
         NULL, NULL, NULL, CAST(sum(expected_return) AS DECIMAL(38,6)), CAST(sum(pbt) AS DECIMAL(38,6)),
         CAST(sum(pat) AS DECIMAL(38,6)), NULL,
         CASE WHEN sum(expenditure) = 0 THEN NULL
              ELSE CAST(sum(pat) AS DOUBLE) / CAST(sum(expenditure) AS DOUBLE) * 100 END
  FROM active GROUP BY portfolio_id
  UNION ALL
  SELECT portfolio_id, 2, NULL, isin, tax, 'redeemed', isin, quantity, CAST(expenditure AS DECIMAL(38,2)), NULL,
         'Погашена', NULL, NULL, NULL, NULL, NULL, NULL
  FROM positions WHERE is_redeemed
)
SELECT portfolio_id,
       CAST(row_number() OVER (PARTITION BY portfolio_id ORDER BY section, k1 NULLS LAST, k2 NULLS LAST, k3 NULLS LAST)
            AS INTEGER) AS line_no,
       row_kind, isin, quantity, expenditure, tax, pay_date_text, currency, expected_return, profit_before_tax,
       profit_after_tax, profit_per_bond, profitability
FROM lines
"""

# Statements that check only some of the query's columns (the rest hold
# nested payment lists, compared elsewhere).
PARTIAL_COLUMNS = {"register_snapshot_upsert", "domestic_securities"}

# Query name -> reference SQL.
REFERENCE_SQL = {
    "market_cashflows_refresh": MARKET_CASHFLOWS_REFRESH_SQL,
    "supported_fx_rates": SUPPORTED_FX_RATES_SQL,
    "domestic_securities": DOMESTIC_SECURITIES_SQL,
    "security_catalog": SECURITY_CATALOG_SQL,
    "register_snapshot_upsert": REGISTER_SNAPSHOT_UPSERT_SQL,
    "normalize_cashflows": NORMALIZE_CASHFLOWS_SQL,
    "bond_profitability": BOND_PROFITABILITY_SQL,
    "peak_payment": PEAK_PAYMENT_SQL,
    "portfolio_cashflows": PORTFOLIO_CASHFLOWS_SQL,
    "monthly_payments": MONTHLY_PAYMENTS_SQL,
    "monthly_ladder": MONTHLY_LADDER_SQL,
    "ladder_stats": LADDER_STATS_SQL,
    "annual_receipts": ANNUAL_RECEIPTS_SQL,
    "portfolio_positions": PORTFOLIO_POSITIONS_SQL,
    "position_profit": POSITION_PROFIT_SQL,
    "portfolio_totals": PORTFOLIO_TOTALS_SQL,
    "duplicate_lots": DUPLICATE_LOTS_SQL,
    "holding_lots_validation": HOLDING_LOTS_VALIDATION_SQL,
    "unknown_isin_lots": UNKNOWN_ISIN_LOTS_SQL,
    "bond_holder_concentration": BOND_HOLDER_CONCENTRATION_SQL,
    "market_monthly_receipts": MARKET_MONTHLY_RECEIPTS_SQL,
    "payment_schedule": PAYMENT_SCHEDULE_SQL,
    "register_quarantine": REGISTER_QUARANTINE_SQL,
    "portfolio_currency_exposure": PORTFOLIO_CURRENCY_EXPOSURE_SQL,
    "missing_fx_positions": MISSING_FX_POSITIONS_SQL,
    "portfolio_weakest_months": PORTFOLIO_WEAKEST_MONTHS_SQL,
    "label_redeemed": LABEL_REDEEMED_SQL,
    "expected_return": EXPECTED_RETURN_SQL,
    "split_active_redeemed": SPLIT_ACTIVE_REDEEMED_SQL,
    "attach_fx": ATTACH_FX_SQL,
    "future_cashflows": FUTURE_CASHFLOWS_SQL,
    "find_by_isin": FIND_BY_ISIN_SQL,
    "portfolio_reconciliation": PORTFOLIO_RECONCILIATION_SQL,
    "portfolio_statement": PORTFOLIO_STATEMENT_SQL,
}
