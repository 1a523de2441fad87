"""Defaults shared by the jobs."""

import datetime as _dt

# Valuation date used when a caller does not pass one.
DEFAULT_AS_OF = _dt.date(2026, 7, 1)

# Period whose change in expected income is explained by default.
ROLLFORWARD_START = _dt.date(2026, 3, 31)
ROLLFORWARD_END = _dt.date(2026, 6, 30)

# Site prefix joined to the relative notice links found on auction pages.
DEFAULT_BASE_URL = "https://treasury.example.org"

# Purchase amounts offered per bond at an auction: 0 to 4,800 in steps of 200.
PURCHASE_STEP = 200
PURCHASE_MAX = 4800
