"""Scalar column helpers.

All helpers return :class:`pyspark.sql.Column` expressions built from Spark's
built-in functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(c) -> Column:
    """Parse strict ``yyyy-MM-dd`` text; anything else (or an invalid day) is NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def utc_date(c) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / 86400).cast("int"))


def end_of_day(day: dt.date) -> Column:
    """The first instant after ``day`` in UTC."""
    return F.lit(dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc))


def month_end(c) -> Column:
    """Last day of the date's month; a month end maps to itself."""
    return F.last_day(_col(c))


def month_start_sequence(first, last) -> Column:
    """Array of month-end dates from ``first``'s month to ``last``'s month.

    Steps over month starts, then takes ``last_day``: stepping from a month end
    (29 Feb -> 29 Mar) would drift off month ends.
    """
    seq = F.sequence(F.trunc(_col(first), "month"), F.trunc(_col(last), "month"), F.expr("interval 1 month"))
    return F.transform(seq, lambda d: F.last_day(d))


def display_date(c) -> Column:
    """Date as ``dd-MM-yyyy`` text."""
    return F.date_format(_col(c), "dd-MM-yyyy")


def to_decimal(c, precision: int, scale: int) -> Column:
    return _col(c).cast(T.DecimalType(precision, scale))


def ratio(num, den) -> Column:
    """``num / den`` as a double; NULL when either is NULL or ``den`` is 0."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def pct_ratio(num, den) -> Column:
    """``num / den * 100`` as a double; NULL for a NULL operand or zero divisor."""
    return ratio(num, den) * F.lit(100.0)


def round_half_up(c, digits: int = 2) -> Column:
    """Round half away from zero (Spark's ``round``) to ``digits`` decimals."""
    return F.round(_col(c), digits)


def month_index(month, first) -> Column:
    """Whole months from ``first`` to ``month`` (both month ends)."""
    return F.months_between(_col(month), _col(first)).cast("int")


def dense_by_month(entries, first, length, zero, value_field: str = "value", month_field: str = "month_end") -> Column:
    """Values of ``entries`` (array of structs with a month end and a value) laid out as a
    dense array of ``length`` months starting at ``first``; missing months
    hold ``zero`` and entries outside the span are ignored.

    Built in one pass over the sorted entries (gaps filled with
    ``array_repeat``), so looking a month up afterwards is a constant-time
    index instead of a scan of a map.
    """
    first, length = _col(first), _col(length)
    indexed = F.array_sort(
        F.filter(
            F.transform(
                _col(entries),
                lambda e: F.struct(month_index(e[month_field], first).alias("i"), e[value_field].alias("v")),
            ),
            lambda e: (e["i"] >= 0) & (e["i"] < length),
        )
    )
    previous = F.slice(F.concat(F.array(F.lit(-1)), F.transform(indexed, lambda e: e["i"])), 1, F.size(indexed))
    pieces = F.zip_with(
        indexed,
        previous,
        lambda cur, prev: F.concat(F.array_repeat(zero, cur["i"] - prev - 1), F.array(cur["v"])),
    )
    body = F.flatten(pieces)
    return F.concat(body, F.array_repeat(zero, length - F.size(body)))
