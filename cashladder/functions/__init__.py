"""Column expressions shared by the operators (all JVM-side, codegen-friendly)."""

from cashladder.functions.columns import (
    display_date,
    end_of_day,
    iso_date,
    month_end,
    month_start_sequence,
    pct_ratio,
    ratio,
    round_half_up,
    to_decimal,
    utc_date,
)
