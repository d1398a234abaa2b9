"""Column-level building blocks: parsing, money and calendar expressions."""

from tillroll.functions.calendar import (
    days_between,
    utc_date,
    utc_month,
    utc_weekday_name,
    utc_year,
    year_month_label,
)
from tillroll.functions.money import (
    half_up_mean,
    line_amount,
    money_mean,
    money_sum,
    rounded_line_total,
)
from tillroll.functions.parsing import (
    DEFAULT_TS_FORMAT,
    is_cancellation,
    is_not_cancellation,
    parse_decimal_comma,
    parse_invoice_ts,
    parse_quantity,
)

__all__ = [
    "DEFAULT_TS_FORMAT",
    "days_between",
    "half_up_mean",
    "is_cancellation",
    "is_not_cancellation",
    "line_amount",
    "money_mean",
    "money_sum",
    "parse_decimal_comma",
    "parse_invoice_ts",
    "parse_quantity",
    "rounded_line_total",
    "utc_date",
    "utc_month",
    "utc_weekday_name",
    "utc_year",
    "year_month_label",
]
