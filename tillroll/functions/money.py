"""Exact money arithmetic in decimals.

Sums stay exact; every rounding is half up (away from zero) to pence.
Averages are computed from an exact sum and count with integer
arithmetic, because Spark's ``avg`` of a decimal rounds to six places
first and would round twice.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillroll.schema import AMOUNT_TYPE, LINE_TYPE, MONEY_TYPE

#: DuckDB aggregate: exact mean of a 2-place decimal column ``{c}``, rounded
#: half up to pence in whole-pence integer arithmetic.
HALF_UP_MEAN_SQL = (
    "CAST(CAST(sign(sum({c})) * ((2 * abs(CAST(sum({c}) * 100 AS HUGEINT)) + count({c})) "
    "// (2 * count({c}))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2))"
)


def line_amount(quantity: Column, unit_price: Column) -> Column:
    """Exact ``quantity * unit_price``, not rounded."""
    return (quantity * unit_price).cast(AMOUNT_TYPE)


def rounded_line_total(quantity: Column, unit_price: Column) -> Column:
    """``quantity * unit_price`` rounded half up to pence; NULL if either is NULL.

    An amount that does not fit ``decimal(18,2)`` gives NULL instead of
    failing the job.
    """
    return F.round(quantity * unit_price, 2).try_cast(LINE_TYPE)


def money_sum(c: Column | str) -> Column:
    """Exact sum of a money column, as ``decimal(38,2)`` rounded half up."""
    col = F.col(c) if isinstance(c, str) else c
    return F.round(F.sum(col), 2).cast(MONEY_TYPE)


def half_up_mean(total: Column, count: Column) -> Column:
    """``total / count`` rounded half up to pence; NULL when count is 0.

    ``total`` must have at most two decimal places.  The division is done
    in whole pence: ``(2|t| + n) div 2n`` is the magnitude rounded half up.
    """
    cents = (total * 100).cast(DecimalType(38, 0))
    numerator = F.abs(cents) * 2 + count
    denominator = count * 2
    quotient = (numerator - F.pmod(numerator, denominator)) / denominator
    magnitude = quotient.cast(DecimalType(38, 0))
    signed = F.when(cents < 0, -magnitude).otherwise(magnitude)
    return F.when(count > 0, (signed / 100).cast(MONEY_TYPE))


def money_mean(c: Column | str) -> Column:
    """Aggregate: exact mean of a money column, rounded half up to pence."""
    col = F.col(c) if isinstance(c, str) else c
    return half_up_mean(F.sum(col), F.count(col))
