"""Lenient parsing of raw invoice-line text into typed values.

Every function returns a ``Column`` built from Spark built-ins, so parsing
runs inside whole-stage code generation and never raises on bad input,
whatever the session's ANSI setting: text that does not fit gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.schema import PRICE_TYPE

#: Quantity text after trimming: optional sign, digits, optional '.digits'.
#: Group 1 is the integer part that the quantity keeps.
QUANTITY_PATTERN = r"^([+-]?[0-9]+)([.][0-9]+)?\z"

#: Unit price text after ',' -> '.' and trimming: optional sign, digits and
#: optional '.digits' fraction.
PRICE_PATTERN = r"^[+-]?[0-9]+([.][0-9]+)?\z"

#: The same with an exponent, whose sign and digits are groups 2 and 3.
EXPONENT_PRICE_PATTERN = r"^[+-]?[0-9]+([.][0-9]+)?[eE]([+-]?)([0-9]+)\z"

#: A price of no value, whatever its exponent.
ZERO_PATTERN = r"^[+-]?[0.]+[eE]"

#: Day-first wall-clock format of raw invoice dates.
DEFAULT_TS_FORMAT = "dd/MM/yyyy HH:mm"

#: Text in the default format; date parsers also take signed and longer years.
DEFAULT_TS_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}\z"

#: Prefix that marks a cancellation invoice (case-sensitive).
CANCELLATION_PREFIX = "C"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_quantity(c: Column | str) -> Column:
    """Integer part of ``[sign]digits[.digits]`` text, NULL if junk or beyond 32 bits.

    ``' 6 '`` and ``'6.0'`` give 6; ``'6.7'`` gives 6; ``'n/a'``, ``'1e2'`` and
    ``'3000000000'`` give NULL.
    """
    integer_part = F.regexp_extract(F.trim(_col(c)), QUANTITY_PATTERN, 1)
    # regexp_extract yields '' when the text does not match; '' casts to NULL.
    return integer_part.try_cast("int")


def parse_decimal_comma(c: Column | str) -> Column:
    """Decimal-comma price text as ``decimal(18,4)``, rounded half up.

    Every ',' becomes '.', surrounding blanks are ignored, and the text must
    then be a plain decimal number (exponent allowed).  ``'2,50'`` and
    ``'2.5'`` give 2.5000; ``'NaN'``, ``'Infinity'``, ``'n/a'`` and the
    thousands form ``'1.234,56'`` give NULL, as does a magnitude of 10^14
    or more.
    """
    text = F.trim(F.translate(_col(c), ",", "."))
    # An exponent that outweighs all digits leaves nothing or too much.  It is
    # judged by its size, since casting such text fails or takes very long.
    exponent = F.coalesce(F.regexp_extract(text, EXPONENT_PRICE_PATTERN, 3).try_cast("long"), F.lit(2**62))
    outweighs = exponent > F.length(text) + PRICE_TYPE.precision
    vanishes = text.rlike(ZERO_PATTERN) | (outweighs & (F.regexp_extract(text, EXPONENT_PRICE_PATTERN, 2) == "-"))
    with_exponent = F.when(vanishes, F.lit(0).cast(PRICE_TYPE)).when(~outweighs, text.try_cast(PRICE_TYPE))
    return F.when(text.rlike(PRICE_PATTERN), text.try_cast(PRICE_TYPE)).when(text.rlike(EXPONENT_PRICE_PATTERN), with_exponent)


def parse_invoice_ts(c: Column | str, fmt: str = DEFAULT_TS_FORMAT) -> Column:
    """Strictly parsed wall-clock text as a UTC timestamp, NULL when it does not fit.

    The text is anchored to UTC explicitly, so the result does not depend on
    the session time zone.  Unpadded, ISO-formatted and impossible dates
    give NULL.
    """
    text = _col(c)
    if fmt == DEFAULT_TS_FORMAT:
        text = F.when(text.rlike(DEFAULT_TS_PATTERN), text)
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(f"{fmt} Z"))


def is_cancellation(invoice_no: Column | str) -> Column:
    """True when the invoice number starts with upper-case 'C'; NULL counts as False."""
    c = _col(invoice_no)
    return c.isNotNull() & c.startswith(CANCELLATION_PREFIX)


def is_not_cancellation(invoice_no: Column | str) -> Column:
    """Negation of ``is_cancellation``, written so Parquet can push it down."""
    c = _col(invoice_no)
    return c.isNull() | ~c.startswith(CANCELLATION_PREFIX)
