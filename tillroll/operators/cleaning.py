"""Typing, filtering and de-duplication of raw invoice lines.

The raw table has eight text columns (``tillroll.schema.RAW_COLUMNS``).
Cleaning keeps the text columns unchanged, parses quantity, unit price and
invoice date leniently, removes cancellations, incomplete lines and
non-positive lines, adds the rounded line total and finally keeps one row
of every group of lines equal in all nine typed columns.

All operators are lazy ``DataFrame -> DataFrame`` transformations.  Filters
on raw text are applied before parsing, so Parquet sources receive them as
pushed filters; the de-duplication is the only shuffle and is preceded by
map-side partial aggregation, which also absorbs large groups of copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import month_start, utc_month, utc_year
from tillroll.functions.money import rounded_line_total
from tillroll.functions.parsing import (
    DEFAULT_TS_FORMAT,
    is_cancellation,
    is_not_cancellation,
    parse_decimal_comma,
    parse_invoice_ts,
    parse_quantity,
)
from tillroll.operators.multiset import repeat_rows
from tillroll.schema import CLEAN_COLUMNS, RAW_COLUMNS, TEXT_RENAMES

# ---------------------------------------------------------------------------
# DuckDB SQL stating each result, over a view named ``invoice_lines``.
# ---------------------------------------------------------------------------

#: Raw lines with the three parsed values added, nothing filtered.
TYPED_INVOICE_LINES_SQL = r"""
SELECT *,
  TRY_CAST(NULLIF(regexp_extract(trim(Quantity), '^([+-]?[0-9]+)([.][0-9]+)?$', 1), '') AS INTEGER)
    AS q_,
  CASE WHEN regexp_full_match(trim(replace(UnitPrice, ',', '.')),
                              '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(trim(replace(UnitPrice, ',', '.')) AS DECIMAL(18,4)) END AS p_,
  CASE WHEN regexp_full_match(InvoiceDate, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}')
       THEN try_strptime(InvoiceDate, '%d/%m/%Y %H:%M') END AS ts_
FROM invoice_lines
"""

#: The nine typed columns of every raw line, without filtering.
TYPED_COLUMNS_SQL = """
  InvoiceNo AS invoice_no, StockCode AS stock_code, Description AS description,
  q_ AS quantity, ts_ AS invoice_ts, p_ AS unit_price, CustomerID AS customer_id, Country AS country,
  CAST(round(q_ * p_, 2) AS DECIMAL(18,2)) AS line_total
"""

#: Condition a raw line must meet to stay in the clean table.
KEEP_CONDITION_SQL = """
  NOT coalesce(starts_with(InvoiceNo, 'C'), false)
  AND CustomerID IS NOT NULL AND Description IS NOT NULL
  AND q_ > 0 AND p_ > 0
"""

#: The clean sales table.
CLEAN_SALES_SQL = f"""
WITH typed AS ({TYPED_INVOICE_LINES_SQL})
SELECT DISTINCT {TYPED_COLUMNS_SQL}
FROM typed
WHERE {KEEP_CONDITION_SQL}
"""


def with_clean_sales(select_sql: str) -> str:
    """Prefix a statement over ``clean_sales`` with the cleaning as a CTE."""
    return f"WITH clean_sales AS ({CLEAN_SALES_SQL})\n{select_sql}"


#: Raw lines with the parsed unit price.
PARSE_DECIMAL_COMMA_SQL = f"""
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
       p_ AS unit_price
FROM ({TYPED_INVOICE_LINES_SQL})
"""

#: Raw lines with the parsed quantity.
PARSE_QUANTITY_SQL = f"""
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
       q_ AS quantity
FROM ({TYPED_INVOICE_LINES_SQL})
"""

#: Raw lines with the parsed invoice timestamp.
PARSE_INVOICE_TS_SQL = f"""
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
       ts_ AS invoice_ts
FROM ({TYPED_INVOICE_LINES_SQL})
"""

#: Raw lines that are not cancellations.
DROP_CANCELLATIONS_SQL = """
SELECT * FROM invoice_lines WHERE NOT coalesce(starts_with(InvoiceNo, 'C'), false)
"""

#: Raw lines with both a customer and a description.
DROP_INCOMPLETE_SQL = """
SELECT * FROM invoice_lines WHERE CustomerID IS NOT NULL AND Description IS NOT NULL
"""

#: Raw lines with positive parsed quantity and price.
KEEP_POSITIVE_SQL = f"""
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
       q_ AS quantity, p_ AS unit_price
FROM ({TYPED_INVOICE_LINES_SQL})
WHERE q_ > 0 AND p_ > 0
"""

#: Raw lines with parsed values and the rounded line total.
LINE_TOTAL_SQL = f"""
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
       q_ AS quantity, p_ AS unit_price, CAST(round(q_ * p_, 2) AS DECIMAL(18,2)) AS line_total
FROM ({TYPED_INVOICE_LINES_SQL})
"""

#: Distinct typed lines, nothing filtered.
DEDUP_LINES_SQL = f"""
SELECT DISTINCT {TYPED_COLUMNS_SQL}
FROM ({TYPED_INVOICE_LINES_SQL})
"""

#: Raw, uncancelled and clean row counts.
CLEANING_FUNNEL_SQL = f"""
SELECT
  (SELECT count(*) FROM invoice_lines)::BIGINT AS raw_rows,
  (SELECT count(*) FROM invoice_lines
    WHERE NOT coalesce(starts_with(InvoiceNo, 'C'), false))::BIGINT AS uncancelled_rows,
  (SELECT count(*) FROM ({CLEAN_SALES_SQL}))::BIGINT AS clean_rows
"""

#: Rejected line counts per cleaning rule; the duplicates are the surviving
#: lines minus the distinct typed lines among them.
REJECTS_BY_REASON_SQL = f"""
WITH typed AS ({TYPED_INVOICE_LINES_SQL}),
flagged AS (
  SELECT *, CASE WHEN coalesce(starts_with(InvoiceNo, 'C'), false) THEN 'cancelled'
                 WHEN CustomerID IS NULL OR Description IS NULL THEN 'incomplete'
                 WHEN NOT coalesce(q_ > 0 AND p_ > 0, false) THEN 'not_positive' END AS reason
  FROM typed)
SELECT reason, count(*)::BIGINT AS rows FROM flagged WHERE reason IS NOT NULL GROUP BY reason
UNION ALL
SELECT 'duplicate', (SELECT count(*) FROM flagged WHERE reason IS NULL)
                    - (SELECT count(*) FROM ({CLEAN_SALES_SQL}))
WHERE (SELECT count(*) FROM flagged WHERE reason IS NULL) > (SELECT count(*) FROM ({CLEAN_SALES_SQL}))
"""

#: The same counts per month of the invoice date.
REJECTS_BY_REASON_AND_MONTH_SQL = f"""
WITH typed AS ({TYPED_INVOICE_LINES_SQL}),
flagged AS (
  SELECT *, CASE WHEN coalesce(starts_with(InvoiceNo, 'C'), false) THEN 'cancelled'
                 WHEN CustomerID IS NULL OR Description IS NULL THEN 'incomplete'
                 WHEN NOT coalesce(q_ > 0 AND p_ > 0, false) THEN 'not_positive' END AS reason
  FROM typed),
lines AS (
  SELECT reason, ts_, 1 AS n FROM flagged WHERE reason IS NOT NULL
  UNION ALL SELECT 'duplicate', ts_, 1 FROM flagged WHERE reason IS NULL
  UNION ALL SELECT 'duplicate', invoice_ts, -1 FROM ({CLEAN_SALES_SQL}))
SELECT reason, CAST(year(ts_) AS INTEGER) AS year, CAST(month(ts_) AS INTEGER) AS month, CAST(sum(n) AS BIGINT) AS line_count
FROM lines GROUP BY ALL HAVING sum(n) > 0
"""

# ---------------------------------------------------------------------------
# Single-step operators over raw lines.
# ---------------------------------------------------------------------------


def _with_parsed(raw: DataFrame, **parsed) -> DataFrame:
    """Raw columns unchanged plus parsed columns.

    Spark resolves names case-insensitively, so ``quantity`` must be added
    with ``select`` next to the raw ``Quantity``, never by ``withColumn``,
    which would replace it.
    """
    return raw.select(*[F.col(c) for c in raw.columns], *[col.alias(name) for name, col in parsed.items()])


def with_unit_price(raw: DataFrame) -> DataFrame:
    """Raw lines plus ``unit_price`` parsed from decimal-comma text."""
    return _with_parsed(raw, unit_price=parse_decimal_comma("UnitPrice"))


def with_quantity(raw: DataFrame) -> DataFrame:
    """Raw lines plus ``quantity`` parsed leniently to a 32-bit integer."""
    return _with_parsed(raw, quantity=parse_quantity("Quantity"))


def with_invoice_ts(raw: DataFrame, fmt: str = DEFAULT_TS_FORMAT) -> DataFrame:
    """Raw lines plus ``invoice_ts``; a date that does not parse is NULL, the row stays."""
    return _with_parsed(raw, invoice_ts=parse_invoice_ts("InvoiceDate", fmt))


def drop_cancellations(raw: DataFrame) -> DataFrame:
    """Remove lines whose invoice number starts with upper-case 'C'.

    NULL invoice numbers, lower-case 'c' and other prefixes stay; the
    original sale is not netted off.
    """
    return raw.filter(is_not_cancellation("InvoiceNo"))


def drop_incomplete(raw: DataFrame) -> DataFrame:
    """Remove lines without a customer or a description (blank text stays)."""
    return raw.filter(F.col("CustomerID").isNotNull() & F.col("Description").isNotNull())


def keep_positive(raw: DataFrame) -> DataFrame:
    """Keep lines with parsed quantity > 0 and unit price > 0, carrying both values."""
    parsed = raw.select(
        *raw.columns, parse_quantity("Quantity").alias("_q"), parse_decimal_comma("UnitPrice").alias("_p")
    )
    positive = parsed.filter((F.col("_q") > 0) & (F.col("_p") > 0))
    return positive.select(*raw.columns, F.col("_q").alias("quantity"), F.col("_p").alias("unit_price"))


def with_line_total(raw: DataFrame) -> DataFrame:
    """Raw lines plus parsed quantity, unit price and the rounded line total."""
    quantity = parse_quantity("Quantity")
    unit_price = parse_decimal_comma("UnitPrice")
    return _with_parsed(
        raw, quantity=quantity, unit_price=unit_price, line_total=rounded_line_total(quantity, unit_price)
    )


def typed_lines(raw: DataFrame, fmt: str = DEFAULT_TS_FORMAT) -> DataFrame:
    """The nine clean columns of every raw line, without any filtering."""
    quantity = parse_quantity("Quantity")
    unit_price = parse_decimal_comma("UnitPrice")
    typed = raw.select(
        *[F.col(src).alias(dst) for src, dst in TEXT_RENAMES.items()],
        quantity.alias("quantity"),
        unit_price.alias("unit_price"),
        parse_invoice_ts("InvoiceDate", fmt).alias("invoice_ts"),
    )
    typed = typed.withColumn("line_total", rounded_line_total(F.col("quantity"), F.col("unit_price")))
    return typed.select(*CLEAN_COLUMNS)


def dedup_lines(raw: DataFrame, fmt: str = DEFAULT_TS_FORMAT) -> DataFrame:
    """One row per distinct typed line; '2,50' and '2.5' spellings collapse."""
    return typed_lines(raw, fmt).dropDuplicates()


def _keep_raw(raw: DataFrame) -> DataFrame:
    """Raw-text filters of the cleaning, in a form Parquet can push down."""
    return raw.filter(
        is_not_cancellation("InvoiceNo") & F.col("CustomerID").isNotNull() & F.col("Description").isNotNull()
    )


def accepted_lines(raw: DataFrame, fmt: str = DEFAULT_TS_FORMAT) -> DataFrame:
    """The clean sales lines with their repeats, without a shuffle; also for streams.

    Enough for any analysis of distinct customers, invoices or products.
    """
    typed = typed_lines(_keep_raw(raw), fmt)
    return typed.filter((F.col("quantity") > 0) & (F.col("unit_price") > 0))


def clean_sales(raw: DataFrame, fmt: str = DEFAULT_TS_FORMAT) -> DataFrame:
    """The typed, filtered, de-duplicated sales table every batch analysis reads."""
    return accepted_lines(raw, fmt).dropDuplicates()


# ---------------------------------------------------------------------------
# Load-time report and quarantine.
# ---------------------------------------------------------------------------


def _reject_reason() -> Column:
    """The first cleaning rule a raw line fails, or NULL when it survives."""
    quantity = parse_quantity("Quantity")
    unit_price = parse_decimal_comma("UnitPrice")
    positive = F.coalesce((quantity > 0) & (unit_price > 0), F.lit(False))
    return (
        F.when(is_cancellation("InvoiceNo"), F.lit("cancelled"))
        .when(F.col("CustomerID").isNull() | F.col("Description").isNull(), F.lit("incomplete"))
        .when(~positive, F.lit("not_positive"))
    )


def typed_groups(raw: DataFrame, fmt: str = DEFAULT_TS_FORMAT) -> DataFrame:
    """Raw lines grouped for the load report and the clean table at once.

    Surviving lines are grouped by their typed value (one group per clean
    row); rejected lines by their rule and the month of their invoice date.
    Columns: ``_reason``, the eight typed key columns under their clean names,
    and ``_n``, the number of raw lines in the group.  Both the clean table
    (``clean_from_groups``) and the funnel (``funnel_from_groups``) derive
    from it, so one read and one shuffle of the raw lines serve both.
    """
    reason = _reject_reason()
    flagged = raw.withColumn("_reason", reason)
    survives = F.col("_reason").isNull()
    invoice_ts = parse_invoice_ts("InvoiceDate", fmt)
    keyed = flagged.select(
        F.col("_reason"),
        *[F.when(survives, F.col(src)).alias(dst) for src, dst in TEXT_RENAMES.items()],
        F.when(survives, parse_quantity("Quantity")).alias("quantity"),
        F.when(survives, parse_decimal_comma("UnitPrice")).alias("unit_price"),
        F.when(survives, invoice_ts).otherwise(month_start(invoice_ts)).alias("invoice_ts"),
    )
    return keyed.groupBy(*keyed.columns).agg(F.count(F.lit(1)).alias("_n"))


def clean_from_groups(groups: DataFrame) -> DataFrame:
    """The clean sales table from ``typed_groups``: one row per surviving group."""
    survivors = groups.filter(F.col("_reason").isNull())
    return survivors.withColumn(
        "line_total", rounded_line_total(F.col("quantity"), F.col("unit_price"))
    ).select(*CLEAN_COLUMNS)


def funnel_from_groups(groups: DataFrame) -> DataFrame:
    """The load report from ``typed_groups``: raw, uncancelled and clean row counts."""
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("raw_rows"),
        F.coalesce(
            F.sum(F.when(F.coalesce(F.col("_reason") != "cancelled", F.lit(True)), F.col("_n"))), F.lit(0)
        )
        .cast("long")
        .alias("uncancelled_rows"),
        F.count(F.when(F.col("_reason").isNull(), F.lit(1))).cast("long").alias("clean_rows"),
    )


def cleaning_funnel(raw: DataFrame, fmt: str = DEFAULT_TS_FORMAT) -> DataFrame:
    """One row: ``raw_rows``, ``uncancelled_rows`` and ``clean_rows``.

    A single pass: surviving rows are grouped by their typed values and
    rejected rows by their reason and month, so each surviving group counts once as a clean row while the raw counts sum the
    group sizes.
    """
    return funnel_from_groups(typed_groups(raw, fmt))


def cleaning_rejects(raw: DataFrame, fmt: str = DEFAULT_TS_FORMAT) -> DataFrame:
    """Every raw line the cleaning drops, with the first rule it fails.

    ``reason`` is 'cancelled', 'incomplete', 'not_positive' or, for all but
    one line of each group of typed-equal survivors, 'duplicate'.  Clean
    rows plus reject rows equal raw rows.

    Lines that fail a rule are passed on as they are, without a shuffle.  The survivors
    are read apart and counted per raw spelling (map-side combined, so even a group of copies
    holding much of the table costs one row per task).  The few spellings of each
    typed survivor are ranked, the first gives up one line, which is the clean row, and
    ``repeat_rows`` turns the remaining counts back into lines.
    """
    flagged = raw.select(*RAW_COLUMNS).withColumn("reason", _reject_reason())
    failed = flagged.where("reason IS NOT NULL").select("reason", *RAW_COLUMNS)
    spellings = flagged.where("reason IS NULL").groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    # Spellings meet by their typed value.  Only parsed values are added for that; other text is its own key.
    typed = {
        "Quantity": parse_quantity("Quantity"),
        "UnitPrice": parse_decimal_comma("UnitPrice"),
        "InvoiceDate": parse_invoice_ts("InvoiceDate", fmt),
    }
    keys = [typed.get(c, F.col(c)) for c in RAW_COLUMNS]
    first = Window.partitionBy(*keys).orderBy(*[F.asc_nulls_first(c) for c in RAW_COLUMNS])
    repeats = spellings.withColumn("_dropped", F.col("_n") - (F.row_number().over(first) == 1).cast("int"))
    duplicates = repeat_rows(repeats.select(F.lit("duplicate").alias("reason"), *RAW_COLUMNS, "_dropped"), "_dropped")
    return failed.unionByName(duplicates.select("reason", *RAW_COLUMNS))


def rejects_by_reason_and_month_from_groups(groups: DataFrame) -> DataFrame:
    """Rejected line counts per cleaning rule and invoice month, from ``typed_groups``.

    ``year`` and ``month`` are NULL for lines without a readable date.
    """
    dropped = F.col("_n") - F.col("_reason").isNull().cast("int")
    keys = {
        "reason": F.coalesce("_reason", F.lit("duplicate")),
        "year": utc_year(F.col("invoice_ts")),
        "month": utc_month(F.col("invoice_ts")),
    }
    counts = groups.groupBy(*(c.alias(name) for name, c in keys.items())).agg(F.sum(dropped).cast("long").alias("line_count"))
    return counts.where("line_count > 0")


def rejects_by_reason_from_groups(groups: DataFrame) -> DataFrame:
    """``rejects_by_reason`` from ``typed_groups``: all but one line of a surviving group are duplicates."""
    dropped = F.col("_n") - F.col("_reason").isNull().cast("int")
    counts = groups.groupBy(F.coalesce("_reason", F.lit("duplicate")).alias("reason")).agg(F.sum(dropped).cast("long").alias("rows"))
    return counts.where("rows > 0").orderBy(F.desc("rows"), "reason")


def rejects_by_reason(rejects: DataFrame) -> DataFrame:
    """Quarantine health report: number of rejected lines per cleaning rule."""
    counts = rejects.groupBy("reason").agg(F.count(F.lit(1)).cast("long").alias("rows"))
    return counts.orderBy(F.desc("rows"), "reason")
