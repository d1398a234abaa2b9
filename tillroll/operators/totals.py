"""Sales added up per invoice and per product, from which reports are derived.

Both tables keep the clean table's column names, so the operators over clean sales
give the same results on them: the product rankings on ``products``, all others on
``invoices``.  Totals of different lines can be put together by a plain union.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import half_up_mean, money_sum


#: The columns that tell the rows of ``invoices`` apart.
INVOICE_COLUMNS = ("customer_id", "country", "invoice_no", "invoice_ts")


@dataclass(frozen=True)
class SalesTotals:
    invoices: DataFrame
    products: DataFrame


def sales_totals(clean: DataFrame) -> SalesTotals:
    """``n_lines`` counts the lines of an invoice.  Each table reads the lines once."""
    revenue = F.sum("line_total").alias("line_total")
    return SalesTotals(
        clean.groupBy(*INVOICE_COLUMNS).agg(revenue, F.count("line_total").alias("n_lines")),
        clean.groupBy("country", "stock_code", "description").agg(revenue, F.sum("quantity").alias("quantity")),
    )


def mean_line_value() -> Column:
    """Aggregate over ``invoices``: the mean line total, rounded half up to pence."""
    return half_up_mean(F.sum("line_total"), F.sum("n_lines"))


def kpis_from_totals(totals: SalesTotals) -> DataFrame:
    """The same row as ``metrics.global_kpis`` over the lines."""
    figures = totals.invoices.agg(
        money_sum("line_total").alias("revenue"),
        F.count_distinct("invoice_no").cast("long").alias("orders"),
        F.count_distinct("customer_id").cast("long").alias("customers"),
        mean_line_value().alias("avg_line_value"),
    )
    products = totals.products.agg(F.count_distinct("stock_code").cast("long")).scalar()
    return figures.select("revenue", "orders", "customers", products.alias("products"), "avg_line_value")
