"""Headline figures and calendar breakdowns of the clean sales table.

Inputs are clean sales (``tillroll.operators.cleaning.clean_sales``).  All
money is summed exactly in decimals and rounded half up to pence.  Every
aggregate is a hash aggregate with a map-side partial phase; distinct
counts are planned by Catalyst as a two-level aggregation keyed on
(group, value), which spreads a hot group (one dominant customer or
country) over many tasks instead of one.

The ``approx_*`` variants replace exact distinct counts with HyperLogLog
sketches (``hll_sketch_agg``, Apache DataSketches): one pass, a compact
binary sketch per group that merges across tasks, and no Expand or
second shuffle, for very large tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import utc_date, utc_month, utc_weekday_name, utc_year
from tillroll.functions.money import HALF_UP_MEAN_SQL, half_up_mean, money_mean, money_sum
from tillroll.operators.cleaning import CLEAN_SALES_SQL, with_clean_sales

#: log2 of the HyperLogLog sketch buckets: 2^14 buckets give a relative
#: standard error near 0.8%, well inside a 5% error band, in about 8 KB.
HLL_LG_K = 14


GLOBAL_KPIS_SQL = with_clean_sales(
    f"""
SELECT CAST(sum(line_total) AS DECIMAL(38,2)) AS revenue,
       count(DISTINCT invoice_no)::BIGINT AS orders,
       count(DISTINCT customer_id)::BIGINT AS customers,
       count(DISTINCT stock_code)::BIGINT AS products,
       {HALF_UP_MEAN_SQL.format(c="line_total")} AS avg_line_value
FROM clean_sales
"""
)

AVG_ORDER_VALUE_SQL = with_clean_sales(
    f"""
SELECT {HALF_UP_MEAN_SQL.format(c="order_total")} AS avg_order_value
FROM (SELECT invoice_no, sum(line_total) AS order_total FROM clean_sales GROUP BY invoice_no)
"""
)

MONTHLY_REVENUE_SQL = with_clean_sales(
    """
SELECT CAST(year(invoice_ts) AS INTEGER) AS year, CAST(month(invoice_ts) AS INTEGER) AS month,
       CAST(sum(line_total) AS DECIMAL(38,2)) AS revenue,
       count(DISTINCT invoice_no)::BIGINT AS orders
FROM clean_sales GROUP BY 1, 2
"""
)

WEEKDAY_REVENUE_SQL = with_clean_sales(
    """
SELECT dayname(invoice_ts) AS weekday, CAST(sum(line_total) AS DECIMAL(38,2)) AS revenue
FROM clean_sales GROUP BY 1
"""
)

LATEST_SALE_TS_SQL = with_clean_sales(
    """
SELECT max(invoice_ts) AS latest_ts FROM clean_sales
"""
)

MONTHLY_REVENUE_BY_COUNTRY_SQL = with_clean_sales(
    """
SELECT country, CAST(year(invoice_ts) AS INTEGER) AS year, CAST(month(invoice_ts) AS INTEGER) AS month,
       CAST(sum(line_total) AS DECIMAL(38,2)) AS revenue,
       count(DISTINCT invoice_no)::BIGINT AS orders
FROM clean_sales GROUP BY 1, 2, 3
"""
)


def global_kpis(clean: DataFrame) -> DataFrame:
    """One row: revenue, distinct orders, customers, products and average line value.

    Products are distinct stock codes.  Empty input gives zero counts and
    NULL amounts.
    """
    return clean.agg(
        money_sum("line_total").alias("revenue"),
        F.count_distinct("invoice_no").cast("long").alias("orders"),
        F.count_distinct("customer_id").cast("long").alias("customers"),
        F.count_distinct("stock_code").cast("long").alias("products"),
        money_mean("line_total").alias("avg_line_value"),
    )


def avg_order_value(clean: DataFrame) -> DataFrame:
    """One row: mean over invoices of each invoice's summed line totals.

    Lines without an invoice number form one group of their own, so this is
    not revenue divided by the distinct order count.
    """
    orders = clean.groupBy("invoice_no").agg(F.sum("line_total").alias("order_total"))
    return orders.agg(money_mean("order_total").alias("avg_order_value"))


def monthly_revenue(clean: DataFrame) -> DataFrame:
    """Revenue and distinct orders per (year, month); undated lines form the NULL month."""
    return (
        clean.groupBy(utc_year(F.col("invoice_ts")).alias("year"), utc_month(F.col("invoice_ts")).alias("month"))
        .agg(money_sum("line_total").alias("revenue"), F.count_distinct("invoice_no").cast("long").alias("orders"))
        .orderBy(F.asc_nulls_first("year"), F.asc_nulls_first("month"))
    )


def weekday_revenue(clean: DataFrame) -> DataFrame:
    """Revenue per English weekday name, highest first; undated lines form the NULL day."""
    return (
        clean.groupBy(utc_weekday_name(F.col("invoice_ts")).alias("weekday"))
        .agg(money_sum("line_total").alias("revenue"))
        .orderBy(F.desc("revenue"), F.asc_nulls_first("weekday"))
    )


def latest_sale_ts(clean: DataFrame) -> DataFrame:
    """One row: the latest non-NULL invoice timestamp, the as-of point for recency."""
    return clean.agg(F.max("invoice_ts").alias("latest_ts"))


def monthly_revenue_by_country(clean: DataFrame) -> DataFrame:
    """Revenue and distinct orders per (country, year, month); NULLs are groups."""
    return (
        clean.groupBy(
            "country",
            utc_year(F.col("invoice_ts")).alias("year"),
            utc_month(F.col("invoice_ts")).alias("month"),
        )
        .agg(money_sum("line_total").alias("revenue"), F.count_distinct("invoice_no").cast("long").alias("orders"))
        .orderBy(F.asc_nulls_first("country"), F.asc_nulls_first("year"), F.asc_nulls_first("month"))
    )


# ---------------------------------------------------------------------------
# Sketch-based variants for very large tables.
# ---------------------------------------------------------------------------


def approx_distinct(c: str) -> F.Column:
    """Aggregate: HyperLogLog estimate of the distinct non-NULL values of a column.

    The sketch is a single binary buffer, so Spark merges it cheaply and the
    aggregate stays small however many rows or tasks feed it.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, HLL_LG_K)).cast("long")


def approx_global_kpis(clean: DataFrame) -> DataFrame:
    """``global_kpis`` with HyperLogLog distinct counts; money stays exact."""
    return clean.agg(
        money_sum("line_total").alias("revenue"),
        approx_distinct("invoice_no").alias("orders"),
        approx_distinct("customer_id").alias("customers"),
        approx_distinct("stock_code").alias("products"),
        half_up_mean(F.sum("line_total"), F.count("line_total")).alias("avg_line_value"),
    )


def approx_monthly_orders(clean: DataFrame) -> DataFrame:
    """``monthly_revenue`` with a HyperLogLog order count per month."""
    return (
        clean.groupBy(utc_year(F.col("invoice_ts")).alias("year"), utc_month(F.col("invoice_ts")).alias("month"))
        .agg(money_sum("line_total").alias("revenue"), approx_distinct("invoice_no").alias("orders"))
        .orderBy(F.asc_nulls_first("year"), F.asc_nulls_first("month"))
    )


#: Revenue per country and month with totals over months, countries and both.
REVENUE_WITH_SUBTOTALS_SQL = f"""
SELECT CASE WHEN g = 3 THEN 'all' WHEN g = 2 THEN 'month' WHEN g = 1 THEN 'country' ELSE 'country and month' END AS level, country, month, revenue, orders
FROM (SELECT grouping(country, month) AS g, country, month, sum(line_total)::DECIMAL(38,2) AS revenue, count(DISTINCT invoice_no) AS orders
      FROM (SELECT *, date_trunc('month', invoice_ts)::DATE AS month FROM ({CLEAN_SALES_SQL}))
      GROUP BY GROUPING SETS ((country, month), (country), (month), ()))
"""


def revenue_with_subtotals(clean: DataFrame) -> DataFrame:
    """Revenue and orders per country and month, per country, per month and in all, from one reading.

    ``level`` tells which of them a row is: a null country or month is a total
    in some rows and a missing value in others.  Lines are added up per invoice, country
    and month first, so an order is one row however many totals it counts in.
    """
    month = F.trunc(utc_date(F.col("invoice_ts")), "month")
    invoices = clean.groupBy("country", month.alias("month"), "invoice_no").agg(F.sum("line_total").alias("line_total"))
    sets = [(F.col("country"), F.col("month")), (F.col("country"),), (F.col("month"),), ()]
    totals = invoices.groupingSets(sets, "country", "month").agg(
        F.grouping_id().alias("_set"), money_sum("line_total").alias("revenue"), F.count_distinct("invoice_no").alias("orders")
    )
    level = F.element_at(F.array(*map(F.lit, ("country and month", "country", "month", "all"))), (F.col("_set") + 1).cast("int"))
    # The grand total has a row even without lines.
    return totals.select(level.alias("level"), "country", "month", "revenue", "orders").where("revenue IS NOT NULL")
