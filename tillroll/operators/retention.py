"""How many customers come back, and how many were active in any span of months."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import utc_date
from tillroll.operators.cleaning import CLEAN_SALES_SQL

#: Customers per first month and months since.
COHORT_RETENTION_SQL = f"""
WITH months AS (
  SELECT DISTINCT customer_id, date_trunc('month', invoice_ts)::DATE AS month FROM ({CLEAN_SALES_SQL}) WHERE invoice_ts IS NOT NULL),
since AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM months),
counts AS (
  SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_since, count(*) AS customers FROM since GROUP BY ALL)
SELECT *, max(customers) OVER (PARTITION BY cohort_month) AS cohort_size,
       customers / max(customers) OVER (PARTITION BY cohort_month) AS retention
FROM counts
"""


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Per month of first purchase and number of months since, the customers who bought again.

    Repeated lines don't matter, so ``lines`` need no de-duplication.  Each
    customer shrinks to a set of months before the shuffle, so even one with
    a large share of all lines stays small.
    """
    day = F.trunc(utc_date(F.col("invoice_ts")), "month")
    months = lines.filter("invoice_ts IS NOT NULL").groupBy("customer_id").agg(F.collect_set(day).alias("_months"))
    visits = months.select(F.array_min("_months").alias("cohort_month"), F.explode("_months").alias("_month"))
    counts = visits.groupBy("cohort_month", F.months_between("_month", "cohort_month").cast("int").alias("months_since"))
    counts = counts.agg(F.count(F.lit(1)).alias("customers"))
    # Everyone in a cohort buys in its first month.
    sizes = counts.filter("months_since = 0").select("cohort_month", F.col("customers").alias("cohort_size"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "customers", "cohort_size", (F.col("customers") / F.col("cohort_size")).alias("retention")
    )


#: Customers with a line in any month from the first to the last.
ACTIVE_CUSTOMERS_BY_PERIOD_SQL = f"""
WITH active AS (
  SELECT DISTINCT customer_id, date_trunc('month', invoice_ts)::DATE AS month FROM ({CLEAN_SALES_SQL}) WHERE invoice_ts IS NOT NULL),
months AS (SELECT DISTINCT month FROM active)
SELECT a.month AS first_month, b.month AS last_month, count(DISTINCT customer_id) AS customers
FROM months a JOIN months b ON a.month <= b.month JOIN active ON active.month BETWEEN a.month AND b.month GROUP BY ALL
"""


def purchase_gaps(lines: DataFrame) -> DataFrame:
    """How many customers bought in ``month`` after last buying in ``previous_month`` (NULL: never before).

    This small table, at most one row per two months, is all that
    ``active_customers_by_period`` needs.  Repeated lines don't matter.
    """
    month = F.trunc(utc_date(F.col("invoice_ts")), "month")
    months = lines.filter("invoice_ts IS NOT NULL").groupBy("customer_id").agg(F.array_sort(F.collect_set(month)).alias("_months"))
    pairs = F.transform("_months", lambda m, i: F.struct(F.when(i > 0, F.get("_months", i - 1)).alias("previous_month"), m.alias("month")))
    return months.select(F.explode(pairs).alias("_pair")).groupBy("_pair.previous_month", "_pair.month").agg(F.count(F.lit(1)).alias("customers"))


def active_customers_by_period(gaps: DataFrame) -> DataFrame:
    """Exact number of different customers in every span of months, from ``purchase_gaps``.

    A customer active in a span is counted in the first month they bought in
    there, the only one whose previous purchase lies before the span.  So the
    number is a sum over the gaps that begin before the span and end in it,
    which two running totals give for all spans at once.
    """
    months = gaps.select("month").distinct()
    # A single row of all months, of which there are few, gives the spans without a join.
    spans = months.agg(F.array_sort(F.collect_list("month")).alias("_months")).select(F.explode("_months").alias("last_month"), "_months")
    spans = spans.select("last_month", F.explode(F.filter("_months", lambda m: m <= F.col("last_month"))).alias("first_month"), F.lit(0).alias("customers"), F.lit(True).alias("_span"))
    started = gaps.select(F.col("month").alias("last_month"), F.col("previous_month").alias("first_month"), "customers", F.lit(False).alias("_span"))
    # Spans come before the gaps that begin in their first month.
    before = Window.partitionBy("last_month").orderBy(F.asc_nulls_first("first_month"), F.desc("_span")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    new = spans.unionByName(started).withColumn("customers", F.sum("customers").over(before)).filter("_span")
    up_to = Window.partitionBy("first_month").orderBy("last_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return new.select("first_month", "last_month", F.sum("customers").over(up_to).alias("customers"))
