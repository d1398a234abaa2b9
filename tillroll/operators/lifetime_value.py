"""How often each customer will order, and what they will spend.

Customers order at rates of their own, which differ as a gamma distribution
does.  Its two parameters are fitted by maximum likelihood.  The likelihood
needs only how many customers have each number of orders, and, for each number of days
known, how many customers and orders there are: two small tables, whatever
the number of customers.  A customer's expected rate then lies between their
own and everyone's, nearer to their own the longer they are known.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import exp, lgamma, log

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.config import checkpoint_root
from tillroll.functions.calendar import utc_date

#: Days kept apart to compare the prediction with, and days that revenue is predicted for.
HELD_OUT_DAYS, AHEAD_DAYS = 90, 365

#: A customer's mean order value counts as much as so many orders of average value.
VALUE_PRIOR_ORDERS = 3


@dataclass(frozen=True)
class OrderRates:
    """The gamma distribution of orders per day: ``shape / days`` is its mean."""

    shape: float
    days: float

    def expected(self, repeats: Column, days: Column) -> Column:
        """Orders per day of a customer who ordered again ``repeats`` times in ``days`` days."""
        return (repeats + self.shape) / (days + self.days)


def _highest(value: Callable[[float], float], low: float, high: float) -> float:
    """Where a function with a single peak is highest, by golden sections."""
    golden = (5**0.5 - 1) / 2
    while high - low > 1e-6:
        left, right = high - golden * (high - low), low + golden * (high - low)
        low, high = (low, right) if value(left) > value(right) else (left, high)
    return (low + high) / 2


def fit_order_rates(histories: DataFrame) -> OrderRates:
    """The likeliest rates for customers with ``repeats`` further orders in ``days`` days after their first."""
    by_repeats = histories.groupBy("repeats").agg(F.count(F.lit(1)).alias("n")).collect()
    by_days = histories.groupBy("days").agg(F.count(F.lit(1)).alias("n"), F.sum("repeats").alias("repeats")).collect()
    if not any(row.repeats for row in by_repeats):
        return OrderRates(1.0, 1e9)  # nobody has come back yet
    days, n, repeats = (np.array([row[c] for row in by_days], float) for c in ("days", "n", "repeats"))

    def with_best_days(log_shape: float) -> tuple[float, float]:
        shape = exp(log_shape)
        fit = lambda log_days: n.sum() * shape * log_days - float(((n * shape + repeats) * np.log(days + exp(log_days))).sum())
        best = _highest(fit, -7.0, 20.0)
        return fit(best) + sum(row.n * (lgamma(shape + row.repeats) - lgamma(shape)) for row in by_repeats), best

    # Beyond these bounds all customers are alike, or nearly none order again.
    log_shape = _highest(lambda x: with_best_days(x)[0], log(1e-3), log(1e3))
    return OrderRates(exp(log_shape), exp(with_best_days(log_shape)[1]))


def customer_lifetime_value(clean: DataFrame, held_out_days: int = HELD_OUT_DAYS, ahead_days: int = AHEAD_DAYS) -> DataFrame:
    """Per customer: orders before and within the last ``held_out_days``, their prediction, and revenue to expect.

    ``predicted_orders`` rests on earlier lines only and is null without any;
    ``expected_revenue``, for the ``ahead_days`` to come, rests on all.
    Lines without an invoice number or a date don't count.
    """
    checkpoint_root(clean.sparkSession)
    dated = clean.filter("invoice_no IS NOT NULL AND invoice_ts IS NOT NULL")
    # The lines are read once, down to a row per invoice and day.
    invoices = dated.groupBy("customer_id", "invoice_no", utc_date(F.col("invoice_ts")).alias("day")).agg(F.sum("line_total").cast("double").alias("revenue")).checkpoint()
    last_day = F.lit(invoices.agg(F.max("day")).first()[0]).cast("date")
    start = F.date_sub(last_day, held_out_days - 1)
    late = F.col("day") >= start
    orders = invoices.groupBy("customer_id", "invoice_no").agg(
        F.min("day").alias("day"), F.sum("revenue").alias("revenue"), F.max((~late).cast("int")).alias("earlier"), F.max(late.cast("int")).alias("actual")
    )
    customers = orders.groupBy("customer_id").agg(
        F.sum("earlier").alias("earlier_orders"),
        F.sum("actual").alias("actual_orders"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("revenue").alias("revenue"),
        F.min("day").alias("first_day"),
    ).checkpoint()
    repeats, known = F.col("orders") - 1, F.datediff(last_day, "first_day") + 1
    before, known_before = F.col("earlier_orders") - 1, F.datediff(start, "first_day")
    rates = fit_order_rates(customers.select(repeats.alias("repeats"), known.alias("days")))
    earlier_rates = fit_order_rates(customers.where("earlier_orders > 0").select(before.alias("repeats"), known_before.alias("days")))
    total, number = customers.agg(F.sum("revenue"), F.sum("orders")).first()
    mean_value = (total or 0) / (number or 1)
    value = (F.col("revenue") + VALUE_PRIOR_ORDERS * mean_value) / (F.col("orders") + VALUE_PRIOR_ORDERS)
    return customers.select(
        "customer_id",
        "earlier_orders",
        "actual_orders",
        F.when(F.col("earlier_orders") > 0, earlier_rates.expected(before, known_before) * held_out_days).alias("predicted_orders"),
        (rates.expected(repeats, known) * ahead_days * value).alias("expected_revenue"),
    )
