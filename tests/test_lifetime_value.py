"""Order rates of customers drawn from known ones, and held-out months."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.operators.cleaning import clean_sales
from tillroll.operators.lifetime_value import customer_lifetime_value, fit_order_rates
from tillroll.sources.parquet import read_table


def test_known_rates_are_found_again(spark):
    draw = np.random.default_rng(1)
    days = draw.integers(1, 700, 20_000)
    repeats = draw.poisson(draw.gamma(0.8, 1 / 60, len(days)) * days)
    rates = fit_order_rates(spark.createDataFrame(list(zip(repeats.tolist(), days.tolist())), "repeats long, days int"))
    assert rates.shape == pytest.approx(0.8, rel=0.05) and rates.days == pytest.approx(60, rel=0.08)


def test_held_out_orders_are_predicted_better_than_by_their_mean(spark, data_dir):
    clean = clean_sales(read_table(spark, os.path.join(data_dir, "sf0.01"), "invoice_lines"))
    table = customer_lifetime_value(clean).toPandas()
    known = table.dropna(subset=["predicted_orders"])
    assert ((known.predicted_orders - known.actual_orders) ** 2).mean() ** 0.5 < 0.6 * known.actual_orders.std(ddof=0)
    year = clean.where("invoice_no IS NOT NULL AND invoice_ts >= '2024-01-01'").agg(F.sum("line_total")).first()[0]
    assert 0.5 < table.expected_revenue.sum() / float(year) < 2


def test_new_and_odd_customers(spark):
    line = lambda customer, invoice, day: (customer, invoice, day and dt.datetime(2024, 1, 1) + dt.timedelta(day), 10)
    lines = [line("old", "1", 1), line("old", "2", 9), line("old", "2", 9), line("new", "3", 200), line("undated", "4", None), line("none", None, 5)]
    clean = spark.createDataFrame(lines, "customer_id string, invoice_no string, invoice_ts timestamp, line_total int")
    found = {r.customer_id: r for r in customer_lifetime_value(clean).collect()}
    assert set(found) == {"old", "new"}
    assert (found["old"].earlier_orders, found["old"].actual_orders, found["new"].earlier_orders, found["new"].actual_orders) == (2, 0, 0, 1)
    assert found["new"].predicted_orders is None and found["old"].predicted_orders > 0
    assert customer_lifetime_value(clean.limit(0)).count() == 0
