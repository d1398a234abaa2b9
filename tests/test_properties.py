"""Laws that hold for any input: partitioning does not change results, breakdowns add up."""

from __future__ import annotations

import os

import pytest
from hypothesis import settings
from pyspark.sql import functions as F

from tillroll.operators import cleaning, metrics
from tillroll.sources.parquet import read_table


@pytest.fixture(scope="module")
def raw(spark, data_dir):
    return read_table(spark, os.path.join(data_dir, "odd"), "invoice_lines").cache()


def as_set(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_breakdowns_add_up_to_the_total(raw):
    clean = cleaning.clean_sales(raw)
    total = metrics.global_kpis(clean).first().revenue
    assert metrics.monthly_revenue(clean).agg(F.sum("revenue")).first()[0] == total
    assert metrics.weekday_revenue(clean).agg(F.sum("revenue")).first()[0] == total
    by_country = metrics.monthly_revenue_by_country(clean).groupBy("year", "month").agg(F.sum("revenue").alias("r"))
    monthly = metrics.monthly_revenue(clean).select("year", "month", F.col("revenue").alias("r"))
    assert as_set(by_country) == as_set(monthly)


def test_clean_table_from_groups_equals_clean_sales(raw):
    groups = cleaning.typed_groups(raw)
    assert as_set(cleaning.clean_from_groups(groups)) == as_set(cleaning.clean_sales(raw))
    assert as_set(cleaning.funnel_from_groups(groups)) == as_set(cleaning.cleaning_funnel(raw))
