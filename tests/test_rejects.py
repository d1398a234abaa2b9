"""Quarantined lines: every raw line is either clean or rejected, once."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import duck_rows, normalize
from tillroll.operators import cleaning
from tillroll.operators.multiset import repeat_rows
from tillroll.schema import RAW_COLUMNS, RAW_SCHEMA
from tillroll.sources.parquet import read_table

REASON_SQL = """
SELECT CASE WHEN coalesce(starts_with(InvoiceNo, 'C'), false) THEN 'cancelled'
            WHEN CustomerID IS NULL OR Description IS NULL THEN 'incomplete'
            ELSE 'not_positive' END AS reason, InvoiceNo, StockCode, Description, Quantity, InvoiceDate,
       UnitPrice, CustomerID, Country
FROM ({typed}) WHERE NOT coalesce(({keep}), false)
"""


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_rejects_complete_the_clean_table(spark, data_dir, table_set):
    tables = os.path.join(data_dir, table_set)
    raw = read_table(spark, tables, "invoice_lines")
    rejects = cleaning.cleaning_rejects(raw).cache()
    clean = cleaning.clean_sales(raw)

    assert clean.count() + rejects.count() == raw.count()

    filtered = rejects.filter(F.col("reason") != "duplicate").collect()
    sql = REASON_SQL.format(typed=cleaning.TYPED_INVOICE_LINES_SQL, keep=cleaning.KEEP_CONDITION_SQL)
    assert normalize(filtered) == normalize(duck_rows(sql, tables))

    # Survivors = clean rows plus duplicates, typed; every clean row appears once more.
    survivors = cleaning.typed_lines(cleaning.drop_incomplete(cleaning.drop_cancellations(raw))).filter(
        "quantity > 0 AND unit_price > 0"
    )
    duplicates = cleaning.typed_lines(rejects.filter(F.col("reason") == "duplicate").select(*RAW_COLUMNS))
    assert normalize(survivors.collect()) == normalize(clean.unionAll(duplicates).collect())


def test_repeat_rows_spreads_large_counts(spark):
    df = spark.createDataFrame([("a", 10), ("b", 1), ("c", 0), ("d", 7)], "k string, n long")
    got = repeat_rows(df, "n", chunk=3).groupBy("k").count().collect()
    assert {r.k: r["count"] for r in got} == {"a": 10, "b": 1, "d": 7}


def test_lines_that_fail_a_rule_are_not_shuffled(spark):
    line = ("C1", "S", "TRAY", "1", "01/02/2024 10:00", "1,5", "7", "France")
    cancelled = cleaning.cleaning_rejects(spark.createDataFrame([line] * 3, RAW_SCHEMA)).where("reason = 'cancelled'")
    assert cancelled.count() == 3
    assert "Exchange" not in cancelled._jdf.queryExecution().executedPlan().toString()
