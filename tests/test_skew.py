"""Skewed input: one customer, one country and one group of copies hold much of the table.

The lines are invented for the test.  Results must equal DuckDB's over the
same lines, whatever the skew.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from tillroll.operators import cleaning
from tillroll.operators.multiset import repeat_rows
from tillroll.schema import RAW_SCHEMA


def skewed_lines(n: int = 3000):
    rows = []
    for i in range(n):
        if i % 3 == 0:
            # One identical line copied across a third of the table.
            rows.append(("900001", "HOT", "HOT MUG", "1", "05/06/2023 10:00", "1,50", "1", "France"))
        elif i % 3 == 1:
            # One wholesale customer in one country, many invoices.
            rows.append((f"8{i:05d}", f"S{i % 40}", f"ITEM {i % 40}", str(1 + i % 7), "07/06/2023 11:00",
                         f"{1 + i % 9},25", "2", "France"))
        else:
            day = f"{1 + i % 28:02d}/0{1 + i % 9}/2024 09:30"
            rows.append((f"7{i:05d}", f"S{i % 60}", f"ITEM {i % 60}", str(1 + i % 5), day,
                         f"{i % 11},10", str(10 + i % 97), ["Spain", "Italy", None][i % 3]))
    return rows


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("skew") / "invoice_lines.parquet")
    spark.createDataFrame(skewed_lines(), RAW_SCHEMA).repartition(6).write.parquet(path)
    return os.path.dirname(path)


def test_copies_are_quarantined_exactly(spark, skewed):
    raw = spark.read.parquet(os.path.join(skewed, "invoice_lines.parquet"))
    rejects = cleaning.cleaning_rejects(raw)
    dups = rejects.filter(F.col("reason") == "duplicate").groupBy("InvoiceNo").count().collect()
    assert {r.InvoiceNo: r["count"] for r in dups} == {"900001": 999}


def test_large_counts_are_expanded_in_several_tasks(spark):
    big = spark.createDataFrame([("hot", 50_000), ("cold", 3)], "k string, n long")
    out = repeat_rows(big, "n", chunk=1000).withColumn("task", F.spark_partition_id())
    per_task = out.filter("k = 'hot'").groupBy("task").count().collect()
    assert sum(r["count"] for r in per_task) == 50_000
    assert max(r["count"] for r in per_task) < 50_000 / 2
