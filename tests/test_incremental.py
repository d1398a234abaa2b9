"""The report from shared totals, and kept up to date by deliveries."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import normalize
from tillroll.operators.cleaning import clean_sales
from tillroll.operators.totals import sales_totals
from tillroll.plans import incremental
from tillroll.plans.incremental import add_delivery, update_report
from tillroll.plans.report import EXPORTED_TABLES, sales_report
from tillroll.schema import RAW_SCHEMA
from tillroll.sources.parquet import read_table


def test_deliveries_add_up_to_one_full_run(spark, data_dir, scratch):
    raw = read_table(spark, os.path.join(data_dir, "odd"), "invoice_lines")
    part = F.pmod(F.xxhash64(*raw.columns), F.lit(3))
    # The second delivery repeats the first, and the last one brings nothing new.
    for delivery in (raw.where(part == 0), raw.where(part < 2), raw.where(part == 2), raw):
        found = update_report(delivery, f"{scratch}/state", f"{scratch}/report")
    sales_report(raw, f"{scratch}/full")
    for name in EXPORTED_TABLES:
        updated, full = (spark.read.parquet(f"{scratch}/{folder}/{name}") for folder in ("report", "full"))
        assert updated.schema == full.schema
        assert normalize(updated.collect()) == normalize(full.collect()), name
    assert [r.table_name for r in found.collect()] == list(EXPORTED_TABLES)


def test_a_failed_delivery_can_be_repeated(spark, data_dir, scratch):
    raw = read_table(spark, os.path.join(data_dir, "sf0.001"), "invoice_lines")
    whole = update_report(raw, f"{scratch}/a", f"{scratch}/report").collect()
    # Made up: what a delivery that stopped before its end leaves behind.
    totals = sales_totals(clean_sales(raw.limit(100)))
    totals.invoices.write.parquet(f"{scratch}/b/invoices/delivery=0")
    totals.products.write.parquet(f"{scratch}/b/products/delivery=0")
    os.makedirs(f"{scratch}/b/clean/delivery=0/_temporary")
    assert update_report(raw, f"{scratch}/b", f"{scratch}/report").collect() == whole


def test_lines_of_other_invoices_are_not_read_again(spark, scratch):
    line = lambda invoice: (invoice, "A", "CUP", "2", "01/02/2024 10:00", "2,50", "7", "France")
    add_delivery(spark.createDataFrame([line("1")], RAW_SCHEMA), f"{scratch}/state")
    for folder, _, files in os.walk(f"{scratch}/state/clean"):
        for name in files:
            if name.endswith(".parquet"):
                os.remove(f"{folder}/.{name}.crc")
                with open(f"{folder}/{name}", "wb") as file:
                    file.write(b"damaged for this test")  # made up: any read of it fails
    totals = add_delivery(spark.createDataFrame([line("2")] * 2, RAW_SCHEMA), f"{scratch}/state")
    assert sorted((r.invoice_no, r.n_lines) for r in totals.invoices.collect()) == [("1", 1), ("2", 1)]


@pytest.mark.parametrize("few", [0, 100])
def test_late_lines_of_a_delivered_invoice_count_once(spark, scratch, monkeypatch, few):
    monkeypatch.setattr(incremental, "FEW_INVOICES", few)
    line = lambda code, invoice="1", date="01/02/2024 10:00", country="France": (invoice, code, "CUP", "2", date, "2,50", "7", country)
    undated = line("A", None, None, None)
    add_delivery(spark.createDataFrame([line("A"), line("B"), undated], RAW_SCHEMA), f"{scratch}/state")
    late = [line("B"), line("C"), undated, line("B", None, None, None), line("A", "2")]
    totals = add_delivery(spark.createDataFrame(late, RAW_SCHEMA), f"{scratch}/state")
    counts = totals.invoices.groupBy("invoice_no").agg(F.sum("n_lines").alias("n")).collect()
    assert {r.invoice_no: r.n for r in counts} == {"1": 3, "2": 1, None: 2}
