"""Hourly revenue, unusual sales and reconciliation of the live feed, on hand-computed rows."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

import pytest

from tests.helpers import assert_same_rows, duck_rows
from tillroll.schema import RAW_COLUMNS
from tillroll.sources.parquet import read_table
from tillroll.streaming.arrival import FEED_RECONCILIATION_SQL, feed_reconciliation
from tillroll.streaming.hourly_revenue import hourly_revenue, run_hourly_revenue_stream
from tillroll.streaming.unusual_sales import update_unusual_sales

RAW = ", ".join(f"{c} string" for c in RAW_COLUMNS)
FEED = f"landed_at timestamp, chunk_file string, line_no int, {RAW}"


def feed_line(file: int, number: int, date: str | None, quantity: str, code: str | None = "A", country: str | None = "UK") -> tuple:
    landed = dt.datetime(2025, 3, 3, 9, file // 2)  # two files land at once
    return landed, f"chunk_{file}.csv", number, "1", code, "MUG", quantity, date, "0,005", "7", country


@pytest.mark.parametrize("files_at_once", [1, 2, 5])
def test_late_lines_are_told_apart_whatever_the_batches(spark, scratch, files_at_once):
    lines = [
        feed_line(0, 1, "05/01/2024 10:59", "1"),
        feed_line(0, 2, "01/01/2023 00:30", "1"),  # not late: the later sale is in the same file
        feed_line(1, 1, "04/01/2024 09:59", "3"),  # in time by an hour
        feed_line(1, 2, "04/01/2024 08:59", "2"),
        feed_line(2, 1, None, "1"),
        feed_line(3, 1, "06/01/2024 11:00", "1", country=None),
        feed_line(3, 2, "04/01/2024 09:00", "1"),
        feed_line(4, 1, "04/01/2024 09:30", "1"),
    ]
    feed = spark.createDataFrame(lines, FEED)
    for first in range(0, 5, files_at_once):
        names = [f"chunk_{i}.csv" for i in range(first, first + files_at_once)]
        feed.where(feed.chunk_file.isin(names)).write.mode("append").parquet(f"{scratch}/feed")
        stream = spark.readStream.schema(feed.schema).parquet(f"{scratch}/feed")
        found = run_hourly_revenue_stream(stream, f"{scratch}/checkpoint", f"{scratch}/sink", delay_days=1)
    hour = lambda d, h: dt.datetime(2024, 1, d, h)
    rows = {r.hour: tuple(r)[1:] for r in found.collect()}
    # Half a penny each: sums are rounded, lines aren't.
    assert rows == {
        hour(5, 10): (D("0.01"), 1, D(0), 0),
        dt.datetime(2023, 1, 1, 0): (D("0.01"), 1, D(0), 0),
        hour(4, 9): (D(0), 0, D("0.03"), 3),
        hour(4, 8): (D(0), 0, D("0.01"), 1),
        None: (D("0.01"), 1, D(0), 0),
    }
    final = {r.hour for r in hourly_revenue(spark, f"{scratch}/sink", final_after_days=1).collect()}
    assert final == {dt.datetime(2023, 1, 1, 0), hour(4, 9), hour(4, 8)}


@pytest.mark.parametrize("files_at_once", [1, 4])
def test_alerts_don_t_change_what_is_usual(spark, scratch, files_at_once):
    quantities = [["2"] * 6, ["2"] * 3 + ["50", "4"], ["23", "22", "500", "-9"], ["22", "41"]]
    lines = [feed_line(f, i, None, q) for f, file in enumerate(quantities) for i, q in enumerate(file, 1)]
    lines += [feed_line(0, 9, None, "1000", code="B"), feed_line(0, 10, None, "7", code=None)]
    feed = spark.createDataFrame(lines[::-1], FEED)
    for first in range(0, 4, files_at_once):
        names = [f"chunk_{i}.csv" for i in range(first, first + files_at_once)]
        feed.where(feed.chunk_file.isin(names)).write.mode("append").parquet(f"{scratch}/feed")
        stream = spark.readStream.schema(feed.schema).parquet(f"{scratch}/feed")
        found = update_unusual_sales(stream, f"{scratch}/checkpoint", f"{scratch}/alerts")
    # The 50 comes after nine lines only, so it counts: 68 units on ten lines, 72 on eleven.
    assert [(r.chunk_file, r.line_no, r.quantity, round(r.usual_quantity, 2)) for r in found.collect()] == [("chunk_2.csv", 3, 500, 9.0)]


def test_reconciliation(spark, data_dir):
    line = lambda text, country="UK": ("1", text, "MUG", "1", "d", "2,50", None, country)
    export = spark.createDataFrame([line("A"), line("A"), line("B"), line("C", None)], RAW)
    feed = spark.createDataFrame([line("A"), line("A"), line("a"), line("C", None), line("Z", "FR")], RAW)
    found = {r.country: tuple(r)[1:] for r in feed_reconciliation(export, feed).collect()}
    assert found == {"UK": (2, 1, 1, 1, 1), None: (1, 1, 0, 0, 0), "FR": (0, 0, 0, 1, 0)}
    tables = os.path.join(data_dir, "odd")
    assert_same_rows(feed_reconciliation(read_table(spark, tables, "invoice_lines"), read_table(spark, tables, "stream_lines")).collect(), duck_rows(FEED_RECONCILIATION_SQL, tables))
