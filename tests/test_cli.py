"""The command-line launcher runs the report, the feed and the stream."""

from __future__ import annotations

import os

from tillroll.cli import main


def test_report_feed_and_stream_commands(spark, data_dir, scratch):
    raw = os.path.join(data_dir, "sf0.001", "invoice_lines.parquet")
    out = os.path.join(scratch, "report")
    assert main(["report", "--input", raw, "--out", out]) == 0
    for name in ("monthly_revenue", "top_products", "top_products_by_country", "rfm_segments", "revenue_by_country"):
        assert spark.read.parquet(os.path.join(out, name)).count() > 0

    watch = os.path.join(scratch, "watch")
    assert main(["feed", "--input", raw, "--out", watch, "--chunks", "2", "--size", "20"]) == 0
    assert len([f for f in os.listdir(watch) if f.endswith(".csv")]) == 2

    sink = os.path.join(scratch, "snapshots")
    args = ["stream", "--watch", watch, "--checkpoint", os.path.join(scratch, "cp"), "--sink", sink]
    assert main([*args, "--timeout", "15", "--trigger", "1 second"]) == 0
    totals = spark.read.parquet(sink).groupBy().sum("line_count").first()[0]
    assert totals and totals > 0


def test_report_and_feed_from_csv_exports(spark, scratch):
    # Made-up invoice lines.
    header = "InvoiceNo;StockCode;Description;Quantity;InvoiceDate;UnitPrice;CustomerID;Country"
    lines = [f"{i};A{i % 3};THING {i % 3};2;0{1 + i % 9}/02/2023 10:00;1,50;{i % 7};France" for i in range(40)]
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    with open(os.path.join(landing, "export.csv"), "w", encoding="latin-1") as out:
        out.write("\n".join([header, *lines]) + "\n")
    given, report = ["--csv", f"ISO-8859-1={landing}"], os.path.join(scratch, "report")
    assert main(["report", *given, "--out", report]) == 0
    assert spark.read.parquet(os.path.join(report, "rfm_segments")).count() == 7
    watch = os.path.join(scratch, "watch")
    assert main(["feed", *given, "--out", watch, "--chunks", "2", "--size", "5"]) == 0
    assert len([f for f in os.listdir(watch) if f.endswith(".csv")]) == 2
