"""Command-line launcher, for ``spark-submit`` or ``python -m tillroll``.

Sub-commands:

- ``ingest``  read CSV exports, write the clean sales table and load report
- ``report``  clean a Parquet or CSV export once and write the five report tables
- ``feed``    sample raw lines into CSV chunk files for the stream
- ``stream``  run the country revenue stream until a time limit
- ``run``     ``report`` then ``stream``

The Spark master, resources and ``spark.checkpoint.dir`` come from the
session configuration (``spark-submit --conf ...``).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from tillroll.config import apply_recommended_settings, scratch_dir
from tillroll.functions.parsing import DEFAULT_TS_FORMAT
from tillroll.sources.csv import LATIN_1, read_sales_csv_by_encoding
from tillroll.sources.parquet import export_parquet


def _add_input(command: argparse.ArgumentParser) -> None:
    given = command.add_mutually_exclusive_group(required=True)
    given.add_argument("--input", help="raw invoice lines (Parquet)")
    given.add_argument("--csv", action="append", metavar="ENCODING=PATH",
                       help="raw invoice lines as CSV exports: a folder or file and its encoding")


def _by_encoding(items: list[str]) -> dict[str, list[str]]:
    groups: dict[str, list[str]] = {}
    for item in items:
        encoding, _, path = item.partition("=")
        groups.setdefault(encoding, []).append(path)
    return groups


def _raw_lines(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read_sales_csv_by_encoding(spark, _by_encoding(args.csv)) if args.csv else spark.read.parquet(args.input)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillroll", description="Retail invoice-line analytics on Spark")
    sub = parser.add_subparsers(dest="command", required=True)

    ingest = sub.add_parser("ingest", help="CSV exports -> clean sales table")
    ingest.add_argument("--csv", action="append", required=True, metavar="ENCODING=PATH",
                        help="a folder or file of CSV exports and its encoding, e.g. ISO-8859-1=/landing/retail")
    ingest.add_argument("--out", required=True, help="clean sales table folder (replaced)")
    ingest.add_argument("--load-report", help="folder for the raw / uncancelled / clean row counts")
    ingest.add_argument("--date-format", default=DEFAULT_TS_FORMAT)

    report = sub.add_parser("report", help="raw Parquet export -> report tables")
    _add_input(report)
    report.add_argument("--out", required=True, help="folder of the exported tables")

    feed = sub.add_parser("feed", help="sample raw lines into CSV chunk files")
    _add_input(feed)
    feed.add_argument("--out", required=True, help="watched folder to publish into")
    feed.add_argument("--chunks", type=int, default=12)
    feed.add_argument("--size", type=int, default=200)
    feed.add_argument("--seed", type=int, default=0)

    for name in ("stream", "run"):
        cmd = sub.add_parser(name, help="running country revenue" if name == "stream" else "report, then stream")
        if name == "run":
            _add_input(cmd)
            cmd.add_argument("--out", required=True, help="folder of the exported tables")
        cmd.add_argument("--watch", required=True, help="folder of arriving CSV chunk files")
        cmd.add_argument("--checkpoint", required=True, help="stream checkpoint folder (keep it to resume)")
        cmd.add_argument("--sink", required=True, help="folder of per-trigger snapshots")
        cmd.add_argument("--timeout", type=float, default=120.0)
        cmd.add_argument("--trigger", default="10 seconds")
        cmd.add_argument("--encoding", default=LATIN_1)
        cmd.add_argument("--max-files-per-trigger", type=int, default=None,
                         help="bound each micro-batch, e.g. when starting on a large backlog")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = (
        SparkSession.builder.appName(f"tillroll-{args.command}")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
    apply_recommended_settings(spark)

    if args.command == "ingest":
        from tillroll.plans.ingest import ingest_clean_sales

        result = ingest_clean_sales(spark, _by_encoding(args.csv), args.out, args.date_format, args.load_report)
        result.funnel.show()
    elif args.command == "report":
        from tillroll.plans.report import sales_report

        sales_report(_raw_lines(spark, args), args.out).show()
    elif args.command == "feed":
        from tillroll.plans.feed import stream_feed_chunks

        lines = _raw_lines(spark, args)
        if args.csv:  # lines are drawn by their place in Parquet files
            lines = export_parquet(lines, scratch_dir(spark, "feed-lines"))
        stream_feed_chunks(lines, args.out, args.chunks, args.size, args.seed).show(truncate=False)
    elif args.command == "stream":
        from tillroll.streaming.country_revenue import run_country_revenue_stream

        run_country_revenue_stream(
            spark, args.watch, args.checkpoint, args.sink, args.timeout, args.encoding, args.trigger,
            max_files_per_trigger=args.max_files_per_trigger,
        ).show(50, truncate=False)
    elif args.command == "run":
        from tillroll.plans.full_run import full_run

        full_run(
            _raw_lines(spark, args), args.out, args.watch, args.checkpoint, args.sink,
            timeout_seconds=args.timeout, encoding=args.encoding, trigger=args.trigger,
            max_files_per_trigger=args.max_files_per_trigger,
        ).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
