"""The whole application run: the batch report, then the country revenue stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.parsing import DEFAULT_TS_FORMAT
from tillroll.plans.report import sales_report
from tillroll.streaming.country_revenue import DEFAULT_TRIGGER, run_country_revenue_stream


def full_run(
    raw: DataFrame,
    out_dir: str,
    watch_folder: str,
    checkpoint: str,
    sink: str,
    timeout_seconds: float | None = None,
    encoding: str = "UTF-8",
    trigger: str | None = DEFAULT_TRIGGER,
    available_now: bool = False,
    fmt: str = DEFAULT_TS_FORMAT,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Clean and report ``raw``, then run the stream until it ends or the time limit passes.

    Returns one row per produced table: ``stage`` ('report' or 'stream'),
    ``table_name`` and ``row_count``.
    """
    spark = raw.sparkSession
    manifest = sales_report(raw, out_dir, fmt=fmt).select(
        F.lit("report").alias("stage"), "table_name", "row_count"
    )
    totals = run_country_revenue_stream(
        spark,
        watch_folder,
        checkpoint,
        sink,
        timeout_seconds=timeout_seconds,
        encoding=encoding,
        trigger=trigger,
        available_now=available_now,
        max_files_per_trigger=max_files_per_trigger,
    )
    stream_rows = totals.agg(
        F.lit("stream").alias("stage"),
        F.lit("country_revenue").alias("table_name"),
        F.count(F.lit(1)).cast("long").alias("row_count"),
    )
    return manifest.unionByName(stream_rows)
