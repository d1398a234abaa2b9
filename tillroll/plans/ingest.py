"""Batch ingest: raw CSV exports in, the clean sales table out."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillroll.config import checkpoint_root
from tillroll.functions.parsing import DEFAULT_TS_FORMAT
from tillroll.operators.cleaning import clean_from_groups, funnel_from_groups, typed_groups
from tillroll.sources.csv import read_sales_csv_by_encoding


@dataclass
class IngestResult:
    """The written clean table and the load-time row counts."""

    clean: DataFrame
    funnel: DataFrame


def ingest_clean_sales(
    spark: SparkSession,
    paths_by_encoding: Mapping[str, Iterable[str]],
    out_path: str,
    fmt: str = DEFAULT_TS_FORMAT,
    funnel_path: str | None = None,
) -> IngestResult:
    """Read CSV exports (grouped by encoding), clean them and write the clean table.

    The clean table replaces any earlier one at ``out_path``.  The funnel
    (raw, uncancelled and clean row counts) is the load-time report: written
    to ``funnel_path`` when given, and returned as a one-row DataFrame.

    The CSV files are parsed once: the lines grouped by typed value (which
    is the de-duplication) are checkpointed, and both the clean table and
    the funnel are derived from that grouping.
    """
    raw = read_sales_csv_by_encoding(spark, {enc: list(p) for enc, p in paths_by_encoding.items()})
    checkpoint_root(spark)
    groups = typed_groups(raw, fmt).checkpoint(eager=True)
    clean_from_groups(groups).write.mode("overwrite").parquet(out_path)
    funnel = funnel_from_groups(groups)
    if funnel_path:
        funnel.write.mode("overwrite").parquet(funnel_path)
        funnel = spark.read.parquet(funnel_path)
    return IngestResult(clean=spark.read.parquet(out_path), funnel=funnel)
