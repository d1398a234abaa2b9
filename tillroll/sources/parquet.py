"""Parquet tables: reading by name and exporting results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.config import small_split_session


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of ``<name>.parquet`` tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the raw batch export, ``invoice_lines``, in tasks small enough to hold their different lines."""
    return read_table(small_split_session(spark), tables_dir, "invoice_lines")


def export_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path``, replacing what was there, and read it back.

    The write is a single job; column names, types and NULLs are kept.
    Writing the same input twice leaves one copy.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
