"""A clean sales table kept up to date from arriving CSV chunk files.

Each new line is typed and filtered as in the batch cleaning, and written if
no equal line has come before, whenever that was.  After any number of stops
and restarts on the same checkpoint, the table equals ``clean_sales`` over all
files that have arrived.

The state holds one key per clean line, for good, spread over the session's
shuffle partitions.  It is kept by RocksDB on the executors' disks, since it
outgrows their memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.parsing import DEFAULT_TS_FORMAT
from tillroll.operators.cleaning import CLEAN_SALES_SQL, accepted_lines
from tillroll.streaming.country_revenue import stream_sales_csv
from tillroll.streaming.tables import drain_to_parquet

#: The batch cleaning over every streamed line.
STREAM_CLEAN_SALES_SQL = CLEAN_SALES_SQL.replace("FROM invoice_lines", "FROM stream_lines")

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def update_clean_sales(
    spark: SparkSession,
    folder: str,
    checkpoint: str,
    table: str,
    encoding: str = "UTF-8",
    max_files_per_trigger: int | None = None,
    fmt: str = DEFAULT_TS_FORMAT,
) -> DataFrame:
    """Add the new clean lines of all files that have arrived in ``folder`` to ``table``; return the table."""
    lines = stream_sales_csv(spark, folder, encoding, max_files_per_trigger)
    previous = spark.conf.get(STATE_STORE_SETTING, None)
    spark.conf.set(STATE_STORE_SETTING, ROCKSDB)  # a query keeps the settings that it starts with
    try:
        return drain_to_parquet(accepted_lines(lines, fmt).dropDuplicates(), table, checkpoint)
    finally:
        spark.conf.unset(STATE_STORE_SETTING) if previous is None else spark.conf.set(STATE_STORE_SETTING, previous)
