"""The report's tables kept up to date as deliveries of raw lines arrive.

A delivery's lines are cleaned, and those that an earlier one already brought are dropped.
The rest adds its totals per invoice and per product to those of earlier
deliveries, and the tables are derived from all totals.  Earlier raw lines are
never read again; of the clean ones, only the months of invoices that the delivery
brings once more, since equal lines belong to one invoice.

Everything is kept below one folder, by delivery number.  A delivery counts once its
clean lines are marked as complete, which is the last step before the tables: one
that fails earlier can be repeated and replaces what it left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import checkpoint_root
from tillroll.functions.calendar import utc_date
from tillroll.functions.parsing import DEFAULT_TS_FORMAT
from tillroll.operators.cleaning import clean_sales
from tillroll.operators.totals import INVOICE_COLUMNS, SalesTotals, sales_totals
from tillroll.plans.report import export_report, exported_totals
from tillroll.schema import CLEAN_COLUMNS
from tillroll.sources.files import SUCCESS_FILE, exists, list_dirs, mark_complete

#: Names the month of lines without a date.
UNDATED = "undated"

#: So many invoices that came again are sent to every task, which then passes on only their lines.
FEW_INVOICES = 100_000


def _complete(spark, folder: str) -> int:
    """How many deliveries are completely written."""
    return sum(exists(spark, f"{delivery}/{SUCCESS_FILE}") for delivery in list_dirs(spark, folder))


def _not_yet_delivered(new: DataFrame, state: str, number: int) -> DataFrame:
    """The lines of ``new`` that none of the ``number`` earlier deliveries brought."""
    spark = new.sparkSession
    folders = lambda name: [f"{state}/{name}/delivery={n}" for n in range(number)]
    same = lambda left, right, columns: [left[c].eqNullSafe(right[c]) for c in columns]
    new = new.checkpoint()
    delivered = spark.read.parquet(*folders("invoices"))
    invoices = new.select(*INVOICE_COLUMNS, "month").distinct()
    again = invoices.join(delivered, same(invoices, delivered, INVOICE_COLUMNS), "left_semi").checkpoint()
    counts = {row.month: row["count"] for row in again.groupBy("month").count().collect()}
    if not counts:
        return new
    earlier = spark.read.schema(new.schema).option("basePath", state).parquet(*folders("clean")).where(F.col("month").isin(list(counts)))
    if sum(counts.values()) <= FEW_INVOICES:
        earlier = earlier.join(F.broadcast(again), same(earlier, again, (*INVOICE_COLUMNS, "month")), "left_semi")
    return new.join(earlier, same(new, earlier, (*CLEAN_COLUMNS, "month")), "left_anti")


def add_delivery(raw: DataFrame, state_dir: str, fmt: str = DEFAULT_TS_FORMAT) -> SalesTotals:
    """Keep the new clean lines of ``raw`` below ``state_dir``; return the totals of all deliveries."""
    spark, state = raw.sparkSession, state_dir.rstrip("/")
    checkpoint_root(spark)
    number = _complete(spark, f"{state}/clean")
    month = F.coalesce(F.date_format(utc_date(F.col("invoice_ts")), "yyyy-MM"), F.lit(UNDATED))
    new = clean_sales(raw, fmt).withColumn("month", month)
    if number:
        new = _not_yet_delivered(new, state, number)
    folder = f"{state}/clean/delivery={number}"
    # A large month is split between tasks.  The mark of a complete table comes after the totals.
    writer = new.hint("rebalance", F.col("month")).write.mode("overwrite").partitionBy("month")
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(folder)
    totals = sales_totals(spark.read.schema(new.schema).parquet(folder))
    for name in ("invoices", "products"):
        getattr(totals, name).write.mode("overwrite").parquet(f"{state}/{name}/delivery={number}")
    mark_complete(spark, folder)
    read = lambda name: spark.read.schema(getattr(totals, name).schema).parquet(*(f"{state}/{name}/delivery={n}" for n in range(number + 1)))
    return SalesTotals(read("invoices"), read("products"))


def update_report(raw: DataFrame, state_dir: str, out_dir: str, fmt: str = DEFAULT_TS_FORMAT) -> DataFrame:
    """Bring the report's tables in ``out_dir`` up to date with a delivery; return ``exported_totals``."""
    export_report(add_delivery(raw, state_dir, fmt), out_dir)
    return exported_totals(raw.sparkSession, out_dir)
