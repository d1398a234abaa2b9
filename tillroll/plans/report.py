"""The batch sales report: clean once, analyse, export.

The raw lines are cleaned once and the clean table is written as Parquet
to a work folder on shared storage.  It is read twice, to add it up per invoice and
per product; every analysis then reads those much smaller tables, written
there too.  A written table, unlike a cache, survives executor loss and lets each
analysis read only the columns it needs.

Five results are exported as Parquet tables, replacing earlier ones:
``monthly_revenue``, ``top_products``, ``top_products_by_country``,
``rfm_segments`` and ``revenue_by_country``.  The figures the report only
shows (KPIs, average order value, weekday revenue, top products by
quantity, top customers, segment summary) are written under the hidden
``_summaries`` folder beside them.  Independent writes run as concurrent
Spark jobs.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import scratch_dir
from tillroll.functions.money import money_sum
from tillroll.functions.parsing import DEFAULT_TS_FORMAT
from tillroll.operators import cleaning, metrics, ranking, rfm, series
from tillroll.operators.totals import SalesTotals, kpis_from_totals, mean_line_value, sales_totals
from tillroll.plans.ingest import ingest_clean_sales
from tillroll.sources.files import remove_own_dir

#: Exported result tables, in the order the report produces them.
EXPORTED_TABLES = (
    "monthly_revenue",
    "top_products",
    "top_products_by_country",
    "rfm_segments",
    "revenue_by_country",
)

#: Parallel Spark jobs used for the exports.
EXPORT_THREADS = 4

#: DuckDB SQL of the manifest: row counts of the five exported tables.
SALES_REPORT_MANIFEST_SQL = f"""
SELECT 'monthly_revenue' AS table_name, count(*)::BIGINT AS row_count FROM ({metrics.MONTHLY_REVENUE_SQL})
UNION ALL SELECT 'top_products', count(*) FROM ({ranking.TOP_PRODUCTS_BY_REVENUE_SQL})
UNION ALL SELECT 'top_products_by_country', count(*) FROM ({ranking.TOP_PRODUCTS_BY_COUNTRY_SQL})
UNION ALL SELECT 'rfm_segments', count(*) FROM ({rfm.RFM_SEGMENTS_SQL})
UNION ALL SELECT 'revenue_by_country', count(*) FROM ({ranking.REVENUE_BY_COUNTRY_SQL})
"""


@dataclass
class SalesReport:
    """Lazy result tables of one report."""

    global_kpis: DataFrame
    avg_order_value: DataFrame
    monthly_revenue: DataFrame
    weekday_revenue: DataFrame
    top_products: DataFrame
    top_products_by_quantity: DataFrame
    top_products_by_country: DataFrame
    top_customers: DataFrame
    rfm_segments: DataFrame
    segment_summary: DataFrame
    revenue_by_country: DataFrame

    def exports(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in EXPORTED_TABLES}

    def summaries(self) -> dict[str, DataFrame]:
        names = (
            "global_kpis",
            "avg_order_value",
            "weekday_revenue",
            "top_products_by_quantity",
            "top_customers",
            "segment_summary",
        )
        return {name: getattr(self, name) for name in names}


def build_report(
    totals: SalesTotals, top_products_n: int = 10, per_country_n: int = 5, customers_n: int = 10, countries_n: int = 15
) -> SalesReport:
    """All report tables from sales totals (RFM quartiles are materialised here)."""
    invoices, products = totals.invoices, totals.products
    segments = rfm.rfm_segments(invoices)
    return SalesReport(
        global_kpis=kpis_from_totals(totals),
        avg_order_value=metrics.avg_order_value(invoices),
        monthly_revenue=metrics.monthly_revenue(invoices),
        weekday_revenue=metrics.weekday_revenue(invoices),
        top_products=ranking.top_products_by_revenue(products, top_products_n),
        top_products_by_quantity=ranking.top_products_by_quantity(products, top_products_n),
        top_products_by_country=ranking.top_products_by_country(products, per_country_n),
        top_customers=ranking.top_customers(invoices, customers_n, mean_line_value()),
        rfm_segments=segments,
        segment_summary=rfm.segment_summary(segments),
        revenue_by_country=ranking.revenue_by_country(invoices, countries_n),
    )


def write_clean_once(raw: DataFrame, work_dir: str, fmt: str = DEFAULT_TS_FORMAT) -> DataFrame:
    """Clean ``raw``, write it to ``work_dir/clean_sales`` and return the written table."""
    path = f"{work_dir.rstrip('/')}/clean_sales"
    cleaning.clean_sales(raw, fmt).write.mode("overwrite").parquet(path)
    return raw.sparkSession.read.parquet(path)


def _write_all(tables: dict[str, tuple[DataFrame, str]]) -> None:
    """Write each (table, path) pair, several Spark jobs at a time."""

    def write(name: str) -> None:
        df, path = tables[name]
        df.write.mode("overwrite").parquet(path)

    with ThreadPoolExecutor(max_workers=EXPORT_THREADS) as pool:
        list(pool.map(write, tables))


def write_totals(clean: DataFrame, work_dir: str) -> SalesTotals:
    """Write the totals of ``clean`` below ``work_dir`` and return the written tables."""
    totals, root = sales_totals(clean), work_dir.rstrip("/")
    _write_all({name: (getattr(totals, name), f"{root}/{name}") for name in ("invoices", "products")})
    return SalesTotals(*(clean.sparkSession.read.parquet(f"{root}/{name}") for name in ("invoices", "products")))


def export_report(totals: SalesTotals, out_dir: str) -> None:
    """Compute the report and write its tables below ``out_dir``, replacing earlier ones."""
    report, root = build_report(totals), out_dir.rstrip("/")
    writes = {name: (df, f"{root}/{name}") for name, df in report.exports().items()}
    writes.update({f"_summaries/{n}": (df, f"{root}/_summaries/{n}") for n, df in report.summaries().items()})
    _write_all(writes)


def exported_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """``table_name``, ``row_count`` and summed ``revenue`` of each written report table."""
    parts = []
    for name in EXPORTED_TABLES:
        table = spark.read.parquet(f"{out_dir.rstrip('/')}/{name}")
        revenue = "monetary" if name == "rfm_segments" else "revenue"
        parts.append(
            table.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).cast("long").alias("row_count"), money_sum(revenue).alias("revenue"))
        )
    return reduce(DataFrame.unionByName, parts)


def sales_report(
    raw: DataFrame, out_dir: str, work_dir: str | None = None, fmt: str = DEFAULT_TS_FORMAT
) -> DataFrame:
    """Run the whole report and return its manifest: ``table_name``, ``row_count``.

    ``row_count`` is counted from the written tables.  ``work_dir`` holds the
    once-cleaned table; by default a fresh folder under the checkpoint root,
    which is removed once the exports are written.
    """
    spark = raw.sparkSession
    work = work_dir or scratch_dir(spark, "sales-report")
    export_report(write_totals(write_clean_once(raw, work, fmt), work), out_dir)
    if work_dir is None:
        remove_own_dir(spark, work)
    return exported_totals(spark, out_dir).drop("revenue")


def csv_sales_report(
    spark: SparkSession, paths_by_encoding: Mapping[str, Iterable[str]], out_dir: str, fmt: str = DEFAULT_TS_FORMAT
) -> DataFrame:
    """The whole report from CSV exports; returns ``exported_totals``.

    The raw, uncancelled and clean row counts are written beside the other
    summaries, as ``_summaries/cleaning_funnel``.
    """
    work = scratch_dir(spark, "csv-sales-report")
    funnel = f"{out_dir.rstrip('/')}/_summaries/cleaning_funnel"
    clean = ingest_clean_sales(spark, paths_by_encoding, f"{work}/clean_sales", fmt, funnel).clean
    export_report(write_totals(clean, work), out_dir)
    remove_own_dir(spark, work)
    return exported_totals(spark, out_dir)


def report_series_from_exports(spark: SparkSession, out_dir: str) -> DataFrame:
    """The stacked chart series from a folder written by ``sales_report``."""
    root = out_dir.rstrip("/")
    monthly = spark.read.parquet(f"{root}/monthly_revenue")
    products = spark.read.parquet(f"{root}/top_products")
    countries = spark.read.parquet(f"{root}/revenue_by_country")
    segments = spark.read.parquet(f"{root}/rfm_segments")
    return series.report_series(
        series.monthly_series(monthly),
        series.top_products_series(products),
        series.top_countries_series(countries),
        series.segment_distribution(segments),
    )


def report_series(clean: DataFrame) -> DataFrame:
    """The stacked chart series computed directly from clean sales."""
    segments = rfm.rfm_segments(clean)
    return series.report_series(
        series.monthly_series(metrics.monthly_revenue(clean)),
        series.top_products_series(ranking.top_products_by_revenue(clean, 10)),
        series.top_countries_series(ranking.revenue_by_country(clean, 15)),
        series.segment_distribution(segments),
    )
