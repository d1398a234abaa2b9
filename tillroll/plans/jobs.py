"""Runnable jobs over a folder of Parquet tables.

Each function takes a ``SparkSession`` and ``tables_dir``, a folder holding
``invoice_lines.parquet`` (the raw batch export, eight text columns), and
returns the job's result as a DataFrame.  Jobs that write (exports,
quarantine, CSV chunks) write under a fresh folder below the session's
checkpoint root and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.config import case_sensitive_session, checkpoint_root, scratch_dir
from tillroll.operators import cleaning, lifetime_value, metrics, names, products, ranking, recommendations, retention, returns, rfm, series
from tillroll.operators.sampling import sample_batches as _sample_batches
from tillroll.plans import feed, report
from tillroll.sources.csv import write_csv_batches as _write_csv_batches
from tillroll.sources.parquet import export_parquet as _export_parquet
from tillroll.sources.parquet import read_invoice_lines, read_table
from tillroll.streaming import arrival


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_invoice_lines(spark, tables_dir)


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_sales(_raw(spark, tables_dir))


# --- cleaning -------------------------------------------------------------


def parse_decimal_comma(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines with the decimal-comma unit price parsed to ``decimal(18,4)``."""
    return cleaning.with_unit_price(_raw(spark, tables_dir))


def parse_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines with the quantity text parsed leniently to a 32-bit integer."""
    return cleaning.with_quantity(_raw(case_sensitive_session(spark), tables_dir))


def parse_invoice_ts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines with the strict day-first invoice date parsed as a UTC timestamp."""
    return cleaning.with_invoice_ts(_raw(spark, tables_dir))


def drop_cancellations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines without the upper-case 'C' cancellation invoices."""
    return cleaning.drop_cancellations(_raw(spark, tables_dir))


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines that have both a customer and a description."""
    return cleaning.drop_incomplete(_raw(spark, tables_dir))


def keep_positive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines with positive parsed quantity and unit price."""
    return cleaning.keep_positive(_raw(case_sensitive_session(spark), tables_dir))


def line_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines with parsed amounts and the rounded line total."""
    return cleaning.with_line_total(_raw(case_sensitive_session(spark), tables_dir))


def dedup_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct typed lines over the whole export, nothing filtered."""
    return cleaning.dedup_lines(_raw(spark, tables_dir))


def cleaning_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load-time report: raw, uncancelled and clean row counts."""
    return cleaning.cleaning_funnel(_raw(spark, tables_dir))


def clean_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean sales table every batch analysis reads."""
    return _clean(spark, tables_dir)


def cleaning_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines, written to a quarantine table and read back."""
    path = f"{scratch_dir(spark, 'quarantine')}/cleaning_rejects"
    return _export_parquet(cleaning.cleaning_rejects(_raw(spark, tables_dir)), path)


def rejects_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected line counts per rule, counted without writing the lines out."""
    return cleaning.rejects_by_reason_from_groups(cleaning.typed_groups(_raw(spark, tables_dir)))


def rejects_by_reason_and_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected line counts per rule and invoice month, to watch the export's quality."""
    return cleaning.rejects_by_reason_and_month_from_groups(cleaning.typed_groups(_raw(spark, tables_dir)))


def export_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean table exported to a folder, read back."""
    return _export_parquet(_clean(spark, tables_dir), f"{scratch_dir(spark, 'export')}/clean_sales")


# --- aggregates -----------------------------------------------------------


def global_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures: revenue, distinct orders, customers, products, mean line value."""
    return metrics.global_kpis(_clean(spark, tables_dir))


def avg_order_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean over invoices of each invoice's summed line totals."""
    return metrics.avg_order_value(_clean(spark, tables_dir))


def monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and distinct orders per calendar month."""
    return metrics.monthly_revenue(_clean(spark, tables_dir))


def weekday_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per day of the week."""
    return metrics.weekday_revenue(_clean(spark, tables_dir))


def latest_sale_ts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest sale timestamp, the as-of point for recency."""
    return metrics.latest_sale_ts(_clean(spark, tables_dir))


def monthly_revenue_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and distinct orders per country and month."""
    return metrics.monthly_revenue_by_country(_clean(spark, tables_dir))


def revenue_with_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per country and month with all totals."""
    return metrics.revenue_with_subtotals(_clean(spark, tables_dir))


def approx_global_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures with sketch-based distinct counts."""
    return metrics.approx_global_kpis(_clean(spark, tables_dir))


def approx_monthly_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue with a sketch-based distinct order count."""
    return metrics.approx_monthly_orders(_clean(spark, tables_dir))


# --- rankings -------------------------------------------------------------


def top_products_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten products with the highest revenue."""
    return ranking.top_products_by_revenue(_clean(spark, tables_dir))


def top_products_by_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten products with the most units sold."""
    return ranking.top_products_by_quantity(_clean(spark, tables_dir))


def top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten customers with the highest revenue."""
    return ranking.top_customers(_clean(spark, tables_dir))


def revenue_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifteen countries with the highest revenue."""
    return ranking.revenue_by_country(_clean(spark, tables_dir))


def approx_revenue_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country ranking with sketch-based distinct customer and order counts."""
    return ranking.approx_revenue_by_country(_clean(spark, tables_dir))


def top_products_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country, products ranked by revenue up to rank five, ties kept."""
    return ranking.top_products_by_country(_clean(spark, tables_dir))


# --- products --------------------------------------------------------------


def net_product_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product, what was sold, what was cancelled and what remains."""
    return products.net_product_sales(_raw(spark, tables_dir))


def match_cancellations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cancellation with the sales it takes back, first in, first out."""
    return returns.match_cancellations(_raw(spark, tables_dir))


def pareto_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fewest products that bring in 80% of revenue."""
    return products.pareto_products(_clean(spark, tables_dir))


def price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's price over time, one row per period."""
    return products.price_history(_clean(spark, tables_dir))


def renamed_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of product names that differ by case or at most two characters."""
    return names.renamed_products(cleaning.accepted_lines(_raw(spark, tables_dir)))


def bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that share at least 1% of all invoices."""
    return products.bought_together(cleaning.accepted_lines(_raw(spark, tables_dir)))


def product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten products for each customer to buy for the first time, also as of 30 days before the last sale."""
    return recommendations.product_recommendations(cleaning.accepted_lines(_raw(spark, tables_dir)))


def product_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units that each product is expected to sell in each of the next four weeks."""
    return products.product_demand_forecast(_clean(spark, tables_dir))


# --- customers ------------------------------------------------------------


def rfm_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-customer recency, frequency and monetary value."""
    return rfm.rfm_metrics(_clean(spark, tables_dir))


def rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact quartile scores of every customer's RFM metrics."""
    return rfm.rfm_scores(_clean(spark, tables_dir))


def rfm_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-customer profile table with RFM scores and segment."""
    return rfm.rfm_segments(_clean(spark, tables_dir))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returning customers by month of first purchase."""
    return retention.cohort_retention(cleaning.accepted_lines(_raw(spark, tables_dir)))


def active_customers_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Different customers in every span of months, answered from a stored summary of the lines."""
    summary = f"{scratch_dir(spark, 'retention')}/purchase_gaps"
    return retention.active_customers_by_period(_export_parquet(retention.purchase_gaps(cleaning.accepted_lines(_raw(spark, tables_dir))), summary))


def customer_lifetime_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and revenue to expect from every customer."""
    return lifetime_value.customer_lifetime_value(_clean(spark, tables_dir))


def segment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers and mean monetary value per segment."""
    return rfm.segment_summary(rfm.rfm_segments(_clean(spark, tables_dir)))


def segment_revenue_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segments and the country split both read per-invoice totals, materialised once."""
    checkpoint_root(spark)
    totals = rfm.invoice_totals(_clean(spark, tables_dir)).checkpoint(eager=True)
    return rfm.segment_revenue_by_country(totals, rfm.rfm_segments(totals))


def approx_rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RFM scores from approximate quartile cut points."""
    return rfm.approx_rfm_scores(_clean(spark, tables_dir))


# --- chart tables ---------------------------------------------------------


def monthly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue chart series with year-month labels."""
    return series.monthly_series(metrics.monthly_revenue(_clean(spark, tables_dir)))


def top_products_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top products chart series, lowest revenue first."""
    return series.top_products_series(ranking.top_products_by_revenue(_clean(spark, tables_dir), 10))


def top_countries_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top countries chart series, lowest revenue first."""
    return series.top_countries_series(ranking.revenue_by_country(_clean(spark, tables_dir), 15))


def segment_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers per segment chart series, largest first."""
    return series.segment_distribution(rfm.rfm_segments(_clean(spark, tables_dir)))


# --- whole report ---------------------------------------------------------


def sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the report into a fresh output folder; return its manifest."""
    return report.sales_report(_raw(spark, tables_dir), scratch_dir(spark, "report"))


def report_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the report, then build the stacked chart series from its exports."""
    out_dir = scratch_dir(spark, "report")
    report.sales_report(_raw(spark, tables_dir), out_dir)
    return report.report_series_from_exports(spark, out_dir)


# --- feed -----------------------------------------------------------------


def sample_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twelve batches of 200 raw lines drawn with replacement (seeded)."""
    return _sample_batches(_raw(spark, tables_dir), batches=12, size=200, seed=42)


def write_csv_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sampled batches written as Latin-1 CSV files, one per batch."""
    batches = _sample_batches(_raw(spark, tables_dir), batches=12, size=200, seed=42)
    return _write_csv_batches(batches, scratch_dir(spark, "csv-batches"))


def stream_feed_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The demo feed: twelve sampled chunk files published for the stream."""
    return feed.stream_feed_chunks(_raw(spark, tables_dir), scratch_dir(spark, "feed"), seed=42)


# --- stream feed monitoring -------------------------------------------------


def feed_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the export that the feed brought, missed or repeated, by country."""
    return arrival.feed_reconciliation(_raw(spark, tables_dir), read_table(spark, tables_dir, "stream_lines"))


def late_chunk_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chunk files of the stream's landing log that arrived after a later-named file."""
    return arrival.late_chunk_files(read_table(spark, tables_dir, "stream_lines"))
