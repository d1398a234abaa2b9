"""Physical plans: filters reach the scan, no Python evaluation, no global sorts for top-n."""

from __future__ import annotations

import os

import pytest

from tillroll.config import checkpoint_root
from tillroll.plans import jobs
from tillroll.sources.files import list_dirs


def plan(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_cleaning_filters_are_pushed_to_the_parquet_scan(spark, tables):
    text = plan(jobs.clean_sales(spark, tables))
    assert "PushedFilters: [" in text
    assert "IsNotNull(CustomerID)" in text and "IsNotNull(Description)" in text


def test_scans_read_only_needed_columns(spark, tables):
    text = plan(jobs.revenue_by_country(spark, tables))
    assert "ReadSchema: struct<InvoiceNo:string,StockCode:string,Description:string" in text


@pytest.mark.parametrize(
    "name",
    ["clean_sales", "global_kpis", "monthly_revenue", "top_products_by_country", "revenue_by_country", "rfm_metrics"],
)
def test_no_python_evaluation(spark, tables, name):
    text = plan(getattr(jobs, name)(spark, tables))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_top_n_uses_take_ordered_not_a_global_sort(spark, tables):
    assert "TakeOrderedAndProject" in plan(jobs.top_products_by_revenue(spark, tables))


def test_per_country_rank_is_limited_before_the_shuffle(spark, tables):
    assert "WindowGroupLimit" in plan(jobs.top_products_by_country(spark, tables))


def test_quartiles_never_use_a_global_ntile(spark, tables):
    assert "ntile" not in plan(jobs.rfm_scores(spark, tables)).lower()


def test_late_files_order_ranges_not_files_in_one_task(spark, tables):
    df = jobs.late_chunk_files(spark, tables)
    tree = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "simple").splitlines()
    singles = [i for i, line in enumerate(tree) if "Exchange SinglePartition" in line]
    # The only single-partition exchange feeds on the per-range minimum: one row per name range.
    assert len(singles) == 1
    assert "HashAggregate(keys=[_part" in tree[singles[0] + 1]
    assert "BroadcastExchange" in "\n".join(tree)


def test_results_with_raw_and_parsed_columns_can_be_written(spark, data_dir, scratch):
    """Such columns differ only in case; the caller's session keeps its setting."""
    tables = f"{data_dir}/sf0.001"
    for name in ("parse_quantity", "keep_positive", "line_total"):
        result = getattr(jobs, name)(spark, tables)
        result.write.parquet(f"{scratch}/{name}")
        back = result.sparkSession.read.parquet(f"{scratch}/{name}")
        assert back.columns == result.columns and {"Quantity", "quantity"} <= set(back.columns)
        assert back.count() == result.count() > 0
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_a_report_leaves_no_clean_table_behind(spark, data_dir):
    jobs.sales_report(spark, f"{data_dir}/sf0.001")
    assert not [d for d in list_dirs(spark, checkpoint_root(spark)) if "/sales-report-" in d]


def test_cleaning_only_parses_without_a_shuffle(spark, data_dir):
    for job in (jobs.parse_quantity, jobs.drop_incomplete):
        assert "Exchange" not in job(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().toString()
