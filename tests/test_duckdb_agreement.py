"""Every query with result SQL returns the same rows in Spark as in DuckDB on the test tables."""

from __future__ import annotations

import os

import pytest

from tests.helpers import assert_same_rows, duck_rows
from tillroll.operators import  names
from tillroll.plans import jobs


def test_sales_report_manifest_matches_duckdb_sql(spark, data_dir):
    from tillroll.plans.report import SALES_REPORT_MANIFEST_SQL

    tables = os.path.join(data_dir, "sf0.001")
    assert_same_rows(jobs.sales_report(spark, tables).collect(), duck_rows(SALES_REPORT_MANIFEST_SQL, tables))
