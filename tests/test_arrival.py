"""Late chunk files: landed after a file whose name sorts later."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tests.helpers import assert_same_rows, duck_rows
from tillroll.sources.parquet import read_table
from tillroll.streaming.arrival import LATE_CHUNK_FILES_SQL, late_chunk_files

START = dt.datetime(2025, 3, 3, 9, 0, tzinfo=dt.timezone.utc)

# Made-up landing log: minutes after START at which each chunk file landed.
# c03 lands after c04 and c05; c07 after c09; c10 after everything later.
LANDED_MINUTES = {
    "c01": 1, "c02": 2, "c03": 9, "c04": 4, "c05": 5, "c06": 6, "c07": 12,
    "c08": 8, "c09": 10, "c10": 30, "c11": 11, "c12": 13, "c13": 14,
}


def brute_force():
    names = sorted(LANDED_MINUTES)
    out = {}
    for i, name in enumerate(names):
        later = [LANDED_MINUTES[n] for n in names[i + 1:]]
        if later and min(later) < LANDED_MINUTES[name]:
            out[name] = (LANDED_MINUTES[name] - min(later)) * 60.0
    return out


@pytest.mark.parametrize("partitions", [None, 1, 3, 5])
def test_late_files_equal_brute_force(spark, partitions):
    rows = [
        (name, line, START + dt.timedelta(minutes=m))
        for name, m in LANDED_MINUTES.items()
        for line in range(1, 4)
    ]
    lines = spark.createDataFrame(rows, "chunk_file string, line_no int, landed_at timestamp")
    got = {r.chunk_file: r.delay_seconds for r in late_chunk_files(lines, partitions).collect()}
    assert got == brute_force()


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_late_files_match_duckdb(spark, data_dir, table_set):
    tables = os.path.join(data_dir, table_set)
    got = late_chunk_files(read_table(spark, tables, "stream_lines"), partitions=3).collect()
    assert_same_rows(got, duck_rows(LATE_CHUNK_FILES_SQL, tables))
