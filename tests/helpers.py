"""Comparison helpers: Spark results against the same query in DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

TABLES = ("invoice_lines", "stream_lines", "csv_files")


def duck_rows(sql: str, tables_dir: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(value):
    if isinstance(value, decimal.Decimal):
        return ("d", value.normalize())
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", value)
    if isinstance(value, float):
        return ("f", round(value, 9))
    if value is None:
        return ("n", "")
    return (type(value).__name__[0], value)


def normalize(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


def assert_same_rows(spark_rows, duck: list[tuple]) -> None:
    left, right = normalize(spark_rows), normalize(duck)
    assert len(left) == len(right), f"{len(left)} rows from Spark, {len(right)} from DuckDB"
    for a, b in zip(left, right):
        assert a == b, f"Spark {a} != DuckDB {b}"
