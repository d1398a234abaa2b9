"""Alerts for lines of the live feed that sell far more of a product than usual.

What is usual is the mean quantity of the product's earlier lines that raised
no alert, kept as a count and a sum per product in the stream's state.  Lines
count in the order of their files and line numbers, so the alerts don't depend on how
many whole files a micro-batch takes, nor on stops and restarts.

Within a micro-batch, a product's lines are put in order by one task: the
source's limit of files per trigger bounds them, at a few bytes each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tillroll.streaming.hourly_revenue import valid_feed_lines
from tillroll.streaming.tables import drain_to_parquet

ALERTS = "chunk_file string, line_no int, stock_code string, quantity int, usual_quantity double"

#: A line raises an alert above so many times the mean of at least so many lines.
FACTOR, LEAST_LINES = 10, 10


def _alerts(factor: int, least_lines: int) -> Callable[[tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    def alerts(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        n, units = state.get if state.exists else (0, 0)
        lines = pd.concat(list(batches)).sort_values(["landed_at", "chunk_file", "line_no"])
        raised = []
        for chunk_file, line_no, quantity in zip(lines["chunk_file"], lines["line_no"], lines["quantity"].tolist()):
            if n >= least_lines and quantity * n > factor * units:
                raised.append((chunk_file, line_no, key[0], quantity, units / n))
            else:
                n, units = n + 1, units + quantity
        state.update((n, units))
        yield pd.DataFrame(raised, columns=["chunk_file", "line_no", "stock_code", "quantity", "usual_quantity"])

    return alerts


def unusual_sales(lines: DataFrame, factor: int = FACTOR, least_lines: int = LEAST_LINES) -> DataFrame:
    """The alerts of a stream of raw lines with ``landed_at``, ``chunk_file`` and ``line_no``."""
    valid = valid_feed_lines(lines).where("stock_code IS NOT NULL").select("stock_code", "landed_at", "chunk_file", "line_no", "quantity")
    return valid.groupBy("stock_code").applyInPandasWithState(
        _alerts(factor, least_lines), ALERTS, "n bigint, units bigint", "append", GroupStateTimeout.NoTimeout
    )


def update_unusual_sales(lines: DataFrame, checkpoint: str, table: str, factor: int = FACTOR, least_lines: int = LEAST_LINES) -> DataFrame:
    """Add the alerts of all lines that have arrived to the Parquet table ``table``; return the table."""
    alerts = unusual_sales(lines, factor, least_lines)
    drain_to_parquet(alerts, table, checkpoint)
    return lines.sparkSession.read.schema(alerts.schema).parquet(table)
