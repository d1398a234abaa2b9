"""Changing the texts of a table and nothing else."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_new_texts(docs: DataFrame, operator: Callable[[DataFrame], DataFrame], new_text: str) -> DataFrame:
    """The rows that ``operator`` returns, with its column ``new_text`` as ``text`` and ``n_chars`` to match.

    All other columns keep their values, also those named like a result of the operator.
    """
    numbered = docs.toDF(*(c if c == "text" else f"column_{i}" for i, c in enumerate(docs.columns)))
    changed = {"text": F.col(new_text), "n_chars": F.char_length(new_text).cast("long")}
    values = [changed.get(c, F.col(f"column_{i}")).alias(c) for i, c in enumerate(docs.columns)]
    return operator(numbered).select(*values)
