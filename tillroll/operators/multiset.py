"""Multiset helpers: turning counted rows back into repeated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Copies that one generated row expands into inside one task, or more for counts over its square.
DEFAULT_CHUNK = 4096


def repeat_rows(df: DataFrame, count_col: str, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Emit each row ``count_col`` times (rows with a count of 0 or less vanish).

    A row with a huge count, such as one value copied across a third of a
    table, must not be expanded by a single task.  Each row first becomes
    ``ceil(count / chunk)`` small chunk descriptors; those are hash-spread
    over the cluster and only then expanded, so no task emits more than
    ``chunk`` copies of one row per descriptor.  The spread uses an explicit
    partition count: descriptors are tiny, and a size-based adaptive
    coalesce would otherwise put them all back into one task.  Chunks grow
    with the square root of the count, so the descriptors stay few as well.
    """
    others = [c for c in df.columns if c != count_col]
    n = F.col(count_col).cast("long")
    partitions = max(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    size = F.greatest(F.lit(chunk), F.ceil(F.sqrt(n))).cast("long")
    chunks = (
        df.filter(n > 0)
        .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(n / size) - 1)))
        .withColumn("_copies", F.least(size, n - F.col("_chunk") * size))
        .repartition(partitions, "_chunk", *others)
    )
    return chunks.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies")))).select(
        *others
    )
