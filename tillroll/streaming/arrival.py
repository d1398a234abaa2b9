"""Arrival order of the stream's chunk files.

The file source reads files in landing order.  Chunk files carry their
sequence in their names, so a file that lands after a later-named one is
processed out of sequence.  ``late_chunk_files`` finds those files from the
lines' landing log (one row per streamed line with its ``chunk_file`` and
``landed_at``).

A file is late when some file whose name sorts after it landed earlier;
``overtaken_at`` is the earliest such landing and ``delay_seconds`` the
time between it and the late file's own landing.  That is a minimum over
all later names, i.e. a suffix minimum in name order, computed without a
single-partition window: files are range-partitioned by name and
checkpointed, each range computes suffix minima inside itself, and the
minima of whole later ranges (one row per range) are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.config import checkpoint_root
from tillroll.schema import RAW_COLUMNS

#: DuckDB SQL over a view ``stream_lines``: files overtaken by a later-named file.
LATE_CHUNK_FILES_SQL = """
WITH files AS (SELECT chunk_file, min(landed_at) AS landed_at FROM stream_lines GROUP BY chunk_file),
ranked AS (
  SELECT chunk_file, landed_at,
         min(landed_at) OVER (ORDER BY chunk_file ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS overtaken_at
  FROM files)
SELECT chunk_file, landed_at, overtaken_at,
       (epoch_us(landed_at) - epoch_us(overtaken_at)) / 1000000.0 AS delay_seconds
FROM ranked WHERE overtaken_at < landed_at
"""


def chunk_arrivals(lines: DataFrame) -> DataFrame:
    """One row per chunk file: ``chunk_file``, ``landed_at`` (earliest) and ``lines``."""
    return lines.groupBy("chunk_file").agg(
        F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).cast("long").alias("lines")
    )


def late_chunk_files(lines: DataFrame, partitions: int | None = None) -> DataFrame:
    """Chunk files that landed after a later-named file.

    Returns ``chunk_file``, ``landed_at``, ``overtaken_at`` and
    ``delay_seconds``.  ``partitions`` fixes the number of name ranges; by
    default adaptive execution sizes them.
    """
    checkpoint_root(lines.sparkSession)
    files = chunk_arrivals(lines).select("chunk_file", "landed_at")
    ranged = files.repartitionByRange(partitions, "chunk_file") if partitions else files.repartitionByRange(
        "chunk_file"
    )
    # Range bounds are sampled; the checkpoint fixes which range each file is in.
    ranged = ranged.withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)

    later_in_range = Window.partitionBy("_part").orderBy(F.desc("chunk_file")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    within = ranged.withColumn("_later", F.min("landed_at").over(later_in_range))

    # One row per range: a bounded table, safe to order in one task.
    range_min = ranged.groupBy("_part").agg(F.min("landed_at").alias("_range_min"))
    later_ranges = Window.orderBy(F.desc("_part")).rowsBetween(Window.unboundedPreceding, -1)
    after = range_min.select("_part", F.min("_range_min").over(later_ranges).alias("_after"))

    overtaken = F.least(F.col("_later"), F.col("_after"))
    return (
        within.join(F.broadcast(after), "_part")
        .withColumn("overtaken_at", overtaken)
        .filter(F.col("overtaken_at") < F.col("landed_at"))
        .select(
            "chunk_file",
            "landed_at",
            "overtaken_at",
            ((F.unix_micros("landed_at") - F.unix_micros("overtaken_at")) / 1e6).alias("delay_seconds"),
        )
    )


#: Different lines of the export and the feed, by country.
FEED_RECONCILIATION_SQL = f"""
WITH lines AS (
  SELECT {", ".join(RAW_COLUMNS)}, count(*) FILTER (exported) AS exported, count(*) FILTER (NOT exported) AS fed
  FROM (SELECT {", ".join(RAW_COLUMNS)}, true AS exported FROM invoice_lines UNION ALL SELECT {", ".join(RAW_COLUMNS)}, false FROM stream_lines)
  GROUP BY ALL)
SELECT Country AS country, count(*) FILTER (exported > 0) AS export_lines, count(*) FILTER (exported > 0 AND fed > 0) AS arrived_lines,
       count(*) FILTER (fed = 0) AS missing_lines, count(*) FILTER (exported = 0) AS unknown_lines,
       coalesce(sum(fed - 1) FILTER (fed > 0), 0)::BIGINT AS repeated_lines
FROM lines GROUP BY Country
"""


def feed_reconciliation(export: DataFrame, feed: DataFrame) -> DataFrame:
    """Per country, which different lines of ``export`` the ``feed`` brought, and what else it brought.

    Lines are compared by their raw text, null equal to null.  Both tables are
    counted together, per distinct line, so there is no join and many copies of a line are one row.
    """
    side = lambda lines, exported: lines.select(*RAW_COLUMNS, F.lit(exported).alias("_exported"), F.lit(1 - exported).alias("_fed"))
    both = side(export, 1).unionByName(side(feed, 0))
    lines = both.groupBy(*RAW_COLUMNS).agg(F.sum("_exported").alias("exported"), F.sum("_fed").alias("fed"))
    return lines.groupBy(F.col("Country").alias("country")).agg(
        F.count_if(F.col("exported") > 0).alias("export_lines"),
        F.count_if((F.col("exported") > 0) & (F.col("fed") > 0)).alias("arrived_lines"),
        F.count_if(F.col("fed") == 0).alias("missing_lines"),
        F.count_if(F.col("exported") == 0).alias("unknown_lines"),
        F.sum(F.greatest(F.col("fed") - 1, F.lit(0))).alias("repeated_lines"),
    )
