"""Sharding by extendible hashing.

A directory maps the leading bits of a document's hash to a shard.  It starts
with one shard; only a shard over the byte limit splits, on one more bit,
until every shard fits.  Neighbouring shards can thus have prefixes of
different lengths, and adding documents later only splits the shards that
grow too large.

The directory is built from byte sums per hash prefix, a table about 16 times
as long as the number of shards, never from the documents themselves.  A
prefix that is still too large at that depth is refined by further bits, for
its own documents only.

* The hash covers key and text, so that the many rows of a frequent or missing key can split too.
* A null key hashes as a value of its own; a null or empty text has no bytes.
* Rows equal in both stay together, since no bit tells them apart: they
  share a shard, which ``oversized`` marks if it exceeds the limit.  A single
  document above the limit does the same.
* An empty table gives an empty result.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import checkpoint_root

#: Cells per shard, as bits: the finer they are, the fewer need another round.
SPARE_BITS = 4


def _prefix(bits: int) -> Column:
    """The leading ``bits`` of the column ``hash``; with none, all rows have the same."""
    return F.shiftrightunsigned("hash", 64 - bits) if bits else F.lit(0).cast("long")


def build_directory(sizes: DataFrame, limit_bytes: int) -> list[tuple[int, DataFrame]]:
    """Rounds of (bits, cells), where cells map the prefix ``cell`` to a shard.

    ``sizes`` has the columns hash and bytes.  A null shard means that a later
    round decides.
    """
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    done, bits = 0, min(60, max(0, math.ceil(math.log2(max(total, 1) / limit_bytes))) + SPARE_BITS)
    rounds: list[tuple[int, DataFrame]] = []
    while True:
        cells = sizes.groupBy(_prefix(bits).alias("cell")).agg(
            F.sum("bytes").alias("bytes"), F.count("*").alias("documents"), F.min("hash").alias("least"), F.max("hash").alias("most")
        )
        # Every shard that a cell could belong to, from short to long prefixes: the first that fits is it.
        depths = cells.select("*", F.explode(F.sequence(F.lit(done), F.lit(bits))).alias("depth")).withColumn(
            "prefix", F.expr(f"shiftright(cell, {bits} - depth)")
        )
        fits = (
            depths.groupBy("depth", "prefix")
            .agg(F.sum("bytes").alias("shard_bytes"), F.sum("documents").alias("shard_documents"), F.min("least").alias("least"), F.max("most").alias("most"))
            .where((F.col("shard_bytes") <= limit_bytes) | (F.col("least") == F.col("most")))
            .drop("least", "most")
        )
        shard = F.struct("depth", "prefix", "shard_bytes", "shard_documents")
        directory = (
            depths.select("cell", "depth", "prefix").join(fits, ["depth", "prefix"], "left")
            .groupBy("cell").agg(F.min(F.when(F.col("shard_bytes").isNotNull(), shard)).alias("shard"))
            .checkpoint()
        )
        rounds.append((bits, directory))
        unsettled = directory.where("shard is null").select("cell")
        if bits >= 64 or unsettled.isEmpty():
            return rounds
        sizes = sizes.withColumn("cell", _prefix(bits)).join(unsettled, "cell", "left_semi").drop("cell")
        done, bits = bits + 1, min(64, bits + 2 * SPARE_BITS)


def shard_documents(docs: DataFrame, limit_bytes: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with ``bytes``, ``shard`` (its hash bits as text), ``shard_bytes``, ``shard_documents`` and ``oversized``."""
    checkpoint_root(docs.sparkSession)
    made = {"bytes", "shard", "shard_bytes", "shard_documents", "oversized"}
    own = [c for c in docs.columns if c.lower() not in made]
    hashed = F.xxhash64(F.col(key), F.col(key).isNull(), F.col(text))
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    rounds = build_directory(docs.select(hashed.alias("hash"), size.alias("bytes")).checkpoint(), limit_bytes)
    placed = docs.select(F.struct(*(f"`{c}`" for c in own)).alias("row"), hashed.alias("hash"), size.alias("bytes"))
    for k, (bits, directory) in enumerate(rounds):
        placed = placed.withColumn("cell", _prefix(bits)).join(directory.withColumnRenamed("shard", f"shard{k}"), "cell", "left").drop("cell")
    shard = reduce(lambda a, b: F.coalesce(a, b), [F.col(f"shard{k}") for k in range(len(rounds))])
    # The prefix as its bits, leading zeros included.
    bits = F.expr("substring(lpad(bin(shard.prefix), 64, '0'), 65 - shard.depth, shard.depth)")
    return placed.withColumn("shard", shard).select(
        *(F.col(f"row.`{c}`").alias(c) for c in own),
        "bytes",
        bits.alias("shard"),
        F.col("shard.shard_bytes").alias("shard_bytes"),
        F.col("shard.shard_documents").alias("shard_documents"),
        (F.col("shard.shard_bytes") > limit_bytes).alias("oversized"),
    )


def document_shards(spark: SparkSession, tables_dir: str, limit_bytes: int = 16 << 20) -> DataFrame:
    """The shard of every document, with shards of at most ``limit_bytes`` of text."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return shard_documents(docs, limit_bytes).drop("text")
