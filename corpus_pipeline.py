"""From raw documents to packed training sequences, stage by stage.

Every stage's result is written as Parquet below the session's checkpoint
folder and read again by the next one, so a failure costs one stage at most.  It is removed once the next stage is
written; the last one stays as the result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillroll.config import scratch_dir
from tillroll.llm.decontamination import decontamination_stage
from tillroll.llm.near_duplicates import near_duplicate_stage
from tillroll.llm.packing import packing_stage
from tillroll.llm.pii import masking_stage
from tillroll.llm.quality import quality_stage
from tillroll.sources.files import remove_own_dir

#: Each takes (spark, docs, tables_dir).  All but the last keep the columns of documents.
STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", quality_stage),
    ("near duplicates", near_duplicate_stage),
    ("benchmark decontamination", decontamination_stage),
    ("personal data", masking_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table through all stages: the pieces of the remaining texts and their places in sequences."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        written = f"{folder}/stage{number}"
        stage(spark, docs, tables_dir).write.parquet(written)
        docs = spark.read.parquet(written)
        if number:
            remove_own_dir(spark, f"{folder}/stage{number - 1}")
    return docs
