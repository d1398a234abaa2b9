"""Session settings and shared scratch space.

Jobs that materialise intermediate results (exact tiles, the once-cleaned
sales table, stream checkpoints, staged CSV files) write them under the
folder the cluster names in ``spark.checkpoint.dir``.  That folder must be
on storage every executor can reach (HDFS, S3, ABFS, ...), so a lost
executor never takes a materialised result with it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings this library is designed around.  ``apply_recommended_settings``
#: fills in only the ones the session leaves unset.
RECOMMENDED_SETTINGS = {
    # Calendar fields are computed in UTC by the library itself; a UTC
    # session makes ``show()`` output read the same way.
    "spark.sql.session.timeZone": "UTC",
    # Runtime re-planning: coalesces small shuffle partitions, turns joins
    # into broadcasts once a side is measured small, splits skewed joins.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"

#: Parquet packs invoice lines so tightly that Spark's 128 MB hold over five million.  A task
#: that removes repeats keeps its different lines in memory, so it gets fewer.
LINE_SPLIT = "16m"


def apply_recommended_settings(spark: SparkSession) -> None:
    """Set each of ``RECOMMENDED_SETTINGS`` that the session has not set."""
    for key, value in RECOMMENDED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def _session_with(spark: SparkSession, setting: str, value: str) -> SparkSession:
    """A session like ``spark`` but for one setting.

    It shares the application and tables, takes over the settings made so far,
    and leaves the caller's untouched.
    """
    session = spark.newSession()
    for key, current in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, current)
    session.conf.set(setting, value)
    return session


def case_sensitive_session(spark: SparkSession) -> SparkSession:
    """A session like ``spark`` that tells ``Quantity`` from ``quantity``.

    Results that hold a raw text column beside its parsed value can only be
    written in such a session.
    """
    return _session_with(spark, "spark.sql.caseSensitive", "true")


def small_split_session(spark: SparkSession) -> SparkSession:
    """A session like ``spark`` whose tasks read at most ``LINE_SPLIT`` of files each, unless it sets a size itself."""
    return spark if spark.conf.get(SPLIT_SETTING, None) else _session_with(spark, SPLIT_SETTING, LINE_SPLIT)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, the shared home of materialised data.

    Reads ``spark.checkpoint.dir`` (or a directory set earlier with
    ``SparkContext.setCheckpointDir``).  Only a local-mode session without
    one gets a fresh temporary folder, since there driver and executors
    share one disk; a cluster session without one is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if _is_local(spark):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set: point it at a folder on shared "
        "storage so materialised intermediate results survive executor loss"
    )


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the checkpoint root for one run."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
