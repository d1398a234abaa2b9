"""Session settings and scratch folders."""

from __future__ import annotations

from tillroll.config import RECOMMENDED_SETTINGS, apply_recommended_settings, checkpoint_root, scratch_dir


def test_scratch_folders_are_unique_and_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    first, second = scratch_dir(spark, "job"), scratch_dir(spark, "job")
    assert first != second
    assert first.startswith(root.rstrip("/")) and second.startswith(root.rstrip("/"))


def test_recommended_settings_never_override_the_session(spark):
    key = "spark.sql.adaptive.skewJoin.enabled"
    assert key in RECOMMENDED_SETTINGS
    previous = spark.conf.get(key)
    try:
        spark.conf.set(key, "false")
        apply_recommended_settings(spark)
        assert spark.conf.get(key) == "false"
    finally:
        spark.conf.set(key, previous)
