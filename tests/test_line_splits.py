"""The batch export is read in small tasks, since each holds its different lines in memory."""

from tillroll.config import SPLIT_SETTING
from tillroll.plans import jobs
from tillroll.schema import RAW_SCHEMA


def test_a_task_reads_a_small_part_of_the_export(spark, tmp_path):
    rows = [(str(i), "A", "CUP", "1", "01/02/2024 10:00", "2,50", "7", "France") for i in range(24)]
    spark.createDataFrame(rows, RAW_SCHEMA).repartition(12).write.parquet(f"{tmp_path}/invoice_lines.parquet")
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")  # as large as they get; a file counts as 4 MB at least
    lines = jobs.drop_cancellations(session, str(tmp_path))
    assert lines.rdd.getNumPartitions() >= 3
    assert lines.count() == 24
    assert session.conf.get(SPLIT_SETTING, None) is None

    session.conf.set(SPLIT_SETTING, "128m")
    assert jobs.drop_cancellations(session, str(tmp_path)).rdd.getNumPartitions() == 1
