"""File-system steps done from the Spark driver through Hadoop's FileSystem API.

Only metadata moves here (names, renames, timestamps), never table data,
and the paths may live on any Hadoop-compatible store.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


#: Spark's mark in the folder of a completely written table.
SUCCESS_FILE = "_SUCCESS"


def _fs_and_path(spark: SparkSession, path: str):
    # Asked for by its whole name, the class is found in one step, not one for each package.
    hpath = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def list_files(spark: SparkSession, folder: str, suffix: str = "") -> list[str]:
    """Full paths of the files directly inside ``folder`` ending with ``suffix``."""
    fs, hpath = _fs_and_path(spark, folder)
    if not fs.exists(hpath):
        return []
    return sorted(
        status.getPath().toString()
        for status in fs.listStatus(hpath)
        if status.isFile() and status.getPath().getName().endswith(suffix)
    )


def list_dirs(spark: SparkSession, folder: str) -> list[str]:
    """Full paths of the sub-folders directly inside ``folder``."""
    fs, hpath = _fs_and_path(spark, folder)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().toString() for status in fs.listStatus(hpath) if status.isDirectory())


def make_dirs(spark: SparkSession, folder: str) -> None:
    fs, hpath = _fs_and_path(spark, folder)
    fs.mkdirs(hpath)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Put Spark's mark of a completely written table into ``folder``."""
    fs, mark = _fs_and_path(spark, f"{folder}/{SUCCESS_FILE}")
    fs.create(mark).close()


def publish(spark: SparkSession, source: str, target: str) -> None:
    """Move a finished file to its final name in one rename.

    Readers watching the target folder see the file either not at all or
    complete, never half-written.  An existing target is never replaced.
    """
    fs, src = _fs_and_path(spark, source)
    _, dst = _fs_and_path(spark, target)
    if fs.exists(dst):
        raise FileExistsError(target)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise OSError(f"could not publish {source} as {target}")


def set_modification_time(spark: SparkSession, path: str, epoch_millis: int) -> None:
    """Set a file's modification time; file stream sources read older files first."""
    fs, hpath = _fs_and_path(spark, path)
    fs.setTimes(hpath, int(epoch_millis), -1)


def remove_own_dir(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder this library created earlier in the same run."""
    fs, hpath = _fs_and_path(spark, folder)
    if fs.exists(hpath):
        fs.delete(hpath, True)
