"""Writing tables so that a failed or stopped write never damages the previous version.

A table is a folder of versions.  A new version is written in full to its own
sub-folder and counts from the moment its marker file exists, which is one
atomic step.  Readers take the newest version with a marker, so at any time
they see a whole table, the old or the new one.  Earlier versions stay for
rolling back; pruning them is left to the storage retention policy.  Each
version is a plain Parquet folder, so other programs read the one that
:func:`current_version` names.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from placetrail.session import run_folder

_VERSION = "version-"
_MARKER = "_published"
# Event rows are mostly text and ids, which this codec packs closer than Spark's default.
COMPRESSION = "zstd"
# Version folders that this process has written.
_written: set[str] = set()


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def child_folders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Sorted names of the folders directly in ``path`` that begin with ``prefix``."""
    fs, hpath, _ = _hadoop_fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(n for s in fs.listStatus(hpath) if (n := s.getPath().getName()).startswith(prefix))


def _versions(spark: SparkSession, path: str) -> list[str]:
    """Names of all version folders, complete or not, oldest first."""
    return child_folders(spark, path, _VERSION)


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest complete version of the table at ``path``; None if there is none."""
    base = path.rstrip("/")
    for name in reversed(_versions(spark, base)):
        fs, marker, _ = _hadoop_fs(spark, f"{base}/{name}/{_MARKER}")
        if fs.exists(marker):
            return f"{base}/{name}"
    return None


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet at ``path``, replacing any previous version as a whole.

    Returns ``path``.  If the write fails, the previous version is untouched
    and the incomplete version folder (made by this call) is removed.
    """
    spark, base = df.sparkSession, path.rstrip("/")
    last = _versions(spark, base)[-1:]
    number = int(last[0].split("-")[1]) + 1 if last else 1
    folder = f"{base}/{_VERSION}{number:010d}-{uuid.uuid4().hex[:8]}"
    _written.add(folder)
    writer = df.write.mode("errorifexists").option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    try:
        writer.parquet(folder)
    except Exception:
        remove_own_folder(spark, folder)
        raise
    fs, marker, _ = _hadoop_fs(spark, f"{folder}/{_MARKER}")
    fs.create(marker).close()
    return base


def remove_replaced_versions(spark: SparkSession, path: str) -> list[str]:
    """Delete the versions before the current one that this process wrote; returns the folders of all others."""
    base, current = path.rstrip("/"), current_version(spark, path)
    replaced = [folder for name in _versions(spark, base) if (folder := f"{base}/{name}") != current]
    own = _written.intersection(replaced)
    for folder in own:
        remove_own_folder(spark, folder)
    _written.difference_update(own)
    return [folder for folder in replaced if folder not in own]


def move_in(spark: SparkSession, staging: str, target: str) -> None:
    """Rename the complete folder ``staging`` to ``target``, which must not exist yet."""
    fs, hstaging, jvm = _hadoop_fs(spark, staging)
    if not fs.rename(hstaging, jvm.org.apache.hadoop.fs.Path(target)):
        raise OSError(f"could not move {staging} to {target}")


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of a table; a plain Parquet folder is read as it is."""
    return spark.read.parquet(current_version(spark, path) or path)


def stored_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under the shared folder and read back, so that several readers share one computation."""
    return read_table(df.sparkSession, replace_table(df, run_folder(df.sparkSession, name)))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job created itself in this run."""
    fs, hpath, _ = _hadoop_fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)
