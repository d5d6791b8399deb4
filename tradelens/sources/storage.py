"""Small file-system helpers over the Hadoop FileSystem of the session.

They work for any scheme the cluster is configured for (local, HDFS, object
stores), because paths are resolved by Hadoop, not by the driver's own disk.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def has_files(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds at least one non-empty file at any depth."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return False
    it = fs.listFiles(p, True)
    while it.hasNext():
        st = it.next()
        name = st.getPath().getName()
        if st.getLen() > 0 and not name.startswith(("_", ".")):
            return True
    return False


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none if it is missing."""
    fs, p = _fs_and_path(spark, path)
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()) if fs.exists(p) else []


def _move(spark: SparkSession, source: str, target: str) -> None:
    fs, to = _fs_and_path(spark, target)
    fs.mkdirs(to.getParent())
    if not fs.rename(_fs_and_path(spark, source)[1], to):
        raise OSError(f"{source} could not be renamed to {target}")


def swap(spark: SparkSession, new: str, path: str, aside: str) -> None:
    """Exchange the folders ``new`` and ``path`` by renaming; either may be missing.

    ``aside`` is a free name used on the way. If the exchange stops half-way,
    ``settle`` finishes or undoes it.
    """
    had = exists(spark, path)
    if had:
        _move(spark, path, aside)
    if exists(spark, new):
        _move(spark, new, path)
    if had:
        _move(spark, aside, new)


def settle(spark: SparkSession, new: str, path: str, aside: str) -> None:
    """Make ``path`` whole again after an exchange that stopped half-way."""
    if exists(spark, aside):
        _move(spark, aside, new if exists(spark, path) else path)
