"""Tables stored in parts, of which a write replaces only some.

A part is the folder of one partition value: a hash bucket of the key, or a
month. New parts are written beside the table, in ``_spare``, and change places
with the old ones by renaming. A write that fails leaves every old part in
place; one that stops between two renames leaves each part either old or new,
and doing it again completes it. ``_spare`` then holds what the last write
replaced, and the next write goes over it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.sources.storage import exists, folders, settle, swap

BUCKET = "__bucket"
#: Rows of a bucket when a table is begun without a number of buckets. One task merges a
#: bucket and reads it back, so tables of some million rows need several to keep a cluster busy.
BUCKET_ROWS = 1 << 19


def _places(path: str, part: str) -> tuple[str, str, str]:
    return f"{path}/_spare/{part}", f"{path}/{part}", f"{path}/_moving/{part}"


def parts(spark: SparkSession, path: str, column: str) -> list[str]:
    """Folder names of the stored parts, after finishing what an earlier write left half done."""
    for part in folders(spark, f"{path}/_moving"):
        settle(spark, *_places(path, part))
    return [name for name in folders(spark, path) if name.startswith(f"{column}=")]


def replace_parts(rows: DataFrame, path: str, column: str, touched: Sequence[str]) -> None:
    """Store ``rows`` as the new content of the ``touched`` parts (folder names) of the table at ``path``.

    ``rows`` holds the partition ``column`` and only rows of these parts; it may
    read the table itself. A touched part without rows goes away.
    """
    spark = rows.sparkSession
    parts(spark, path, column)
    rows.write.mode("overwrite").partitionBy(column).parquet(f"{path}/_spare")
    for part in sorted(set(touched) | {name for name in folders(spark, f"{path}/_spare") if name.startswith(f"{column}=")}):
        swap(spark, *_places(path, part))
    spark.catalog.refreshByPath(path)


def bucket_of(keys: Sequence[str], buckets: int) -> Column:
    """The bucket of a key, which also names how many there are: '00003-of-00064'."""
    return F.format_string("%05d-of-%05d", F.pmod(F.xxhash64(*keys), F.lit(buckets)), F.lit(buckets))


def update_buckets(incoming: DataFrame, path: str, keys: Sequence[str],
                   combine: Callable[[DataFrame | None, DataFrame], DataFrame], buckets: int | None = None) -> list[str]:
    """Rewrite the buckets that hold a key of ``incoming``; returns their folder names.

    ``combine`` takes the stored rows of these buckets (None for a new table)
    and the incoming ones, both dealt out by the bucket column, and gives all
    rows that the buckets shall hold. If its windows include that column, Spark
    shuffles once. No incoming rows rewrite nothing.

    A table keeps the number of buckets it was begun with, by default one for
    ``BUCKET_ROWS`` of its first rows. Name a number for a table that begins
    small and grows: a bucket is merged by one task.
    """
    spark, path = incoming.sparkSession, path.rstrip("/")
    stored = parts(spark, path, BUCKET)
    if stored:
        buckets = int(stored[0].rsplit("-", 1)[1])
    elif buckets is None:
        buckets = max(1, math.ceil(incoming.count() / BUCKET_ROWS))
    incoming = incoming.withColumn(BUCKET, bucket_of(keys, buckets))
    if not stored:
        if not incoming.isEmpty():
            replace_parts(combine(None, incoming), path, BUCKET, [])
        elif not exists(spark, path):
            combine(None, incoming).write.parquet(path)
        return parts(spark, path, BUCKET)
    touched = [r[0] for r in incoming.select(BUCKET).distinct().collect()]
    if not touched:
        return []
    current = spark.read.parquet(path).where(F.col(BUCKET).isin(touched))
    touched = sorted(f"{BUCKET}={value}" for value in touched)
    replace_parts(combine(current, incoming), path, BUCKET, touched)
    return touched


def merge_into_buckets(batch: DataFrame, path: str, keys: Sequence[str], version: str | None = None,
                       buckets: int | None = None) -> list[str]:
    """Upsert ``batch`` into the table at ``path``, rewriting only buckets that hold a key of it.

    With ``version`` the row with the greatest version wins, so merging a batch
    again or several in any order gives the same rows; without, an incoming row
    replaces the stored one of its key. Nothing is deleted.
    """
    def newest(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
        rows = incoming.withColumn("__incoming", F.lit(1))
        if current is not None:
            rows = rows.unionByName(current.withColumn("__incoming", F.lit(0)))
        order = Window.partitionBy(BUCKET, *keys).orderBy(F.col("__incoming" if version is None else version).desc())
        return (rows.repartition(BUCKET).withColumn("__rank", F.row_number().over(order))
                .where("__rank = 1").drop("__rank", "__incoming"))

    return update_buckets(batch, path, keys, newest, buckets)


def read_buckets(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a bucketed table, without the bucket column."""
    parts(spark, path.rstrip("/"), BUCKET)
    return spark.read.parquet(path).drop(BUCKET)
