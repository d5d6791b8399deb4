"""Reduce landed extracts to current rows.

Extracts can repeat rows, arrive late or land more than once. Two reductions
cover every table:

* ``distinct_rows``: copies are identical, so a hash ``distinct`` removes them.
  It aggregates map-side before the shuffle, so repeated rows never cross the
  network twice.
* ``latest_per_key``: a row per key with the greatest version column. Written
  as ``row_number() ... = 1``, which Spark plans with a partial per-key limit
  before the shuffle, so each key ships at most one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame) -> DataFrame:
    return df.distinct()


def one_row_per_key(df: DataFrame, *keys: str) -> DataFrame:
    """One of the copies of each key, for tables whose rows with equal keys are copies.

    Only the keys and the columns that are used later are read and shuffled.
    Meant for numeric columns, which Spark keeps in a hash aggregate.
    """
    return df.dropDuplicates(list(keys))


def latest_per_key(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """The row with the greatest ``version`` per ``keys``.

    Rows equal in keys and version must be identical, so ties are harmless.
    NULL keys form one group, as in ``GROUP BY``.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc())
    return (df.withColumn("__rn", F.row_number().over(w))
              .where(F.col("__rn") == 1)
              .drop("__rn"))


def latest_as_of(df: DataFrame, keys: Sequence[str], version: str, as_of) -> DataFrame:
    """``latest_per_key`` over the rows whose version is at or before ``as_of``."""
    bound = F.lit(as_of).cast(df.schema[version].dataType)
    return latest_per_key(df.where(F.col(version) <= bound), keys, version)
