"""Shared steps: stored intermediate tables, hash folds and bounded samples."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.llm.textarrays import FILTER_BITS
from tradelens.session import new_work_dir

#: Characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_GAP = "[\\x20\\x09-\\x0D]+"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back.

    This cuts the lineage, survives lost executors, and gives the planner the
    table's true size, so it broadcasts only what is measured to be small.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spare(df: DataFrame, *names: str) -> list[str]:
    """``names`` behind as many underscores as it takes for no column of ``df`` to begin like them."""
    mark = "_"
    while any(c.startswith(mark) for c in df.columns):
        mark += "_"
    return [mark + name for name in names]


def own_columns(df: DataFrame) -> list[Column]:
    """The columns that ``df`` has now, to pick from a wider table; names may hold dots."""
    return [F.col("`" + c.replace("`", "``") + "`") for c in df.columns]


def fold(doc_id: Column, folds: int) -> Column:
    """crc32 of the id as text, modulo ``folds``; a null id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % folds


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only, leaving every other character as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sample_ids(rows: DataFrame, key: str, size: int, per: str | None = None) -> DataFrame:
    """At most ``size`` values of ``key``, or ``size`` for each value of ``per``.

    The choice follows a hash of the key: it is the same on every run and does
    not depend on row order or on the partitioning.
    """
    order = [F.xxhash64(F.col(key), F.lit("sample")), F.col(key)]
    if per is None:
        return rows.select(key).orderBy(*order).limit(size)
    ranked = rows.select(key, per).withColumn(
        "_rank", F.row_number().over(Window.partitionBy(per).orderBy(*order)))
    return ranked.where(F.col("_rank") <= size).select(key)


def membership(values: DataFrame) -> np.ndarray:
    """Fixed-size filter of the values of a long column, for ``textarrays.in_filter``."""
    slot = f"({values.columns[0]} & {(1 << FILTER_BITS) - 1})"
    words = (values.groupBy(F.expr(f"{slot} >> 5").alias("word"))
             .agg(F.expr(f"bit_or(shiftleft(1L, cast({slot} & 31 AS int)))").alias("bits")).toArrow())
    out = np.zeros(1 << FILTER_BITS - 5, np.uint32)
    out[words["word"].to_numpy()] = words["bits"].to_numpy().astype(np.uint32)
    return out


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
