"""Top-k and binning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """First ``k`` rows in ``order``; planned as a distributed take-ordered."""
    return df.orderBy(*order).limit(k)


def equal_width_bins(df: DataFrame, value: str, bins: int) -> DataFrame:
    """Add ``bin``, ``bin_start`` and ``bin_end`` over equal-width bins.

    The range is the least and greatest value over all rows (a one-row
    aggregate, broadcast). ``hi`` goes in the last bin; a constant input puts
    every row in bin 1 with zero width.
    """
    bounds = df.agg(F.min(value).cast("double").alias("__lo"),
                    F.max(value).cast("double").alias("__hi"))
    width = (F.col("__hi") - F.col("__lo")) / F.lit(float(bins))
    # Multiplied first: a rounded width would put some edge values one bin low.
    raw = F.floor((F.col(value).cast("double") - F.col("__lo")) * bins / (F.col("__hi") - F.col("__lo"))) + 1
    b = F.when(F.col("__hi") == F.col("__lo"), F.lit(1)).otherwise(
        F.least(raw, F.lit(bins))).cast("int")
    out = (df.crossJoin(F.broadcast(bounds))
             .withColumn("__width", F.when(F.col("__hi") == F.col("__lo"), F.lit(0.0)).otherwise(width))
             .withColumn("bin", b))
    out = (out.withColumn("bin_start", F.col("__lo") + (F.col("bin") - 1) * F.col("__width"))
              .withColumn("bin_end", F.col("bin_start") + F.col("__width")))
    return out.drop("__lo", "__hi", "__width")
