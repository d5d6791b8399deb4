"""Window operators: growth on earlier rows, running totals, ranks, shares.

All of them run on aggregated rows (one per month, product, brand, ...), so
their window partitions are bounded by dimension sizes, not by fact volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.numeric import exact_ratio


def _order(cols: Sequence) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def growth_on_row(measure: str, partition: Sequence[str], order: Sequence, back: int = 1,
                  digits: int = 2) -> Column:
    """Percent change on the row ``back`` rows earlier in the partition.

    Counts rows, not calendar periods: a missing month shifts the comparison.
    """
    w = Window.partitionBy(*partition).orderBy(*_order(order))
    prev = F.lag(F.col(measure), back).over(w)
    return exact_ratio(F.col(measure) - prev, prev, 100, digits)


def value_on_period(measure: str, partition: Sequence[str], month_col: str, back: int = 1) -> Column:
    """The measure exactly ``back`` calendar months earlier, NULL if that month has no row.

    A month index turns the calendar distance into a ``RANGE`` frame.
    """
    idx = F.year(month_col) * 12 + F.month(month_col)
    w = Window.partitionBy(*partition).orderBy(idx).rangeBetween(-back, -back)
    return F.first(F.col(measure)).over(w)


def growth_on_period(measure: str, partition: Sequence[str], month_col: str, back: int = 1,
                     digits: int = 2) -> Column:
    """Percent change on the row exactly ``back`` calendar months earlier.

    A gap month yields NULL instead of an older comparison.
    """
    prev = value_on_period(measure, partition, month_col, back)
    return exact_ratio(F.col(measure) - prev, prev, 100, digits)


def running_total(measure: str, partition: Sequence[str], order: Sequence) -> Column:
    w = (Window.partitionBy(*partition).orderBy(*_order(order))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return F.sum(measure).over(w)


def dense_rank_desc(measure: str, partition: Sequence[str] = ()) -> Column:
    w = Window.partitionBy(*partition).orderBy(F.col(measure).desc())
    return F.dense_rank().over(w)


def share_of_total(df: DataFrame, measure: str, out: str, digits: int = 2) -> DataFrame:
    """Add ``out`` = 100 x measure / grand total (exact rounding).

    The total is a window over the rows themselves, so their sources are read once.
    """
    total = F.sum(measure).over(Window.partitionBy())
    return df.withColumn(out, exact_ratio(F.col(measure), total, 100, digits))


def share_of_group(measure: str, partition: Sequence[str], digits: int | None = 2) -> Column:
    """100 x measure / the sum of its partition; unrounded when ``digits`` is None."""
    total = F.sum(measure).over(Window.partitionBy(*partition))
    if digits is None:
        d = total.cast("double")
        return F.when(d == 0, F.lit(None).cast("double")).otherwise(
            F.col(measure).cast("double") * 100.0 / d)
    return exact_ratio(F.col(measure), total, 100, digits)
