"""Column-generic DataFrame building blocks used by the models.

Each is a small function over any DataFrame, so new models compose them with
``DataFrame.transform`` instead of repeating expressions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast landed values to the declared types; fractional text rounds before an integer cast."""
    out = []
    for f in schema.fields:
        c = F.col(f.name)
        if f.dataType.typeName() in ("integer", "long", "short"):
            c = F.round(c.cast("decimal(38,6)"), 0)
        out.append(c.cast(f.dataType).alias(f.name))
    return df.select(*out)


def filter_optional(df: DataFrame, col: str, value=None) -> DataFrame:
    """Equality filter that keeps every row when ``value`` is None."""
    return df if value is None else df.where(F.col(col) == F.lit(value))


def filter_exclude(df: DataFrame, col: str, value) -> DataFrame:
    """Drop one exact value; NULLs are dropped too, as SQL ``<>`` does."""
    return df.where(F.col(col).isNotNull() & (F.col(col) != F.lit(value)))


def bucketize(col, edges: Sequence, labels: Sequence[str], upper_inclusive: bool = True,
              default: str | None = None) -> Column:
    """Ordered bands: ``labels[i]`` for values up to ``edges[i]`` (or from, when not
    upper-inclusive); NULL and values past the last edge take ``default``."""
    c = _col(col)
    pairs = list(zip(edges, labels))
    if not upper_inclusive:
        pairs = list(reversed(pairs))
    expr = None
    for edge, label in pairs:
        cond = c <= F.lit(edge) if upper_inclusive else c >= F.lit(edge)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def join_left_default(left: DataFrame, right: DataFrame, keys: Sequence[str],
                      defaults: Mapping[str, object]) -> DataFrame:
    """Composite-key left join; missing right-side values take a default."""
    j = left.join(right, list(keys), "left")
    return j.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def join_latest_event(df: DataFrame, events: DataFrame, keys: Sequence[str], ts: str, cond: Column,
                      out: str) -> DataFrame:
    """Latest ``ts`` per key among events meeting ``cond`` (NULL when none), joined on."""
    latest = events.groupBy(*keys).agg(F.max(F.when(cond, F.col(ts))).alias(out))
    return df.join(latest, list(keys), "left")


def conditional_sum(cond: Column, value) -> Column:
    """Sum over matching rows, 0 when none match."""
    return F.sum(F.when(cond, _col(value)).otherwise(F.lit(0)))


def signed_balance(inflow: Column, qty) -> Column:
    """Inflows minus every other movement."""
    q = _col(qty)
    return F.sum(F.when(inflow, q).otherwise(-q))


def with_grand_total(df: DataFrame, measure: str, out: str) -> DataFrame:
    """Attach the one-row grand total of ``measure`` (broadcast) to every row."""
    return df.crossJoin(F.broadcast(df.agg(F.sum(measure).alias(out))))


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Concatenate by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*cols).where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])).distinct()


def top_bottom(df: DataFrame, measure: str, tiebreak: str, k: int) -> DataFrame:
    """The k largest and k smallest rows by ``measure``, tagged 'top' and 'bottom'."""
    from pyspark.sql import Window
    top = df.orderBy(F.col(measure).desc(), F.col(tiebreak).asc()).limit(k)
    bottom = df.orderBy(F.col(measure).asc(), F.col(tiebreak).asc()).limit(k)
    wt = Window.orderBy(F.col(measure).desc(), F.col(tiebreak).asc())
    wb = Window.orderBy(F.col(measure).asc(), F.col(tiebreak).asc())
    return union_all([
        top.select(F.lit("top").alias("position"), F.row_number().over(wt).alias("place"), *df.columns),
        bottom.select(F.lit("bottom").alias("position"), F.row_number().over(wb).alias("place"), *df.columns)])
