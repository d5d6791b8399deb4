"""Load modes: replace, keyed merge (upsert), cursor extract, schema-evolving append.

Plain Parquet has no transactions, so a new table is written beside the old one
and changes places with it by renaming once it is complete. A failed write
leaves the old table as it was. One earlier version stays beside the table, in
``<table>.__previous``; the next write goes there.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tradelens.operators.dedupe import latest_per_key
from tradelens.sources.storage import exists, settle, swap

# First cursor value when nothing has been loaded yet.
INITIAL_MARK = "2010-01-01 00:00:00"


def dedupe_batch(batch: DataFrame, keys: Sequence[str], version: str | None) -> DataFrame:
    return batch.distinct() if version is None else latest_per_key(batch, keys, version)


def merge_upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                 version: str | None = None) -> DataFrame:
    """Upsert ``batch`` into ``target`` by ``keys``; nothing is deleted.

    Without ``version`` an incoming row replaces the target row of its key.
    With ``version`` the row with the greater version wins, so a late, older
    update never overwrites a newer one and re-applying a batch is a no-op.
    """
    b = dedupe_batch(batch, keys, version).select(*target.columns)
    if version is None:
        incoming = b.select(*[F.col(k).alias(f"__k_{k}") for k in keys])
        cond = [target[k].eqNullSafe(incoming[f"__k_{k}"]) for k in keys]
        kept = target.join(incoming, cond, "left_anti")
        return kept.unionByName(b)
    return latest_per_key(target.unionByName(b), keys, version)


def write_replacing(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Replace the Parquet table at ``path`` with ``df``.

    ``df`` may read ``path`` itself. It is written once, over the version
    before the last, and changes places with the table when the write has
    succeeded. So there are never more than two versions.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    places = f"{path}.__previous", path, f"{path}.__moving"
    settle(spark, *places)
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(places[0])
    swap(spark, *places)
    spark.catalog.refreshByPath(path)
    return path


def load_replace(df: DataFrame, path: str) -> str:
    """Replace a dimension table wholesale."""
    return write_replacing(df, path)


def load_merge(spark: SparkSession, batch: DataFrame, path: str, keys: Sequence[str],
               version: str | None = None) -> DataFrame:
    """Merge ``batch`` into the table at ``path`` (created when absent) and return it."""
    if exists(spark, path):
        merged = merge_upsert(spark.read.parquet(path), batch, keys, version)
    else:
        merged = dedupe_batch(batch, keys, version)
    write_replacing(merged, path)
    return spark.read.parquet(path)


def loaded_mark(spark: SparkSession, path: str, cursor: str, initial: str = INITIAL_MARK):
    """The greatest cursor value already loaded at ``path``, or ``initial``.

    A one-row aggregate; Parquet statistics make it cheap.
    """
    if not exists(spark, path):
        return datetime.fromisoformat(initial)
    value = spark.read.parquet(path).agg(F.max(cursor)).first()[0]
    return datetime.fromisoformat(initial) if value is None else value


def extract_after_cursor(source: DataFrame, cursor: str, mark,
                         lookback: timedelta | None = None) -> DataFrame:
    """Rows strictly after ``mark``; with a look-back, rows at or after mark - lookback.

    The literal comparison is pushed into the Parquet or JDBC scan.
    """
    if isinstance(mark, str):
        mark = datetime.fromisoformat(mark)
    ctype = source.schema[cursor].dataType.simpleString()
    if lookback:
        bound = F.lit((mark - lookback).isoformat(sep=" ")).cast(ctype)
        return source.where(F.col(cursor) >= bound)
    return source.where(F.col(cursor) > F.lit(mark.isoformat(sep=" ")).cast(ctype))


def observe_mark(extracted: DataFrame, cursor: str, previous: datetime | str, report: Observation | str) -> DataFrame:
    """``extracted``, which also reports ``mark`` when it runs, without a second pass.

    The mark is the greatest cursor value, or ``previous`` if no row has a
    greater one. An ``Observation`` gives it through ``get``; under a name, it
    goes to the session's query listeners.
    """
    before = F.lit(str(previous)).cast(extracted.schema[cursor].dataType)
    return extracted.observe(report, F.greatest(F.max(cursor), before).alias("mark"))


def append_evolving(batch: DataFrame, path: str) -> DataFrame:
    """Append ``batch`` to the Parquet table at ``path``, widening its schema.

    New columns are added by Parquet schema merging on read; older files
    read NULL in them. The result keeps ``batch``'s column order.
    """
    spark = batch.sparkSession
    batch.write.mode("append").parquet(path)
    merged = spark.read.option("mergeSchema", "true").parquet(path)
    extra = [c for c in merged.columns if c not in batch.columns]
    return merged.select(*batch.columns, *extra)
