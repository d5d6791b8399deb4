"""Exposing models: temporary views, catalog tables and parameterised SQL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tradelens.sources.files import extract_table


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a model under ``name`` without storing it (a lazy view)."""
    df.createOrReplaceTempView(name)
    return df


def register_folder(spark: SparkSession, path: str, columns: Sequence[str], namespace: str, name: str) -> None:
    """Make ``columns`` of the Parquet table at ``path`` available as ``namespace.name``.

    A view reads the files that are there when it is queried, so a later load
    needs no refresh.
    """
    columns = ", ".join(f"`{c}`" for c in columns)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
    spark.sql(f"CREATE OR REPLACE VIEW `{namespace}`.`{name}` AS SELECT {columns} FROM parquet.`{path}`")


def query_sql(spark: SparkSession, sql: str, args: dict | None = None) -> DataFrame:
    """Ad hoc SQL over registered tables with named parameters (``:name``)."""
    return spark.sql(sql, args=args or {})


def extract_tables(spark: SparkSession, url: str, tables: dict[str, str | None], **options) -> dict[str, DataFrame]:
    """Extract several database tables; ``tables`` maps a name to its key-range column."""
    return {name: extract_table(spark, url, name, partition_column=col, **options) for name, col in tables.items()}
