"""Data-check queries over a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelens.plans.quality import checks
from tradelens.sources.tables import ERP_TABLES, RETAIL_TABLES, Sources


def _tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    s = Sources(spark, base)
    return {name: s.table(name) for name in RETAIL_TABLES + ERP_TABLES}


def key_uniqueness_check(spark: SparkSession, base: str) -> DataFrame:
    return checks.key_uniqueness(_tables(spark, base))


def required_value_check(spark: SparkSession, base: str, rows_of: str | None = None) -> DataFrame:
    """Missing values per required column, or the rows of table ``rows_of`` that miss any."""
    tables = _tables(spark, base)
    if rows_of is not None:
        return checks.rows_missing(tables[rows_of], checks.REQUIRED_COLUMNS[rows_of])
    return checks.required_values(tables)


def reference_integrity_check(spark: SparkSession, base: str) -> DataFrame:
    return checks.reference_integrity(_tables(spark, base))


def row_count_check(spark: SparkSession, base: str) -> DataFrame:
    return checks.row_counts(_tables(spark, base))
