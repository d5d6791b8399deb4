"""Source tables stored as one Parquet dataset per table under a base folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

# Restaurant-chain sources.
RETAIL_TABLES = ("branches", "products", "ingredients", "pos_orders", "order_items", "inventory")
# Distributor sources.
ERP_TABLES = ("distributors", "materials", "sales_orders", "sales_items",
              "inventory_movements", "ecommerce_orders")
# The distributor's posted ledger.
LEDGER_TABLES = ("gl_postings",)
# Shared star-schema tables used as stand-in outlets and sales.
SHARED_TABLES = ("customer", "nation", "region", "orders")
# Outlets of the distributor.
OUTLET_TABLES = ("customers",)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one source table; filters and projections reach the Parquet scan."""
    return spark.read.parquet(table_path(base, name))


class Sources:
    """Lazy accessors for the source tables under ``base``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in RETAIL_TABLES or name in ERP_TABLES + LEDGER_TABLES + OUTLET_TABLES or name in SHARED_TABLES:
            return self.table(name)
        raise AttributeError(name)

    @cached_property
    def names(self) -> tuple[str, ...]:
        return RETAIL_TABLES + ERP_TABLES
