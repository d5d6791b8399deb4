"""Data checks on source tables.

Parquet enforces no keys or constraints, so the source database's declared
keys, required columns and foreign keys are checked here. Every check is a
distributed aggregation that returns the offending values (or counts); no
table is brought to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Declared primary key of each source table.
DECLARED_KEYS = {
    "branches": "branch_id", "products": "product_id", "ingredients": "ingredient_id",
    "pos_orders": "order_id", "order_items": "item_id", "inventory": "inventory_id",
    "distributors": "distributor_id", "materials": "material_id", "sales_orders": "order_id",
    "sales_items": "item_id", "inventory_movements": "movement_id", "ecommerce_orders": "ecom_order_id",
}

# Columns that must hold a value, per source table.
REQUIRED_COLUMNS = {
    "branches": ["branch_id", "branch_name"],
    "products": ["product_id", "product_name", "category", "price"],
    "ingredients": ["ingredient_id", "ingredient_name", "unit"],
    "pos_orders": ["order_id", "order_date", "payment_type", "total_amount"],
    "order_items": ["item_id", "quantity", "unit_price", "subtotal"],
    "inventory": ["inventory_id", "quantity", "unit"],
    "distributors": ["distributor_id", "distributor_name"],
    "materials": ["material_id", "material_name", "brand", "category", "unit_price", "cost_price"],
    "sales_orders": ["order_id", "order_date", "sales_org", "net_value"],
    "sales_items": ["item_id", "quantity", "unit_price", "net_value"],
    "inventory_movements": ["movement_id", "plant", "movement_type", "quantity", "posting_date"],
    "ecommerce_orders": ["ecom_order_id", "platform", "order_date", "quantity", "revenue"],
}

# Foreign keys: (child table, child column, parent table, parent column).
DECLARED_RELATIONS = [
    ("pos_orders", "branch_id", "branches", "branch_id"),
    ("inventory", "branch_id", "branches", "branch_id"),
    ("order_items", "order_id", "pos_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("inventory", "ingredient_id", "ingredients", "ingredient_id"),
    ("sales_orders", "distributor_id", "distributors", "distributor_id"),
    ("sales_items", "order_id", "sales_orders", "order_id"),
    ("sales_items", "material_id", "materials", "material_id"),
    ("inventory_movements", "material_id", "materials", "material_id"),
    ("ecommerce_orders", "product_sku", "materials", "material_id"),
]


def _as_text(c):
    return F.col(c).cast("string")


#: Rows whose keys one task compares.
TASK_ROWS = 1 << 19


def dealt_by_key(df: DataFrame, key: str) -> DataFrame:
    """The ``key`` column, with equal values in one task and about ``TASK_ROWS`` rows in each.

    Spark sizes tasks by compressed bytes. Ids in order compress so well that a
    task would hold many millions of them.
    """
    keys = df.select(key)
    return keys.repartition(max(1, math.ceil(keys.count() / TASK_ROWS)), key)


def check_unique(df: DataFrame, table: str, key: str) -> DataFrame:
    """Non-NULL key values that occur more than once (hash aggregate)."""
    dup = (dealt_by_key(df.where(F.col(key).isNotNull()), key).groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
             .where(F.col("occurrences") > 1))
    return dup.select(F.lit(table).alias("table_name"), F.lit(key).alias("key_column"),
                      _as_text(key).alias("key_value"), "occurrences")


def key_uniqueness(tables: Mapping[str, DataFrame], keys: Mapping[str, str] = DECLARED_KEYS) -> DataFrame:
    parts = [check_unique(tables[t], t, k) for t, k in keys.items()]
    return reduce(DataFrame.unionByName, parts)


def rows_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The offending rows: those with a NULL in any of ``cols``."""
    cond = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    return df.where(cond)


def null_counts(df: DataFrame, table: str, cols: Sequence[str]) -> DataFrame:
    """One scan per table: NULL counts of every required column, as rows."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stack = ", ".join(f"'{c}', `{c}`" for c in cols)
    return wide.select(F.lit(table).alias("table_name"),
                       F.expr(f"stack({len(cols)}, {stack}) as (column_name, null_rows)"))


def required_values(tables: Mapping[str, DataFrame],
                    required: Mapping[str, Sequence[str]] = REQUIRED_COLUMNS) -> DataFrame:
    parts = [null_counts(tables[t], t, cols) for t, cols in required.items()]
    return reduce(DataFrame.unionByName, parts)


def check_references(child: DataFrame, child_table: str, child_col: str,
                     parent: DataFrame, parent_col: str) -> DataFrame:
    """Non-NULL child values with no parent row, counted per value.

    The child is aggregated per value first, so the anti-join shuffles one
    row per distinct value rather than every child row.
    """
    counts = (child.where(F.col(child_col).isNotNull()).groupBy(child_col)
                   .agg(F.count(F.lit(1)).alias("child_rows")))
    parents = parent.select(F.col(parent_col).alias("__parent")).where(F.col("__parent").isNotNull())
    orphans = counts.join(parents, F.col(child_col) == F.col("__parent"), "left_anti")
    return orphans.select(F.lit(child_table).alias("child_table"), F.lit(child_col).alias("child_column"),
                          _as_text(child_col).alias("value"), "child_rows")


def reference_integrity(tables: Mapping[str, DataFrame], relations=DECLARED_RELATIONS) -> DataFrame:
    parts = [check_references(tables[c], c, cc, tables[p], pc) for c, cc, p, pc in relations]
    return reduce(DataFrame.unionByName, parts)


def row_counts(tables: Mapping[str, DataFrame], keys: Mapping[str, str] = DECLARED_KEYS) -> DataFrame:
    """Rows as landed and distinct non-NULL keys (current rows) per table."""
    parts = [tables[t].agg(F.count(F.lit(1)).alias("landed_rows"),
                           F.count_distinct(F.col(k)).alias("current_rows"))
                      .select(F.lit(t).alias("table_name"), "landed_rows", "current_rows")
             for t, k in keys.items()]
    return reduce(DataFrame.unionByName, parts)
