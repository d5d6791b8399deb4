"""Stored monthly tables brought up to date by rebuilding only the months that new landings change."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.calendar import month_start
from tradelens.plans.erp.models import channel_profitability
from tradelens.sources.parts import parts, replace_parts

MONTH = "sales_month"


def with_keys_of(rows: DataFrame, chosen: DataFrame, key: str) -> DataFrame:
    """All ``rows``, hence all landings, whose ``key`` occurs in ``chosen``."""
    return rows.join(chosen.select(key).distinct(), key, "left_semi")


def touched_months(sales_orders: DataFrame, sales_items: DataFrame, ecommerce_orders: DataFrame, since: str) -> list:
    """Months that rows landed at or after ``since`` may change.

    Those are the months of every landing of their orders, so that an order
    whose date moved, or a line that lost its order, leaves its old month too.
    """
    new = lambda rows: rows.where(F.col("loaded_at") >= F.lit(since).cast("timestamp_ntz"))
    month = month_start("order_date").alias(MONTH)
    lines = with_keys_of(sales_items.select("item_id", "order_id"), new(sales_items), "item_id")
    changed = new(sales_orders).select("order_id").union(lines.select("order_id"))
    months = [with_keys_of(sales_orders, changed, "order_id").select(month),
              with_keys_of(ecommerce_orders, new(ecommerce_orders), "ecom_order_id").select(month)]
    return sorted(r[0] for r in reduce(DataFrame.union, months).distinct().collect())


def build_profitability(sources: dict[str, DataFrame], path: str) -> None:
    """Store ``channel_profitability`` by month at ``path``."""
    rows = channel_profitability(*(sources[t] for t in ("sales_items", "sales_orders", "materials", "ecommerce_orders")))
    replace_parts(rows.repartition(MONTH), path, MONTH, parts(rows.sparkSession, path, MONTH))


def refresh_profitability(sources: dict[str, DataFrame], path: str, since: str) -> list:
    """Rebuild the months of the table at ``path`` that rows landed at or after ``since`` change; returns them.

    Only orders that were ever dated in these months are read further than
    their date, with all their landings. Without new rows nothing is written.
    """
    orders, items, market = (sources[t] for t in ("sales_orders", "sales_items", "ecommerce_orders"))
    months = touched_months(orders, items, market, since)
    if not months:
        return []
    dated = month_start("order_date").isin(months)
    dated_orders = with_keys_of(orders, orders.where(dated), "order_id")
    lines = with_keys_of(items, with_keys_of(items, dated_orders, "order_id"), "item_id")
    rows = channel_profitability(lines, dated_orders, sources["materials"], with_keys_of(market, market.where(dated), "ecom_order_id"))
    replace_parts(rows.where(F.col(MONTH).isin(months)).repartition(MONTH), path, MONTH, [f"{MONTH}={m}" for m in months])
    return months


def read_profitability(spark: SparkSession, path: str) -> DataFrame:
    """The stored table, in the column order of ``channel_profitability``."""
    parts(spark, path, MONTH)
    rows = spark.read.parquet(path)
    return rows.select(MONTH, *(c for c in rows.columns if c != MONTH))
