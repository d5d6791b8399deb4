"""Restaurant queries over a folder of source tables.

Each function takes a session and the folder holding the Parquet sources and
returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelens.plans.retail import models as m
from tradelens.plans.retail import reports as r
from tradelens.sources.tables import Sources


def _src(spark: SparkSession, base: str) -> Sources:
    return Sources(spark, base)


# --------------------------------------------------------------------------- staging

def stg_orders(spark: SparkSession, base: str) -> DataFrame:
    return m.stg_orders(_src(spark, base).pos_orders)


def stg_order_items(spark: SparkSession, base: str) -> DataFrame:
    s = _src(spark, base)
    return m.stg_order_items(s.order_items, s.products)


def stg_products(spark: SparkSession, base: str) -> DataFrame:
    return m.stg_products(_src(spark, base).products)


def stg_inventory(spark: SparkSession, base: str, as_of: str = m.DEFAULT_AS_OF) -> DataFrame:
    s = _src(spark, base)
    return m.stg_inventory(s.inventory, s.ingredients, as_of)


# --------------------------------------------------------------------------- models

def int_daily_sales(spark: SparkSession, base: str) -> DataFrame:
    s = _src(spark, base)
    return m.int_daily_sales(s.pos_orders, s.branches)


def mart_revenue_summary(spark: SparkSession, base: str) -> DataFrame:
    return m.mart_revenue_summary(int_daily_sales(spark, base))


def mart_revenue_summary_calendar(spark: SparkSession, base: str) -> DataFrame:
    return m.mart_revenue_summary(int_daily_sales(spark, base), calendar=True)


def int_product_performance(spark: SparkSession, base: str) -> DataFrame:
    s = _src(spark, base)
    return m.int_product_performance(s.order_items, s.products)


def mart_menu_analytics(spark: SparkSession, base: str) -> DataFrame:
    return m.mart_menu_analytics(int_product_performance(spark, base))


def mart_inventory_forecast(spark: SparkSession, base: str, days: int = 180, fallback: str = "1.5",
                            reorder_days: int = 3, as_of: str = m.DEFAULT_AS_OF,
                            recipe_rows=None) -> DataFrame:
    s = _src(spark, base)
    return m.mart_inventory_forecast(
        s.inventory, s.ingredients, s.branches, s.pos_orders, s.order_items,
        m.recipe_frame(spark, recipe_rows), days=days, fallback=fallback,
        reorder_days=reorder_days, as_of=as_of)


# --------------------------------------------------------------------------- analytics

def daily_revenue(spark: SparkSession, base: str) -> DataFrame:
    s = _src(spark, base)
    return m.daily_revenue(s.pos_orders, s.branches)


def menu_popularity(spark: SparkSession, base: str) -> DataFrame:
    s = _src(spark, base)
    return m.menu_popularity(s.order_items, s.products)


def peak_hours(spark: SparkSession, base: str) -> DataFrame:
    s = _src(spark, base)
    return m.peak_hours(s.pos_orders, s.branches)


def branch_comparison(spark: SparkSession, base: str) -> DataFrame:
    s = _src(spark, base)
    return m.branch_comparison(s.pos_orders, s.branches)


# --------------------------------------------------------------------------- reports

def retail_kpis(spark: SparkSession, base: str) -> DataFrame:
    return r.retail_kpis(mart_revenue_summary(spark, base))


def retail_recent_months(spark: SparkSession, base: str, k: int = 6) -> DataFrame:
    return r.retail_recent_months(mart_revenue_summary(spark, base), k)


def retail_monthly_trend(spark: SparkSession, base: str) -> DataFrame:
    return r.retail_monthly_trend(mart_revenue_summary(spark, base))


def retail_branch_contribution(spark: SparkSession, base: str) -> DataFrame:
    return r.retail_branch_contribution(daily_revenue(spark, base))


def retail_daily_trend(spark: SparkSession, base: str, branch: str | None = None) -> DataFrame:
    return r.retail_daily_trend(daily_revenue(spark, base), branch)


def retail_payment_mix(spark: SparkSession, base: str, branch: str | None = None) -> DataFrame:
    s = _src(spark, base)
    return r.retail_payment_mix(s.pos_orders, s.branches, branch)


def retail_hourly_orders(spark: SparkSession, base: str, branch: str | None = None) -> DataFrame:
    return r.retail_hourly_orders(peak_hours(spark, base), branch)


def retail_top_products(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return r.retail_top_products(mart_menu_analytics(spark, base), k)


def retail_category_mix(spark: SparkSession, base: str) -> DataFrame:
    return r.retail_category_mix(mart_menu_analytics(spark, base))


def retail_reorder_alerts(spark: SparkSession, base: str) -> DataFrame:
    return r.retail_reorder_alerts(mart_inventory_forecast(spark, base))


def retail_branch_stock(spark: SparkSession, base: str) -> DataFrame:
    return r.retail_branch_stock(mart_inventory_forecast(spark, base))


def filter_option_lists(spark: SparkSession, base: str) -> DataFrame:
    return r.filter_option_lists(daily_revenue(spark, base), mart_inventory_forecast(spark, base))


# --------------------------------------------------------------------------- extensions

def sales_heatmap(spark: SparkSession, base: str, start: str | None = None, end: str | None = None,
                  branch_id: int | None = None, payment_type: str | None = None) -> DataFrame:
    return m.sales_heatmap(_src(spark, base).pos_orders, start, end, branch_id, payment_type)


def top_sales_days(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    return m.top_sales_days(int_daily_sales(spark, base), k)


def product_category_ranking(spark: SparkSession, base: str) -> DataFrame:
    return m.product_category_ranking(int_product_performance(spark, base))


def supplier_summary(spark: SparkSession, base: str) -> DataFrame:
    s = _src(spark, base)
    return m.supplier_summary(s.ingredients, s.inventory)
