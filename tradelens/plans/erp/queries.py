"""Distributor queries over a folder of source tables.

Each function takes a session and the folder holding the Parquet sources and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelens.plans.erp import forecast, models as m, outlets
from tradelens.plans.erp import reports as r
from tradelens.plans.erp.reconciliation import reconcile_sales
from tradelens.sources.tables import Sources


def _src(spark: SparkSession, base: str) -> Sources:
    return Sources(spark, base)


# --------------------------------------------------------------------------- staging

def stg_sales_orders(spark: SparkSession, base: str) -> DataFrame:
    return m.stg_sales_orders(_src(spark, base).sales_orders)


def stg_sales_items(spark: SparkSession, base: str) -> DataFrame:
    return m.stg_sales_items(_src(spark, base).sales_items)


def stg_materials(spark: SparkSession, base: str) -> DataFrame:
    return m.stg_materials(_src(spark, base).materials)


def stg_customers(spark: SparkSession, base: str) -> DataFrame:
    s = _src(spark, base)
    return m.stg_customers(s.customer, s.nation, s.region)


def stg_distributors(spark: SparkSession, base: str) -> DataFrame:
    return m.stg_distributors(_src(spark, base).distributors)


def stg_ecommerce_orders(spark: SparkSession, base: str) -> DataFrame:
    return m.stg_ecommerce_orders(_src(spark, base).ecommerce_orders)


def stg_inventory_movements(spark: SparkSession, base: str) -> DataFrame:
    return m.stg_inventory_movements(_src(spark, base).inventory_movements)


# --------------------------------------------------------------------------- models and marts

def int_channel_sales(spark: SparkSession, base: str) -> DataFrame:
    s = _src(spark, base)
    return m.int_channel_sales(s.sales_orders, s.ecommerce_orders)


def int_channel_sales_consolidated(spark: SparkSession, base: str) -> DataFrame:
    s = _src(spark, base)
    return m.int_channel_sales(s.sales_orders, s.ecommerce_orders, consolidate=True)


def int_product_margin(spark: SparkSession, base: str) -> DataFrame:
    s = _src(spark, base)
    return m.int_product_margin(s.sales_items, s.materials)


def int_distributor_performance(spark: SparkSession, base: str) -> DataFrame:
    s = _src(spark, base)
    return m.int_distributor_performance(s.sales_orders, s.distributors)


def int_inventory_aging(spark: SparkSession, base: str, as_of: str = m.DEFAULT_AS_OF) -> DataFrame:
    s = _src(spark, base)
    return m.int_inventory_aging(s.inventory_movements, s.materials, as_of)


def mart_executive_summary(spark: SparkSession, base: str) -> DataFrame:
    s = _src(spark, base)
    return m.mart_executive_summary(m.int_channel_sales_exact(s.sales_orders, s.ecommerce_orders))


def mart_brand_performance(spark: SparkSession, base: str) -> DataFrame:
    s = _src(spark, base)
    return m.mart_brand_performance(m.product_margin_exact(s.sales_items, s.materials))


def mart_channel_comparison(spark: SparkSession, base: str) -> DataFrame:
    return m.mart_channel_comparison(int_channel_sales(spark, base))


def mart_distribution_network(spark: SparkSession, base: str) -> DataFrame:
    return m.mart_distribution_network(int_distributor_performance(spark, base))


def mart_inventory_optimization(spark: SparkSession, base: str, as_of: str = m.DEFAULT_AS_OF) -> DataFrame:
    return m.mart_inventory_optimization(int_inventory_aging(spark, base, as_of))


# --------------------------------------------------------------------------- analytics

def channel_sales_mix(spark: SparkSession, base: str) -> DataFrame:
    return m.channel_sales_mix(_src(spark, base).sales_orders)


def brand_margin_analysis(spark: SparkSession, base: str) -> DataFrame:
    s = _src(spark, base)
    return m.brand_margin_analysis(s.sales_items, s.materials)


def regional_performance(spark: SparkSession, base: str) -> DataFrame:
    s = _src(spark, base)
    return m.regional_performance(s.orders, s.customer, s.nation, s.region)


def distributor_scorecard(spark: SparkSession, base: str) -> DataFrame:
    s = _src(spark, base)
    return m.distributor_scorecard(s.sales_orders, s.distributors)


# --------------------------------------------------------------------------- reports

def erp_latest_kpis(spark: SparkSession, base: str) -> DataFrame:
    return r.erp_latest_kpis(mart_executive_summary(spark, base))


def erp_revenue_trend(spark: SparkSession, base: str) -> DataFrame:
    return r.erp_revenue_trend(mart_executive_summary(spark, base))


def erp_region_revenue(spark: SparkSession, base: str) -> DataFrame:
    return r.erp_region_revenue(regional_performance(spark, base))


def erp_brand_share(spark: SparkSession, base: str) -> DataFrame:
    return r.erp_brand_share(mart_brand_performance(spark, base))


def erp_margin_vs_revenue(spark: SparkSession, base: str) -> DataFrame:
    return r.erp_margin_vs_revenue(brand_margin_analysis(spark, base))


def erp_top_distributors(spark: SparkSession, base: str, k: int = 15) -> DataFrame:
    return r.erp_top_distributors(mart_distribution_network(spark, base), k)


def erp_credit_utilization(spark: SparkSession, base: str) -> DataFrame:
    return r.erp_credit_utilization(distributor_scorecard(spark, base))


def erp_channel_trend(spark: SparkSession, base: str) -> DataFrame:
    return r.erp_channel_trend(channel_sales_mix(spark, base))


def erp_channel_share(spark: SparkSession, base: str) -> DataFrame:
    return r.erp_channel_share(mart_channel_comparison(spark, base))


def erp_platform_breakdown(spark: SparkSession, base: str) -> DataFrame:
    return r.erp_platform_breakdown(_src(spark, base).ecommerce_orders)


def erp_dead_stock(spark: SparkSession, base: str) -> DataFrame:
    return r.erp_dead_stock(mart_inventory_optimization(spark, base))


def erp_stock_age_histogram(spark: SparkSession, base: str, bins: int = 20) -> DataFrame:
    return r.erp_stock_age_histogram(mart_inventory_optimization(spark, base), bins)


def erp_plant_stock_value(spark: SparkSession, base: str) -> DataFrame:
    return r.erp_plant_stock_value(mart_inventory_optimization(spark, base))


# --------------------------------------------------------------------------- extensions

def channel_sales_calendar_yoy(spark: SparkSession, base: str) -> DataFrame:
    s = _src(spark, base)
    return m.channel_sales_calendar_yoy(s.sales_orders, s.ecommerce_orders)


def ledger_sales_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    s = _src(spark, base)
    return reconcile_sales(s.sales_orders, s.gl_postings)


def brand_monthly_performance(spark: SparkSession, base: str) -> DataFrame:
    s = _src(spark, base)
    return m.brand_monthly_performance(s.sales_items, s.sales_orders, s.materials)


def channel_brand_mix(spark: SparkSession, base: str) -> DataFrame:
    s = _src(spark, base)
    return m.channel_brand_mix(s.sales_items, s.sales_orders, s.materials)


def distributor_monthly_scorecard(spark: SparkSession, base: str) -> DataFrame:
    s = _src(spark, base)
    return m.distributor_monthly_scorecard(s.sales_items, s.sales_orders)


def top_bottom_performers(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    return r.top_bottom_performers(int_distributor_performance(spark, base), k)


def channel_profitability(spark: SparkSession, base: str) -> DataFrame:
    s = _src(spark, base)
    return m.channel_profitability(s.sales_items, s.sales_orders, s.materials, s.ecommerce_orders)


def inventory_turnover(spark: SparkSession, base: str, by: str = "plant", start: str = "2024-06-11",
                       end: str = "2025-06-10") -> DataFrame:
    s = _src(spark, base)
    return m.inventory_turnover(s.inventory_movements, s.materials, by, start, end)


def erp_reorder_alerts(spark: SparkSession, base: str, as_of: str = m.DEFAULT_AS_OF, days: int = 30,
                       cover: int = 14) -> DataFrame:
    return m.erp_reorder_alerts(_src(spark, base).inventory_movements, as_of, days, cover)


def outlet_coverage(spark: SparkSession, base: str) -> DataFrame:
    s = _src(spark, base)
    return m.outlet_coverage(s.sales_orders, s.distributors)


def launch_impact(spark: SparkSession, base: str, days: int = 90) -> DataFrame:
    s = _src(spark, base)
    return m.launch_impact(s.sales_items, s.sales_orders, s.materials, days)


def outlet_penetration_monthly(spark: SparkSession, base: str) -> DataFrame:
    s = _src(spark, base)
    return outlets.outlet_penetration_monthly(s.customers, s.sales_orders)


def brand_demand_forecast(spark: SparkSession, base: str) -> DataFrame:
    s = _src(spark, base)
    return forecast.forecast_demand(forecast.daily_quantities(s.sales_items, s.sales_orders, s.materials))
