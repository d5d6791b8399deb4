"""Distributor report queries: the data behind each dashboard panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tradelens.functions.calendar import month_label_short
from tradelens.operators.ranking import equal_width_bins
from tradelens.operators.relational import top_bottom
from tradelens.operators.windows import share_of_total
from tradelens.plans.erp.models import current_ecommerce_orders

# Decimal that holds a double revenue exactly enough to re-add it to 2 places.
_CENTS = DecimalType(38, 2)


def erp_latest_kpis(summary: DataFrame) -> DataFrame:
    return (summary.orderBy(F.col("sales_month").desc()).limit(1)
                   .select("sales_month", "total_revenue", "total_orders",
                           "ecommerce_share_pct", "mom_growth_pct"))


def erp_revenue_trend(summary: DataFrame) -> DataFrame:
    return (summary.select(month_label_short("sales_month").alias("month_label"), "sales_month",
                           "total_revenue", "ecommerce_revenue")
                   .orderBy("sales_month"))


def erp_region_revenue(regional: DataFrame) -> DataFrame:
    return regional.groupBy("region").agg(
        F.sum(F.col("total_revenue").cast(_CENTS)).cast("double").alias("revenue"))


def _share(df: DataFrame, key: str, measure: str) -> DataFrame:
    """Sum a double money column per ``key`` and add its exact rounded share."""
    agg = df.groupBy(key).agg(F.sum(F.col(measure).cast(_CENTS)).cast(_CENTS).alias("revenue"))
    s = share_of_total(agg, "revenue", "revenue_share_pct")
    return s.select(key, F.col("revenue").cast("double").alias("revenue"), "revenue_share_pct")


def erp_brand_share(brand_perf: DataFrame) -> DataFrame:
    return _share(brand_perf, "brand", "total_revenue")


def erp_margin_vs_revenue(brand_margin: DataFrame) -> DataFrame:
    return brand_margin.groupBy("brand", "category").agg(
        F.sum(F.col("gross_revenue").cast(_CENTS)).cast("double").alias("revenue"),
        F.avg("gross_margin_pct").alias("margin"))


def erp_top_distributors(network: DataFrame, k: int = 15) -> DataFrame:
    top = network.orderBy(F.col("total_revenue").desc(), F.col("distributor_id").asc_nulls_last()).limit(k)
    return top.select("distributor_id", "distributor_name", "region", "total_revenue",
                      "sales_rank_in_region")


def erp_credit_utilization(scorecard: DataFrame) -> DataFrame:
    return scorecard.select("distributor_id", "distributor_name", "region", "credit_limit",
                            "total_revenue", "credit_utilization_pct")


def erp_channel_trend(mix: DataFrame) -> DataFrame:
    return (mix.select(month_label_short("sales_month").alias("month_label"), "sales_month",
                       "distribution_channel", "monthly_revenue", "order_count")
               .orderBy(F.col("sales_month").asc(), F.col("distribution_channel").asc_nulls_last()))


def erp_channel_share(comparison: DataFrame) -> DataFrame:
    return _share(comparison, "channel", "monthly_revenue")


def erp_platform_breakdown(ecommerce_orders: DataFrame) -> DataFrame:
    c = current_ecommerce_orders(ecommerce_orders)
    return c.groupBy("platform").agg(
        F.sum("revenue").cast("double").alias("total_revenue"),
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("platform_fee").cast("double").alias("total_fee"))


def erp_dead_stock(optimization: DataFrame) -> DataFrame:
    every = Window.partitionBy()
    dead = optimization.where(F.col("dead_stock_flag")).withColumns({
        "dead_stock_count": F.count(F.lit(1)).over(every),
        "dead_stock_value": F.sum(F.col("inventory_value").cast(_CENTS)).over(every).cast("double")})
    return dead.select(
        "material_id", "material_name", "plant", "current_quantity", "inventory_value",
        "stock_age_days", "dead_stock_count", "dead_stock_value")


def erp_stock_age_histogram(optimization: DataFrame, bins: int = 20) -> DataFrame:
    b = equal_width_bins(optimization, "stock_age_days", bins)
    return (b.groupBy("bin", "bin_start", "bin_end", "plant")
             .agg(F.count(F.lit(1)).alias("row_count")))


def erp_plant_stock_value(optimization: DataFrame) -> DataFrame:
    return optimization.groupBy("plant").agg(
        F.sum(F.col("inventory_value").cast(_CENTS)).cast("double").alias("inventory_value"))


def top_bottom_performers(perf: DataFrame, k: int = 5) -> DataFrame:
    """The k best and k worst distributors by revenue, ties by id."""
    known = perf.where(F.col("distributor_id").isNotNull()).select(
        "distributor_id", "distributor_name", "total_revenue")
    return top_bottom(known, "total_revenue", "distributor_id", k)
