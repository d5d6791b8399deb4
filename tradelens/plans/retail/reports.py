"""Restaurant report queries: the data behind each dashboard panel.

Work that a dashboard would do after fetching rows (totals, shares, top-k,
labels) stays in Spark; each function returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.calendar import month_label_iso, month_label_long
from tradelens.functions.numeric import exact_ratio
from tradelens.operators.relational import filter_optional
from tradelens.operators.windows import share_of_total
from tradelens.plans.retail.models import MONEY, STOCK_VALUE, orders_with_branch


def retail_kpis(summary: DataFrame) -> DataFrame:
    agg = summary.agg(
        F.coalesce(F.sum("monthly_revenue"), F.lit(0)).cast(MONEY).alias("total_revenue"),
        F.coalesce(F.sum("monthly_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce(F.sum("monthly_customers"), F.lit(0)).cast("bigint").alias("total_customers"))
    return agg.select("total_revenue", "total_orders", "total_customers",
                      F.coalesce(exact_ratio("total_revenue", "total_orders", 1, 0), F.lit(0.0))
                       .alias("avg_ticket_size"))


def retail_recent_months(summary: DataFrame, k: int = 6) -> DataFrame:
    top = summary.orderBy(F.col("month").desc(), F.col("branch_name").asc_nulls_last()).limit(k)
    return top.select(month_label_iso("month").alias("month_label"), "branch_name",
                      "monthly_revenue", "mom_growth_pct")


def retail_monthly_trend(summary: DataFrame) -> DataFrame:
    return (summary.select(month_label_long("month").alias("month_label"), "month", "branch_name",
                           "monthly_revenue", "monthly_orders")
                   .orderBy(F.col("month").asc(), F.col("branch_name").asc_nulls_last()))


def retail_branch_contribution(daily: DataFrame) -> DataFrame:
    return daily.groupBy("branch_name").agg(F.sum("daily_revenue").cast(MONEY).alias("total_revenue"))


def _only_branch(df: DataFrame, branch: str | None) -> DataFrame:
    return filter_optional(df, "branch_name", branch)


def retail_daily_trend(daily: DataFrame, branch: str | None = None) -> DataFrame:
    return (_only_branch(daily, branch).groupBy("order_date_day")
            .agg(F.sum("daily_revenue").cast(MONEY).alias("revenue"))
            .orderBy("order_date_day"))


def retail_payment_mix(pos_orders: DataFrame, branches: DataFrame, branch: str | None = None) -> DataFrame:
    o = _only_branch(orders_with_branch(pos_orders, branches, "payment_type", "total_amount"), branch)
    return o.groupBy("payment_type").agg(F.sum("total_amount").cast(MONEY).alias("total_amount"))


def retail_hourly_orders(hours: DataFrame, branch: str | None = None) -> DataFrame:
    return (_only_branch(hours, branch).groupBy("hour")
            .agg(F.sum("order_count").cast("bigint").alias("total_orders"))
            .orderBy("hour"))


def retail_top_products(menu: DataFrame, k: int = 10) -> DataFrame:
    top = menu.orderBy(F.col("total_revenue").desc(), F.col("product_id").asc_nulls_last()).limit(k)
    return top.select("product_id", "product_name", "category", "total_qty", "total_revenue",
                      "gross_margin_pct", "revenue_share_pct")


def retail_category_mix(menu: DataFrame) -> DataFrame:
    cat = menu.groupBy("category").agg(F.sum("total_revenue").cast(MONEY).alias("total_revenue"))
    return share_of_total(cat, "total_revenue", "revenue_share_pct")


def retail_reorder_alerts(forecast: DataFrame) -> DataFrame:
    """Flagged positions with their number; at most one per branch and ingredient."""
    return forecast.where(F.col("reorder_flag")).select(
        "inventory_id", "branch_name", "ingredient_name", "current_stock", "unit",
        "est_daily_usage", "days_of_stock_remaining",
        F.count(F.lit(1)).over(Window.partitionBy()).alias("alert_count"))


def retail_branch_stock(forecast: DataFrame) -> DataFrame:
    return forecast.groupBy("branch_name").agg(
        F.coalesce(F.sum("stock_value"), F.lit(0)).cast(STOCK_VALUE).alias("total_stock_value"),
        F.count_if(F.col("reorder_flag")).alias("reorder_count"))


def filter_option_lists(daily: DataFrame, forecast: DataFrame) -> DataFrame:
    """Branch names offered by the sales-page and stock-page filters."""
    sales = daily.select(F.lit("sales_branch").alias("list"), F.col("branch_name").alias("value"))
    stock = forecast.select(F.lit("stock_branch").alias("list"), F.col("branch_name").alias("value"))
    return sales.unionByName(stock).where(F.col("value").isNotNull()).distinct()
