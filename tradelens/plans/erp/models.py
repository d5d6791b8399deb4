"""Distributor models: staging, intermediate tables, marts and analytics.

Sales orders, lines and marketplace orders land again whenever their status
changes, so each is reduced to its newest load per key. Money stays decimal
through every sum and ratio and becomes a double only in the published
columns, so rounded percentages are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tradelens.functions.calendar import month_start
from tradelens.functions.codes import age_bucket, decode_channel, plant_city, price_segment
from tradelens.functions.numeric import exact_ratio, float_ratio
from tradelens.operators.dedupe import distinct_rows, latest_per_key
from tradelens.operators.windows import dense_rank_desc, growth_on_period, growth_on_row, share_of_group, value_on_period

MONEY = DecimalType(38, 2)
DEFAULT_AS_OF = "2025-06-11"
ECOMMERCE = "Ecommerce"


def _double(*names):
    return [F.col(n).cast("double").alias(n) for n in names]


# --------------------------------------------------------------------------- current rows

def current_sales_orders(sales_orders: DataFrame) -> DataFrame:
    return latest_per_key(sales_orders, ["order_id"], "loaded_at")


def current_sales_items(sales_items: DataFrame) -> DataFrame:
    return latest_per_key(sales_items, ["item_id"], "loaded_at")


def current_ecommerce_orders(ecommerce_orders: DataFrame) -> DataFrame:
    return latest_per_key(ecommerce_orders, ["ecom_order_id"], "loaded_at")


def kept_sales_orders(sales_orders: DataFrame) -> DataFrame:
    """Current orders without cancelled or status-less ones; channel decoded.

    Only the exact value 'cancelled' is dropped; other spellings stay.
    net_value stays decimal.
    """
    cur = current_sales_orders(sales_orders)
    kept = cur.where(F.col("status").isNotNull() & (F.col("status") != F.lit("cancelled")))
    return kept.select(
        "order_id", "customer_id", "distributor_id", "order_date", "sales_org",
        decode_channel("distribution_channel").alias("distribution_channel"),
        "net_value", "currency", "status", plant_city("plant").alias("plant_city"))


def kept_ecommerce_orders(ecommerce_orders: DataFrame) -> DataFrame:
    """Current marketplace orders, without returned or status-less ones."""
    cur = current_ecommerce_orders(ecommerce_orders)
    return cur.where(F.col("status").isNotNull() & (F.col("status") != F.lit("returned")))


#: Columns of a movement that stock figures need.
STOCK_COLUMNS = ("movement_id", "material_id", "plant", "movement_type", "quantity", "posting_date")


def movements_rounded(inventory_movements: DataFrame) -> DataFrame:
    """Movements once per id, quantity rounded half away from zero to a whole unit."""
    m = distinct_rows(inventory_movements)
    return m.withColumn("quantity", F.round(F.col("quantity"), 0).cast("int"))


def materials_typed(materials: DataFrame) -> DataFrame:
    """Materials with exact unit margin, margin percent and price segment."""
    margin = F.col("unit_price") - F.col("cost_price")
    return materials.select(
        "material_id", "material_name", "brand", "category", "subcategory",
        "unit_price", "cost_price", margin.alias("unit_margin"),
        exact_ratio(margin, F.col("unit_price")).alias("margin_pct"),
        price_segment("unit_price").alias("segment"),
        "uom", "weight_gram", "is_active", "launch_date")


# --------------------------------------------------------------------------- staging

def stg_sales_orders(sales_orders: DataFrame) -> DataFrame:
    k = kept_sales_orders(sales_orders)
    return k.select("order_id", "customer_id", "distributor_id", "order_date", "sales_org",
                    "distribution_channel", F.col("net_value").cast("double").alias("net_value"),
                    "currency", "status", "plant_city")


def stg_sales_items(sales_items: DataFrame) -> DataFrame:
    c = current_sales_items(sales_items)
    return c.select("item_id", "order_id", "material_id", F.col("quantity").cast("int").alias("quantity"),
                    *_double("unit_price", "net_value", "discount_pct"), "plant")


def stg_materials(materials: DataFrame) -> DataFrame:
    t = materials_typed(materials)
    return t.select("material_id", "material_name", "brand", "category", "subcategory",
                    *_double("unit_price", "cost_price", "unit_margin"), "margin_pct", "segment",
                    "uom", "weight_gram", "is_active", "launch_date")


def stg_customers(customer: DataFrame, nation: DataFrame, region: DataFrame) -> DataFrame:
    """Stand-in outlets from the shared customer, nation and region tables."""
    geo = (nation.select("n_nationkey", "n_name", "n_regionkey")
                 .join(region.select("r_regionkey", "r_name"),
                       F.col("n_regionkey") == F.col("r_regionkey"), "left"))
    j = customer.join(geo, F.col("c_nationkey") == F.col("n_nationkey"), "left")
    return j.select(
        F.col("c_custkey").cast("string").alias("customer_id"),
        F.col("c_name").alias("customer_name"),
        F.col("c_mktsegment").alias("customer_type"),
        F.lit(None).cast("string").alias("city"),
        F.col("n_name").alias("province"),
        F.col("r_name").alias("region"),
        F.lit(None).cast("string").alias("channel"),
        F.round(F.abs(F.col("c_acctbal")), 2).cast("double").alias("credit_limit"),
        F.lit(True).alias("is_active"),
        F.lit(None).cast("date").alias("created_date"))


def stg_distributors(distributors: DataFrame) -> DataFrame:
    return distributors.select("distributor_id", "distributor_name", "region", "province", "city",
                               F.col("credit_limit").cast("double").alias("credit_limit"),
                               "contract_start", "contract_end", "is_active")


def stg_ecommerce_orders(ecommerce_orders: DataFrame) -> DataFrame:
    c = current_ecommerce_orders(ecommerce_orders)
    return c.select("ecom_order_id", "platform", "order_date", "product_sku", "quantity",
                    *_double("revenue", "platform_fee", "shipping_cost"),
                    "shipping_city", "shipping_province", "status")


def stg_inventory_movements(inventory_movements: DataFrame) -> DataFrame:
    m = movements_rounded(inventory_movements)
    return m.select("movement_id", "material_id", "plant", "movement_type", "quantity",
                    "posting_date", "batch", "storage_location")


# --------------------------------------------------------------------------- channel sales

def orders_per_channel(sales_orders: DataFrame) -> DataFrame:
    """Monthly revenue (decimal) and number of kept sales orders per channel."""
    return (kept_sales_orders(sales_orders)
            .groupBy(month_start("order_date").alias("sales_month"),
                     F.col("distribution_channel").alias("channel"))
            .agg(F.sum("net_value").cast(MONEY).alias("monthly_revenue"),
                 F.count(F.lit(1)).alias("order_count")))


def marketplace_per_month(ecommerce_orders: DataFrame) -> DataFrame:
    """Monthly revenue (decimal) and number of kept marketplace orders."""
    return (kept_ecommerce_orders(ecommerce_orders)
            .groupBy(month_start("order_date").alias("sales_month"))
            .agg(F.sum("revenue").cast(MONEY).alias("monthly_revenue"),
                 F.count(F.lit(1)).alias("order_count")))


def _channel_rows(sales_orders: DataFrame, ecommerce_orders: DataFrame) -> DataFrame:
    """Monthly channel revenue (decimal) from both sources, tagged by source."""
    sales = orders_per_channel(sales_orders).withColumn("__source", F.lit(0))
    market = marketplace_per_month(ecommerce_orders).select(
        "sales_month", F.lit(ECOMMERCE).alias("channel"), "monthly_revenue", "order_count", F.lit(1).alias("__source"))
    return sales.unionByName(market)


def _merged_channels(rows: DataFrame) -> DataFrame:
    """One row per month and channel, both sources together."""
    return rows.groupBy("sales_month", "channel").agg(
        F.sum("monthly_revenue").cast(MONEY).alias("monthly_revenue"),
        F.sum("order_count").cast("bigint").alias("order_count"))


def _channel_percentages(rows: DataFrame, order) -> DataFrame:
    return rows.select(
        "sales_month", "channel", "monthly_revenue", "order_count",
        share_of_group("monthly_revenue", ["sales_month"]).alias("channel_share_pct"),
        growth_on_row("monthly_revenue", ["channel"], order, 12).alias("yoy_growth_pct"))


def int_channel_sales_exact(sales_orders: DataFrame, ecommerce_orders: DataFrame,
                            consolidate: bool = False) -> DataFrame:
    rows = _channel_rows(sales_orders, ecommerce_orders)
    if consolidate:
        return _channel_percentages(_merged_channels(rows), ["sales_month"])
    return _channel_percentages(rows, ["sales_month", "__source"])


def int_channel_sales(sales_orders: DataFrame, ecommerce_orders: DataFrame,
                      consolidate: bool = False) -> DataFrame:
    """Monthly revenue per channel with share of month and growth on the row 12 back.

    Marketplace sales are stacked as a second Ecommerce row per month unless
    ``consolidate`` merges them first.
    """
    e = int_channel_sales_exact(sales_orders, ecommerce_orders, consolidate)
    return e.withColumn("monthly_revenue", F.col("monthly_revenue").cast("double"))


def channel_sales_calendar_yoy(sales_orders: DataFrame, ecommerce_orders: DataFrame) -> DataFrame:
    """Monthly channel revenue against the same calendar month a year earlier.

    A month without a row a year earlier has no comparison.
    """
    rows = _merged_channels(_channel_rows(sales_orders, ecommerce_orders))
    earlier = value_on_period("monthly_revenue", ["channel"], "sales_month", 12)
    return rows.select(
        "sales_month", "channel", F.col("monthly_revenue").cast("double").alias("monthly_revenue"), "order_count",
        earlier.cast("double").alias("revenue_year_earlier"),
        growth_on_period("monthly_revenue", ["channel"], "sales_month", 12).alias("yoy_growth_pct"))


def mart_executive_summary(channel_exact: DataFrame) -> DataFrame:
    m = channel_exact.groupBy("sales_month").agg(
        F.sum("monthly_revenue").cast(MONEY).alias("total_revenue"),
        F.sum("order_count").cast("bigint").alias("total_orders"),
        F.sum(F.when(F.col("channel") == ECOMMERCE, F.col("monthly_revenue")).otherwise(F.lit(0)))
         .cast(MONEY).alias("ecommerce_revenue"))
    out = m.select(
        "sales_month", F.col("total_revenue").cast("double").alias("total_revenue"), "total_orders",
        F.col("ecommerce_revenue").cast("double").alias("ecommerce_revenue"),
        exact_ratio("ecommerce_revenue", "total_revenue").alias("ecommerce_share_pct"),
        growth_on_row("total_revenue", [], ["sales_month"], 1).alias("mom_growth_pct"),
        growth_on_row("total_revenue", [], ["sales_month"], 12).alias("yoy_growth_pct"))
    return out.orderBy(F.col("sales_month").desc())


def mart_channel_comparison(channel: DataFrame) -> DataFrame:
    return channel.orderBy(F.col("sales_month").desc(), F.col("channel").asc_nulls_last())


# --------------------------------------------------------------------------- product margin

def lines_per_material(sales_items: DataFrame) -> DataFrame:
    """Current lines summed per material before any lookup.

    A material has one cost, so its cost of goods is cost x total quantity;
    the lookup then joins one row per material instead of one per line.
    """
    lines = current_sales_items(sales_items)
    return lines.groupBy("material_id").agg(
        F.sum("quantity").cast("bigint").alias("total_qty"),
        F.sum("net_value").cast(MONEY).alias("gross_revenue"))


def product_margin_exact(sales_items: DataFrame, materials: DataFrame) -> DataFrame:
    per = lines_per_material(sales_items)
    mat = materials.select("material_id", "material_name", "brand", "category", "cost_price")
    j = per.join(mat, "material_id", "left")
    cogs = (F.col("total_qty") * F.col("cost_price")).cast(MONEY)
    return (j.select("material_id", "material_name", "brand", "category", "total_qty", "gross_revenue",
                     cogs.alias("total_cogs"))
             .withColumn("gross_profit", (F.col("gross_revenue") - F.col("total_cogs")).cast(MONEY)))


def int_product_margin(sales_items: DataFrame, materials: DataFrame) -> DataFrame:
    e = product_margin_exact(sales_items, materials)
    return e.select(
        "material_id", "material_name", "brand", "category", "total_qty",
        *_double("gross_revenue", "total_cogs", "gross_profit"),
        exact_ratio("gross_profit", "gross_revenue").alias("margin_pct"),
        dense_rank_desc("gross_revenue", ["brand"]).alias("sales_rank_in_brand"))


def mart_brand_performance(margin_exact: DataFrame) -> DataFrame:
    agg = margin_exact.groupBy("brand", "category").agg(
        F.sum("gross_revenue").cast(MONEY).alias("total_revenue"),
        F.sum("total_cogs").cast(MONEY).alias("total_cogs"),
        F.sum("gross_profit").cast(MONEY).alias("total_profit"))
    out = agg.select("brand", "category", *_double("total_revenue", "total_cogs", "total_profit"),
                     exact_ratio("total_profit", "total_revenue").alias("gross_margin_pct"))
    return out.orderBy(F.col("brand").asc_nulls_last(), F.col("total_revenue").desc_nulls_last())


def brand_margin_analysis(sales_items: DataFrame, materials: DataFrame) -> DataFrame:
    per = lines_per_material(sales_items)
    mat = materials.select("material_id", "brand", "category", "cost_price")
    j = per.join(mat, "material_id", "inner")
    agg = j.groupBy("brand", "category").agg(
        F.sum("total_qty").cast("bigint").alias("total_qty"),
        F.sum("gross_revenue").cast(MONEY).alias("gross_revenue"),
        F.sum(F.col("total_qty") * F.col("cost_price")).cast(MONEY).alias("total_cost"))
    agg = agg.withColumn("gross_profit", (F.col("gross_revenue") - F.col("total_cost")).cast(MONEY))
    return agg.select("brand", "category", "total_qty",
                      *_double("gross_revenue", "total_cost", "gross_profit"),
                      float_ratio("gross_profit", "gross_revenue").alias("gross_margin_pct"))


# --------------------------------------------------------------------------- distributors

def orders_per_distributor(sales_orders: DataFrame) -> DataFrame:
    """Orders aggregated per distributor before any lookup."""
    return kept_sales_orders(sales_orders).groupBy("distributor_id").agg(
        F.sum("net_value").cast(MONEY).alias("total_revenue"),
        F.count(F.lit(1)).alias("order_count"),
        F.count_distinct("customer_id").alias("customer_coverage"))


def int_distributor_performance(sales_orders: DataFrame, distributors: DataFrame) -> DataFrame:
    agg = orders_per_distributor(sales_orders)
    d = distributors.select("distributor_id", "distributor_name", "region", "credit_limit")
    j = agg.join(d, "distributor_id", "left")
    return j.select(
        "distributor_id", "distributor_name", "region",
        F.col("credit_limit").cast("double").alias("credit_limit"),
        F.col("total_revenue").cast("double").alias("total_revenue"),
        "order_count", "customer_coverage",
        exact_ratio("total_revenue", "credit_limit").alias("credit_utilization_pct"),
        dense_rank_desc("total_revenue", ["region"]).alias("sales_rank_in_region"))


def mart_distribution_network(perf: DataFrame) -> DataFrame:
    return perf.orderBy(F.col("region").asc_nulls_last(), F.col("sales_rank_in_region").asc(),
                        F.col("distributor_id").asc_nulls_last())


def distributor_scorecard(sales_orders: DataFrame, distributors: DataFrame) -> DataFrame:
    agg = orders_per_distributor(sales_orders)
    d = distributors.select("distributor_id", "distributor_name", "region", "credit_limit")
    j = agg.join(d, "distributor_id", "inner")
    out = j.select(
        "distributor_id", "distributor_name", "region",
        F.col("credit_limit").cast("double").alias("credit_limit"),
        F.col("total_revenue").cast("double").alias("total_revenue"),
        "order_count", "customer_coverage",
        float_ratio("total_revenue", "credit_limit").alias("credit_utilization_pct"))
    return out.orderBy(F.col("total_revenue").desc())


def channel_sales_mix(sales_orders: DataFrame) -> DataFrame:
    return orders_per_channel(sales_orders).select(
        "sales_month", F.col("channel").alias("distribution_channel"), *_double("monthly_revenue"), "order_count")


def regional_performance(orders: DataFrame, customer: DataFrame, nation: DataFrame,
                         region: DataFrame) -> DataFrame:
    """Revenue per customer region and province from stand-in sales orders.

    Orders are summed per customer before the customer lookup, so the join
    sees one row per customer instead of one per order.
    """
    kept = orders.where(F.col("o_orderkey") % 50 != 0)
    per_cust = kept.groupBy("o_custkey").agg(
        F.sum(F.round(F.col("o_totalprice"), 2).cast(DecimalType(18, 2))).alias("__rev"),
        F.count(F.lit(1)).alias("__n"))
    geo = (nation.select("n_nationkey", "n_name", "n_regionkey")
                 .join(region.select("r_regionkey", "r_name"),
                       F.col("n_regionkey") == F.col("r_regionkey"), "left"))
    cust = (customer.select("c_custkey", "c_nationkey")
                    .join(geo, F.col("c_nationkey") == F.col("n_nationkey"), "left"))
    j = per_cust.join(cust, F.col("o_custkey") == F.col("c_custkey"), "inner")
    agg = j.groupBy(F.col("r_name").alias("region"), F.col("n_name").alias("province")).agg(
        F.sum("__rev").cast("double").alias("total_revenue"),
        F.sum("__n").cast("bigint").alias("order_count"))
    return agg.orderBy(F.col("total_revenue").desc())


# --------------------------------------------------------------------------- inventory

def stock_balances(inventory_movements: DataFrame) -> DataFrame:
    """Per material and plant: signed balance and latest receipt, in one pass."""
    m = movements_rounded(inventory_movements.select(*STOCK_COLUMNS))
    receipt = F.col("movement_type") == F.lit("101")
    return m.groupBy("material_id", "plant").agg(
        F.sum(F.when(receipt, F.col("quantity")).otherwise(-F.col("quantity"))).cast("bigint")
         .alias("current_quantity"),
        F.max(F.when(receipt, F.col("posting_date"))).alias("last_receipt_date"))


def int_inventory_aging(inventory_movements: DataFrame, materials: DataFrame,
                        as_of: str = DEFAULT_AS_OF) -> DataFrame:
    bal = stock_balances(inventory_movements).where(F.col("current_quantity") > 0)
    mat = materials.select("material_id", "material_name", "brand", "category", "cost_price")
    j = bal.join(mat, "material_id", "left")
    age = F.coalesce(F.datediff(F.lit(as_of).cast("date"), F.col("last_receipt_date")), F.lit(15))
    return j.select(
        "material_id", "plant", "current_quantity", "material_name", "brand", "category",
        F.col("cost_price").cast("double").alias("cost_price"),
        (F.col("current_quantity") * F.col("cost_price")).cast("double").alias("inventory_value"),
        "last_receipt_date", age.cast("int").alias("stock_age_days"),
        age_bucket(age).alias("age_bucket"))


def mart_inventory_optimization(aging: DataFrame) -> DataFrame:
    out = aging.select(
        "material_id", "plant", "current_quantity", "material_name", "cost_price",
        "inventory_value", "stock_age_days", "age_bucket",
        F.coalesce(F.col("stock_age_days") > 90, F.lit(False)).alias("dead_stock_flag"))
    return out.orderBy(F.col("inventory_value").desc_nulls_last())


# --------------------------------------------------------------------------- sales lines with orders

def lines_of_kept_orders(sales_items: DataFrame, sales_orders: DataFrame) -> DataFrame:
    """Current lines joined to current, non-cancelled orders (shuffle join on order_id)."""
    lines = current_sales_items(sales_items).select("order_id", "material_id", "quantity", "net_value")
    orders = kept_sales_orders(sales_orders).select(
        "order_id", "distributor_id", "order_date",
        F.col("distribution_channel").alias("channel_name"))
    return lines.join(orders, "order_id", "inner")


def brand_monthly_performance(sales_items: DataFrame, sales_orders: DataFrame,
                              materials: DataFrame) -> DataFrame:
    j = lines_of_kept_orders(sales_items, sales_orders)
    mat = materials.select("material_id", "brand", "category", "subcategory", "cost_price")
    j = j.join(mat, "material_id", "inner")
    agg = j.groupBy("material_id", "brand", "category", "subcategory", "channel_name",
                    month_start("order_date").alias("order_month")).agg(
        F.sum("quantity").cast("bigint").alias("total_qty"),
        F.sum("net_value").cast(MONEY).alias("total_revenue"),
        F.sum(F.col("quantity") * F.col("cost_price")).cast(MONEY).alias("total_cogs"))
    agg = agg.withColumn("gross_profit", (F.col("total_revenue") - F.col("total_cogs")).cast(MONEY))
    # A brand's rows are at most its materials x channels x months. The default
    # frame takes in all rows of the current month.
    through_month = Window.partitionBy("brand").orderBy("order_month")
    return agg.select(
        "material_id", "brand", "category", "subcategory", "channel_name", "order_month", "total_qty",
        *_double("total_revenue", "total_cogs", "gross_profit"),
        exact_ratio("gross_profit", "total_revenue").alias("gross_margin_pct"),
        F.sum("total_revenue").over(through_month).cast("double").alias("cumulative_revenue"))


def channel_brand_mix(sales_items: DataFrame, sales_orders: DataFrame, materials: DataFrame) -> DataFrame:
    j = lines_of_kept_orders(sales_items, sales_orders)
    j = j.join(materials.select("material_id", "brand"), "material_id", "inner")
    agg = j.groupBy(month_start("order_date").alias("order_month"), "channel_name", "brand").agg(
        F.sum("net_value").cast(MONEY).alias("total_revenue"),
        F.sum("quantity").cast("bigint").alias("total_qty"),
        F.count_distinct("order_id").alias("order_count"))
    return agg.select("order_month", "channel_name", "brand",
                      F.col("total_revenue").cast("double").alias("total_revenue"),
                      "total_qty", "order_count",
                      share_of_group("total_revenue", ["order_month"], None).alias("revenue_share"))


def distributor_monthly_scorecard(sales_items: DataFrame, sales_orders: DataFrame) -> DataFrame:
    """Line revenue, orders, products and average order value of each distributor and month.

    One line of each order counts the order, and lines are first summed per
    product. So both counts need no copies of the lines, as two distinct counts would.
    """
    first = F.row_number().over(Window.partitionBy("order_id").orderBy("order_id")) == 1
    j = lines_of_kept_orders(sales_items, sales_orders).withColumn("first", first.cast("int"))
    month = ["distributor_id", "order_month"]
    products = j.groupBy("distributor_id", month_start("order_date").alias("order_month"), "material_id").agg(
        F.sum("net_value").cast(MONEY).alias("revenue"), F.sum("first").alias("orders"))
    agg = products.groupBy(*month).agg(F.sum("revenue").cast(MONEY).alias("total_revenue"), F.sum("orders").alias("total_orders"),
                                       F.count("material_id").alias("unique_products"))
    return agg.select("distributor_id", "order_month",
                      F.col("total_revenue").cast("double").alias("total_revenue"),
                      "total_orders", "unique_products",
                      float_ratio("total_revenue", "total_orders", 1.0).alias("avg_order_value"))


def channel_profitability(sales_items: DataFrame, sales_orders: DataFrame, materials: DataFrame,
                          ecommerce_orders: DataFrame) -> DataFrame:
    mat = materials.select("material_id", "cost_price")
    zero = F.lit(0).cast(MONEY)
    sales = (lines_of_kept_orders(sales_items, sales_orders).join(mat, "material_id", "left")
             .select(month_start("order_date").alias("sales_month"),
                     F.col("channel_name").alias("channel"), "quantity",
                     F.col("net_value").alias("revenue"),
                     F.coalesce(F.col("quantity") * F.col("cost_price"), zero).alias("cogs"),
                     zero.alias("fees"), zero.alias("shipping")))
    market = (kept_ecommerce_orders(ecommerce_orders)
              .join(mat, F.col("product_sku") == F.col("material_id"), "left")
              .select(month_start("order_date").alias("sales_month"),
                      F.lit("Marketplace").alias("channel"), "quantity", "revenue",
                      F.coalesce(F.col("quantity") * F.col("cost_price"), zero).alias("cogs"),
                      F.coalesce(F.col("platform_fee"), zero).alias("fees"),
                      F.coalesce(F.col("shipping_cost"), zero).alias("shipping")))
    agg = sales.unionByName(market).groupBy("sales_month", "channel").agg(
        F.sum("quantity").cast("bigint").alias("volume"),
        F.sum("revenue").cast(MONEY).alias("revenue"),
        F.sum("cogs").cast(MONEY).alias("cogs"),
        F.sum("fees").cast(MONEY).alias("fees"),
        F.sum("shipping").cast(MONEY).alias("shipping"))
    margin = (F.col("revenue") - F.col("cogs") - F.col("fees") - F.col("shipping")).cast(MONEY)
    agg = agg.withColumn("margin", margin)
    return agg.select("sales_month", "channel", "volume",
                      *_double("revenue", "cogs", "fees", "shipping", "margin"),
                      exact_ratio("margin", "revenue").alias("margin_pct"))


def inventory_turnover(inventory_movements: DataFrame, materials: DataFrame, by: str = "plant",
                       start: str = "2024-06-11", end: str = "2025-06-10") -> DataFrame:
    if by not in ("plant", "category"):
        raise ValueError("by must be 'plant' or 'category'")
    m = movements_rounded(inventory_movements.select(*STOCK_COLUMNS))
    j = m.join(materials.select("material_id", "category", "cost_price"), "material_id", "inner")
    value = F.col("quantity") * F.col("cost_price")
    signed = F.when(F.col("movement_type") == "101", value).otherwise(-value)
    s, e = F.lit(start).cast("date"), F.lit(end).cast("date")
    zero = F.lit(0)
    agg = j.groupBy(F.col(by).alias("group_value")).agg(
        F.sum(F.when(F.col("posting_date") < s, signed).otherwise(zero)).cast(MONEY).alias("opening_value"),
        F.sum(F.when(F.col("posting_date") <= e, signed).otherwise(zero)).cast(MONEY).alias("closing_value"),
        F.sum(F.when((F.col("movement_type") == "601") & F.col("posting_date").between(s, e), value)
               .otherwise(zero)).cast(MONEY).alias("issue_cost"))
    # issue / ((open + close) / 2) == 2 * issue / (open + close), kept exact.
    turnover = exact_ratio(F.col("issue_cost") * 2, F.col("opening_value") + F.col("closing_value"), 1, 2)
    return agg.select("group_value", *_double("opening_value", "closing_value", "issue_cost"),
                      turnover.alias("turnover"))


def erp_reorder_alerts(inventory_movements: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 30,
                       cover: int = 14) -> DataFrame:
    m = movements_rounded(inventory_movements.select(*STOCK_COLUMNS))
    a = F.lit(as_of).cast("date")
    m = m.where(F.col("posting_date") < a)
    recent_issue = (F.col("movement_type") == "601") & (F.col("posting_date") >= F.date_sub(a, days))
    agg = m.groupBy("material_id", "plant").agg(
        F.sum(F.when(F.col("movement_type") == "101", F.col("quantity")).otherwise(-F.col("quantity")))
         .cast("bigint").alias("current_quantity"),
        F.sum(F.when(recent_issue, F.col("quantity")).otherwise(F.lit(0))).cast("bigint").alias("__issued"))
    # cover_days = quantity * days / issued; compared exactly in integers.
    hit = agg.where((F.col("__issued") > 0) &
                    (F.col("current_quantity") * F.lit(days) <= F.lit(cover) * F.col("__issued")))
    return hit.select("material_id", "plant", "current_quantity",
                      (F.col("__issued").cast("double") / F.lit(float(days))).alias("daily_issue_rate"),
                      (F.col("current_quantity").cast("double") * F.lit(float(days)) /
                       F.col("__issued").cast("double")).alias("cover_days"))


def outlet_coverage(sales_orders: DataFrame, distributors: DataFrame) -> DataFrame:
    """Customers that each distributor serves, against all that order in its region.

    Orders are reduced to pairs of distributor and customer. A region counts a
    customer at the first of the distributors that serve it.
    """
    pairs = kept_sales_orders(sales_orders).select("distributor_id", "customer_id").distinct()
    d = distributors.select("distributor_id", "distributor_name", "region")
    first = F.row_number().over(Window.partitionBy("region", "customer_id").orderBy("distributor_id")) == 1
    served = (pairs.join(d, "distributor_id", "inner").withColumn("__first", first)
              .groupBy("distributor_id", "distributor_name", "region").agg(
                  F.count("customer_id").alias("served_customers"),
                  F.count_if(F.col("__first") & F.col("customer_id").isNotNull()).alias("__first_served")))
    out = served.withColumn("region_customers", F.sum("__first_served").over(Window.partitionBy("region")))
    return out.select("distributor_id", "distributor_name", "region", "served_customers",
                      "region_customers",
                      exact_ratio("served_customers", "region_customers").alias("coverage_pct"))


def launch_impact(sales_items: DataFrame, sales_orders: DataFrame, materials: DataFrame,
                  days: int = 90) -> DataFrame:
    j = lines_of_kept_orders(sales_items, sales_orders)
    j = j.join(materials.select("material_id", "brand", "launch_date"), "material_id", "inner")
    age = F.datediff(F.col("order_date"), F.col("launch_date"))
    new = F.coalesce((age >= 0) & (age <= days), F.lit(False))
    agg = j.groupBy("brand", month_start("order_date").alias("order_month")).agg(
        F.sum("net_value").cast(MONEY).alias("revenue"),
        F.sum(F.when(new, F.col("net_value")).otherwise(F.lit(0))).cast(MONEY).alias("new_product_revenue"))
    return agg.select("brand", "order_month", *_double("revenue", "new_product_revenue"),
                      exact_ratio("new_product_revenue", "revenue").alias("launch_share_pct"))
