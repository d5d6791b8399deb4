"""Restaurant-chain models: staging, intermediate tables and marts.

Each function maps DataFrames to a DataFrame and leaves the plan lazy. Orders
and lines are extracts that may repeat identical rows, so they are reduced
with ``distinct`` first; stock counts are successive updates, reduced to the
latest per position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, StructField, StructType

from tradelens.functions.calendar import elapsed_days, iso_weekday, month_start
from tradelens.functions.numeric import exact_ratio, float_ratio
from tradelens.operators.dedupe import distinct_rows, one_row_per_key, latest_per_key
from tradelens.operators.windows import (
    dense_rank_desc,
    growth_on_period,
    growth_on_row,
    running_total,
    share_of_total,
)

MONEY = DecimalType(38, 2)
STOCK_VALUE = DecimalType(38, 4)

# Default reference instant for stock ages.
DEFAULT_AS_OF = "2025-06-11 00:00:00"

# Default recipe (bill of materials): (product_id, ingredient_id, qty_required).
# Products 1-4 use 0.25 of ingredient 1, products 5-6 use 0.25 of ingredient 2,
# product 7 uses 0.10 of ingredient 3.
DEFAULT_RECIPE = [
    (1, 1, "0.25"), (2, 1, "0.25"), (3, 1, "0.25"), (4, 1, "0.25"),
    (5, 2, "0.25"), (6, 2, "0.25"),
    (7, 3, "0.10"),
]
RECIPE_SCHEMA = StructType([
    StructField("product_id", IntegerType()),
    StructField("ingredient_id", IntegerType()),
    StructField("qty_required", DecimalType(10, 2)),
])


def recipe_frame(spark: SparkSession, rows=None) -> DataFrame:
    from decimal import Decimal
    rows = DEFAULT_RECIPE if rows is None else rows
    return spark.createDataFrame([(p, i, Decimal(str(q))) for p, i, q in rows], RECIPE_SCHEMA)


# --------------------------------------------------------------------------- staging

def paid_orders(pos_orders: DataFrame, *columns: str) -> DataFrame:
    """Orders once per order_id with a positive amount; only the named ``columns`` besides, if any, are read and shuffled."""
    rows = pos_orders.select("order_id", "total_amount", *columns) if columns else pos_orders
    return distinct_rows(rows.where(F.col("total_amount") > 0))


def stg_orders(pos_orders: DataFrame) -> DataFrame:
    o = paid_orders(pos_orders)
    return o.select(
        "order_id", "branch_id", "order_date",
        F.to_date("order_date").alias("order_date_day"),
        F.hour("order_date").alias("order_hour"),
        iso_weekday("order_date").alias("day_of_week"),
        "customer_count", "payment_type", "total_amount",
    )


def stg_order_items(order_items: DataFrame, products: DataFrame) -> DataFrame:
    items = one_row_per_key(order_items, "item_id")
    prod = products.select("product_id", "product_name", "category", F.col("cost").alias("unit_cost"))
    j = items.join(prod, "product_id", "left")
    total_cost = F.col("quantity") * F.col("unit_cost")
    return j.select(
        "item_id", "order_id", "product_id", "product_name", "category",
        "quantity", "unit_price", "subtotal", "unit_cost",
        total_cost.alias("total_cost"),
        (F.col("subtotal") - total_cost).alias("gross_profit"),
    )


def stg_products(products: DataFrame) -> DataFrame:
    return products.select("product_id", "product_name", "category", "price", "cost", "is_active")


def current_stock(inventory: DataFrame) -> DataFrame:
    """The latest count per stock position (inventory_id)."""
    return latest_per_key(inventory, ["inventory_id"], "last_updated")


def stg_inventory(inventory: DataFrame, ingredients: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    cur = current_stock(inventory)
    ing = ingredients.select("ingredient_id", "ingredient_name", "unit_cost")
    j = cur.join(ing, "ingredient_id", "left")
    return j.select(
        "inventory_id", "branch_id", "ingredient_id", "ingredient_name", "unit_cost",
        "quantity", "unit", "last_updated",
        (F.col("quantity") * F.col("unit_cost")).alias("stock_value"),
        elapsed_days("last_updated", as_of).alias("days_since_update"),
    )


# --------------------------------------------------------------------------- intermediate

def hourly_sales(pos_orders: DataFrame) -> DataFrame:
    """Amount, orders and guests per branch and hour: of all orders, and of the paid ones alone.

    Every report on days, hours or branches is a sum of these rows, whose
    number does not grow with the orders.
    """
    o = distinct_rows(pos_orders.select("order_id", "branch_id", "order_date", "customer_count", "total_amount"))
    paid = F.col("total_amount") > 0
    return o.groupBy("branch_id", F.to_date("order_date").alias("order_date_day"), F.hour("order_date").alias("hour")).agg(
        F.sum("total_amount").cast(MONEY).alias("amount"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("customer_count").alias("customers"),
        F.sum(F.when(paid, F.col("total_amount"))).cast(MONEY).alias("paid_amount"),
        F.count_if(paid).alias("paid_orders"),
        F.sum(F.when(paid, F.col("customer_count"))).alias("paid_customers"))


def int_daily_sales(pos_orders: DataFrame, branches: DataFrame) -> DataFrame:
    """Paid orders per day and branch; aggregated before the branch lookup."""
    daily = hourly_sales(pos_orders).where("paid_orders > 0").groupBy("order_date_day", "branch_id").agg(
        F.sum("paid_amount").cast(MONEY).alias("daily_revenue"),
        F.sum("paid_orders").alias("daily_orders"),
        F.sum("paid_customers").alias("daily_customers"),
    )
    b = branches.select("branch_id", "branch_name")
    return daily.join(b, "branch_id", "left").select(
        "order_date_day", "branch_id", "branch_name",
        "daily_revenue", "daily_orders", "daily_customers")


def _monthly_by_branch(daily: DataFrame) -> DataFrame:
    return daily.groupBy(month_start("order_date_day").alias("month"), "branch_name").agg(
        F.sum("daily_revenue").cast(MONEY).alias("monthly_revenue"),
        F.sum("daily_orders").cast("bigint").alias("monthly_orders"),
        F.sum("daily_customers").cast("bigint").alias("monthly_customers"),
    )


def mart_revenue_summary(daily: DataFrame, calendar: bool = False) -> DataFrame:
    """Monthly revenue per branch name with running total and growth.

    ``calendar=False`` compares with the branch's previous row (a gap month is
    skipped); ``calendar=True`` compares with the calendar month before.
    """
    m = _monthly_by_branch(daily)
    growth = (growth_on_period("monthly_revenue", ["branch_name"], "month", 1) if calendar
              else growth_on_row("monthly_revenue", ["branch_name"], ["month"], 1))
    out = m.select(
        "month", "branch_name", "monthly_revenue", "monthly_orders", "monthly_customers",
        exact_ratio("monthly_revenue", "monthly_orders", 1, 0).alias("avg_ticket_size"),
        running_total("monthly_revenue", ["branch_name"], ["month"]).cast(MONEY).alias("running_total_revenue"),
        growth.alias("mom_growth_pct"),
    )
    return out.orderBy(F.col("month").desc(), F.col("branch_name").asc_nulls_last())


def lines_per_product(order_items: DataFrame) -> DataFrame:
    """Order lines summed per product before any lookup, with the number of orders that hold it."""
    return one_row_per_key(order_items, "item_id").groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("total_qty"),
        F.sum("subtotal").cast(MONEY).alias("total_revenue"),
        F.count_distinct("order_id").alias("order_count"),
        F.count("quantity").alias("__lines"))


def int_product_performance(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Per product: volume, revenue, cost, profit, orders, rank and margin.

    Lines are summed per product before the product lookup. A product has one
    cost, so its total cost is cost x total quantity and its profit is revenue
    minus that, exactly as summing per line.
    """
    per = lines_per_product(order_items)
    prod = products.select("product_id", "product_name", "category", "cost")
    j = per.join(prod, "product_id", "left")
    total_cost = (F.col("total_qty") * F.col("cost")).cast(MONEY)
    j = (j.withColumn("total_cost", total_cost)
          .withColumn("total_profit", (F.col("total_revenue") - F.col("total_cost")).cast(MONEY)))
    return j.select(
        "product_id", "product_name", "category", "total_qty", "total_revenue",
        "total_cost", "total_profit", "order_count",
        exact_ratio("total_qty", "__lines", 1, 2).alias("avg_qty_per_order"),
        dense_rank_desc("total_revenue").alias("revenue_rank"),
        exact_ratio("total_profit", "total_revenue").alias("gross_margin_pct"),
    )


def mart_menu_analytics(perf: DataFrame) -> DataFrame:
    """Menu Pareto: revenue share and the running sum of rounded shares."""
    s = share_of_total(perf, "total_revenue", "revenue_share_pct")
    order = [F.col("total_revenue").desc(), F.col("product_id").asc_nulls_last()]
    w = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = F.sum(F.col("revenue_share_pct").cast(DecimalType(12, 2))).over(w).cast("double")
    return s.withColumn("cumulative_revenue_share_pct", cum).orderBy(*order)


def mart_inventory_forecast(inventory: DataFrame, ingredients: DataFrame, branches: DataFrame,
                            pos_orders: DataFrame, order_items: DataFrame, recipe: DataFrame,
                            days: int = 180, fallback: str = "1.5", reorder_days: int = 3,
                            as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Days of stock left per position, from ingredient usage implied by sales.

    Usage per branch and ingredient is aggregated before it meets the stock
    rows. Cover is compared in exact decimals (stock x days against
    reorder_days x usage), so the flag never depends on a rounded quotient.
    """
    paid = paid_orders(pos_orders, "branch_id").select("order_id", "branch_id")
    # The recipe removes most lines before copies are dropped and lines meet the orders.
    used = order_items.join(F.broadcast(recipe.select("product_id")), "product_id", "left_semi")
    lines = one_row_per_key(used, "item_id").select("order_id", "product_id", "quantity")
    usage = (lines.join(recipe, "product_id")
                  .join(paid, "order_id")
                  .groupBy("branch_id", "ingredient_id")
                  .agg(F.sum(F.col("quantity") * F.col("qty_required")).alias("__usage")))
    stock = stg_inventory(inventory, ingredients, as_of)
    b = branches.select("branch_id", "branch_name")
    j = (stock.join(b, "branch_id", "left")
              .join(usage, ["branch_id", "ingredient_id"], "left"))
    fb = F.lit(fallback).cast(DecimalType(10, 2))
    has_usage = F.col("__usage").isNotNull()
    # Daily usage as an exact fraction num / den.
    num = F.when(has_usage, F.col("__usage")).otherwise(fb)
    den = F.when(has_usage, F.lit(days)).otherwise(F.lit(1))
    est = num.cast("double") / den.cast("double")
    remaining = exact_ratio(F.col("quantity") * den, num, 1, 1)
    flagged = F.when(num == 0, F.lit(False)).otherwise(
        F.col("quantity") * den <= F.lit(reorder_days) * num)
    return j.select(
        "inventory_id", "branch_name", "ingredient_name",
        F.col("quantity").alias("current_stock"), "unit", "unit_cost", "stock_value",
        est.alias("est_daily_usage"), "days_since_update",
        remaining.alias("days_of_stock_remaining"),
        F.coalesce(flagged, F.lit(False)).alias("reorder_flag"),
    )


# --------------------------------------------------------------------------- analytics
# These count all orders, void and refund orders too; lookups are inner joins
# and ratios are left unrounded.

def orders_with_branch(pos_orders: DataFrame, branches: DataFrame, *columns: str) -> DataFrame:
    """The named ``columns`` of each order of a known branch, with its name."""
    b = branches.select("branch_id", "branch_name")
    return distinct_rows(pos_orders.select("order_id", "branch_id", *columns)).join(b, "branch_id", "inner")


def hourly_sales_by_name(pos_orders: DataFrame, branches: DataFrame) -> DataFrame:
    """The hourly sales of known branches, with the branch name."""
    return hourly_sales(pos_orders).join(branches.select("branch_id", "branch_name"), "branch_id", "inner")


def daily_revenue(pos_orders: DataFrame, branches: DataFrame) -> DataFrame:
    return (hourly_sales_by_name(pos_orders, branches).groupBy("order_date_day", "branch_name")
             .agg(F.sum("amount").cast(MONEY).alias("daily_revenue"))
             .orderBy(F.col("order_date_day").desc(), F.col("branch_name").asc_nulls_last()))


def menu_popularity(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Quantity, revenue and distinct orders per product name and category.

    Sums per product are summed again per name. Only where products share a
    name and category can an order count twice, so only their lines are read again.
    """
    name = ["product_name", "category"]
    prod = products.select("product_id", *name).withColumn(
        "__shared", F.count(F.lit(1)).over(Window.partitionBy(*name)) > 1)
    per = lines_per_product(order_items).join(prod, "product_id", "inner").groupBy(*name).agg(
        F.sum("total_qty").cast("bigint").alias("total_quantity"),
        F.sum("total_revenue").cast(MONEY).alias("total_revenue"),
        F.sum("order_count").alias("__orders"))
    shared = (order_items.select("order_id", "product_id").join(F.broadcast(prod.where("__shared")), "product_id", "inner")
              .groupBy(F.struct(*name).alias("__name")).agg(F.count_distinct("order_id").alias("__distinct")))
    return (per.join(shared, F.struct(*name).eqNullSafe(F.col("__name")), "left")
             .select(*name, "total_quantity", "total_revenue", F.coalesce("__distinct", "__orders").alias("order_count"))
             .orderBy(F.col("total_revenue").desc()))


def peak_hours(pos_orders: DataFrame, branches: DataFrame) -> DataFrame:
    agg = hourly_sales_by_name(pos_orders, branches).groupBy("branch_name", "hour").agg(
        F.sum("orders").alias("order_count"),
        F.sum("amount").alias("__sum"))
    return (agg.select("branch_name", "hour", "order_count",
                       float_ratio("__sum", "order_count", 1.0).alias("avg_amount"))
               .orderBy(F.col("branch_name").asc_nulls_last(), F.col("order_count").desc()))


def branch_comparison(pos_orders: DataFrame, branches: DataFrame) -> DataFrame:
    agg = hourly_sales_by_name(pos_orders, branches).groupBy("branch_name").agg(
        F.sum("amount").cast(MONEY).alias("total_revenue"),
        F.sum("orders").alias("total_orders"),
        F.sum("customers").alias("total_customers"))
    return agg.select("branch_name", "total_revenue", "total_orders",
                      float_ratio("total_revenue", "total_orders", 1.0).alias("avg_ticket_size"),
                      "total_customers")


# --------------------------------------------------------------------------- extensions

def sales_heatmap(pos_orders: DataFrame, start: str | None = None, end: str | None = None,
                  branch_id: int | None = None, payment_type: str | None = None) -> DataFrame:
    """Paid revenue and orders by ISO weekday and hour under optional filters."""
    o = stg_orders(pos_orders)
    if start is not None:
        o = o.where(F.col("order_date_day") >= F.lit(start).cast("date"))
    if end is not None:
        o = o.where(F.col("order_date_day") <= F.lit(end).cast("date"))
    if branch_id is not None:
        o = o.where(F.col("branch_id") == F.lit(branch_id))
    if payment_type is not None:
        o = o.where(F.col("payment_type") == F.lit(payment_type))
    agg = o.groupBy("day_of_week", F.col("order_hour").alias("hour")).agg(
        F.sum("total_amount").cast(MONEY).alias("revenue"),
        F.count(F.lit(1)).alias("order_count"))
    return agg.select("day_of_week", "hour", F.col("day_of_week").isin(6, 7).alias("is_weekend"),
                      "revenue", "order_count")


def top_sales_days(daily: DataFrame, k: int = 5) -> DataFrame:
    agg = daily.groupBy("order_date_day").agg(
        F.sum("daily_revenue").cast(MONEY).alias("revenue"),
        F.sum("daily_orders").cast("bigint").alias("orders"))
    return (agg.select("order_date_day", "revenue", "orders",
                       float_ratio("revenue", "orders", 1.0).alias("avg_ticket"))
               .orderBy(F.col("revenue").desc(), F.col("order_date_day").asc())
               .limit(k))


def product_category_ranking(perf: DataFrame) -> DataFrame:
    from tradelens.operators.windows import share_of_group
    return perf.select(
        "product_id", "product_name", "category", "total_qty", "total_revenue",
        dense_rank_desc("total_qty", ["category"]).alias("quantity_rank_in_category"),
        share_of_group("total_revenue", ["category"]).alias("category_revenue_share_pct"),
    )


def supplier_summary(ingredients: DataFrame, inventory: DataFrame) -> DataFrame:
    """Ingredients and current stock value per supplier.

    Stock is summed per ingredient before the lookup; every row of one
    ingredient shares its unit cost, so the product of sums is exact.
    """
    qty = current_stock(inventory).groupBy("ingredient_id").agg(F.sum("quantity").alias("__qty"))
    j = ingredients.select("ingredient_id", "supplier_id", "unit_cost").join(qty, "ingredient_id", "left")
    return j.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("ingredient_count"),
        F.coalesce(F.sum(F.col("__qty") * F.col("unit_cost")), F.lit(0)).cast(STOCK_VALUE)
         .alias("total_stock_value"))
