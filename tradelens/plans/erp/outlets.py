"""Reach of the distributor among its outlets, by month and region."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.calendar import month_start
from tradelens.functions.numeric import exact_ratio
from tradelens.plans.erp.models import MONEY, kept_sales_orders

COUNTS = ("registered", "ordering", "new", "lapsed")


def outlet_penetration_monthly(customers: DataFrame, sales_orders: DataFrame) -> DataFrame:
    """Registered, ordering, new and lapsed outlets, revenue and penetration of each region and month.

    Every region has a row for each month from the first to the last with an
    order. An outlet counts as registered from the month it was created or first
    ordered, whichever is earlier, and always if neither is known.

    Orders are first summed per outlet and month. All later steps add up rows of
    changes, so customers and orders meet in one join.
    """
    orders = kept_sales_orders(sales_orders).select("customer_id", month_start("order_date").alias("month"), "net_value")
    active = orders.groupBy("customer_id", "month").agg(F.sum("net_value").cast(MONEY).alias("revenue"))
    by_month = Window.partitionBy("customer_id").orderBy("month")
    active = active.withColumns({"first": F.min("month").over(by_month), "next": F.lead("month").over(by_month)})
    outlets = customers.select("customer_id", "region", month_start("created_date").alias("created"))
    ordered = active.join(outlets, "customer_id")

    none, one, zero = F.lit(0), F.lit(1), F.lit(0).cast(MONEY)
    change = lambda month, revenue=zero, **counts: F.struct(
        month.alias("month"), *(counts.get(c, none).cast("long").alias(c) for c in COUNTS), revenue.alias("revenue"))
    after = F.add_months("month", 1)
    is_new = (F.col("month") == F.col("first")).cast("int")
    changes = ordered.select("region", F.explode(F.array(
        change(F.col("month"), F.col("revenue"), ordering=one, new=is_new),
        change(after, lapsed=(~F.col("next").eqNullSafe(after)).cast("int")))).alias("c"))
    begun = outlets.join(active.where("month = first").select("customer_id", "first"), "customer_id", "left")
    begun = begun.select("region", change(F.least("created", "first"), registered=one).alias("c"))

    span = ordered.agg(F.min("month").alias("begin"), F.max("month").alias("end"))
    months = F.explode(F.sequence("begin", "end", F.expr("interval 1 month")))
    calendar = outlets.select("region").distinct().crossJoin(F.broadcast(span)).select("region", months.alias("at")).select("region", change(F.col("at")).alias("c"))
    # Changes before the first month count from it on; lapses after the last month have no row.
    dated = (changes.union(begun).union(calendar).select("region", "c.*").crossJoin(F.broadcast(span))
             .withColumn("month", F.coalesce(F.greatest("month", "begin"), F.col("begin"))).where("month <= end"))
    totals = dated.groupBy("region", "month").agg(*(F.sum(c).alias(c) for c in COUNTS), F.sum("revenue").cast(MONEY).alias("revenue"))
    registered = F.sum("registered").over(Window.partitionBy("region").orderBy("month"))
    return totals.withColumn("registered", registered).select(
        "region", "month", *(F.col(c).alias(f"{c}_outlets") for c in COUNTS), "revenue",
        exact_ratio("ordering", "registered").alias("penetration_pct"))
