"""Comparison of sales orders with the revenue that the ledger booked for them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.operators.dedupe import latest_per_key
from tradelens.plans.erp.models import MONEY, kept_sales_orders

SALES_ACCOUNT = "4000"


def booked_revenue(gl_postings: DataFrame) -> DataFrame:
    """(document_number, booked_amount): credits minus debits of current sales postings."""
    side = F.lower(F.trim("posting_type"))
    postings = latest_per_key(gl_postings.select("posting_id", "document_number", "gl_account", "amount", "posting_type", "loaded_at"),
                              ["posting_id"], "loaded_at")
    return (postings.where((F.col("gl_account") == SALES_ACCOUNT) & side.isin("debit", "credit"))
            .groupBy("document_number")
            .agg(F.sum(F.when(side == "credit", F.col("amount")).otherwise(-F.col("amount"))).cast(MONEY).alias("booked_amount")))


def reconcile_sales(sales_orders: DataFrame, gl_postings: DataFrame) -> DataFrame:
    """Orders and documents that disagree: unbooked, unexpected or different.

    Postings are summed per document before they meet the orders. Those
    without a document number match no order and form one unexpected row.
    """
    orders = kept_sales_orders(sales_orders).select("order_id", F.col("net_value").alias("order_value"), F.lit(True).alias("kept"))
    both = orders.join(booked_revenue(gl_postings), F.col("order_id") == F.col("document_number"), "full")
    zero = F.lit(0).cast(MONEY)
    issue = (F.when(F.col("booked_amount").isNull(), "unbooked").when(F.col("kept").isNull(), "unexpected")
             .when(F.col("booked_amount") != F.coalesce("order_value", zero), "different"))
    return both.select(
        F.coalesce("order_id", "document_number").alias("order_id"), "order_value", "booked_amount",
        (F.coalesce("booked_amount", zero) - F.coalesce("order_value", zero)).cast(MONEY).alias("difference"),
        issue.alias("issue")).where("issue is not null")
