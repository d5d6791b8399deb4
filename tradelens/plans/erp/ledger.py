"""Table-to-table postings derived from sales: goods issues and ledger entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.plans.erp.models import current_sales_items, current_sales_orders
from tradelens.sources.tables import Sources

# Order statuses that have left the warehouse.
SHIPPED_STATUSES = ("delivered", "invoiced")
# The sales-issue movement type and storage location of derived goods issues.
GOODS_ISSUE_TYPE = "601"
GOODS_ISSUE_LOCATION = "SL01"
# Ledger accounts and constants of a sales posting.
RECEIVABLE_ACCOUNT = ("1200", "Accounts Receivable", "debit", "-D")
REVENUE_ACCOUNT = ("4000", "Sales Revenue", "credit", "-C")
CURRENCY = "IDR"
COST_CENTER = "CC_SALES"
PROFIT_CENTER = "PR_BEAUTY"


def goods_issue_movements(sales_orders: DataFrame, sales_items: DataFrame) -> DataFrame:
    """One type-601 movement per current line of a delivered or invoiced order."""
    orders = (current_sales_orders(sales_orders)
              .where(F.col("status").isin(*SHIPPED_STATUSES))
              .select("order_id", F.col("plant").alias("__plant"), "order_date"))
    lines = current_sales_items(sales_items).select("item_id", "order_id", "material_id", "quantity")
    j = lines.join(orders, "order_id", "inner")
    return j.select(
        F.concat(F.lit("GI-"), F.col("item_id")).alias("movement_id"),
        "material_id", F.col("__plant").alias("plant"),
        F.lit(GOODS_ISSUE_TYPE).alias("movement_type"),
        F.col("quantity").cast("decimal(12,2)").alias("quantity"),
        F.col("order_date").alias("posting_date"),
        F.lit(None).cast("string").alias("batch"),
        F.lit(GOODS_ISSUE_LOCATION).alias("storage_location"))


def sales_postings(sales_orders: DataFrame) -> DataFrame:
    """A balanced debit/credit pair per current order, generated row-wise (no join)."""
    cur = current_sales_orders(sales_orders)

    def side(acct):
        number, name, kind, suffix = acct
        return F.struct(
            F.concat(F.col("order_id"), F.lit(suffix)).alias("posting_id"),
            F.lit(number).alias("gl_account"), F.lit(name).alias("gl_account_name"),
            F.lit(kind).alias("posting_type"))

    exploded = cur.select("order_id", "order_date", "net_value",
                          F.explode(F.array(side(RECEIVABLE_ACCOUNT), side(REVENUE_ACCOUNT))).alias("p"))
    return exploded.select(
        F.col("p.posting_id").alias("posting_id"), F.col("order_id").alias("document_number"),
        F.col("order_date").alias("posting_date"), F.col("p.gl_account").alias("gl_account"),
        F.col("p.gl_account_name").alias("gl_account_name"),
        F.col("net_value").cast("decimal(15,2)").alias("amount"),
        F.lit(CURRENCY).alias("currency"), F.lit(COST_CENTER).alias("cost_center"),
        F.lit(PROFIT_CENTER).alias("profit_center"), F.col("p.posting_type").alias("posting_type"))


def derive_goods_issues(spark: SparkSession, base: str) -> DataFrame:
    s = Sources(spark, base)
    return goods_issue_movements(s.sales_orders, s.sales_items)


def derive_gl_postings(spark: SparkSession, base: str) -> DataFrame:
    return sales_postings(Sources(spark, base).sales_orders)
