"""Monthly close of the ledger: account balances carried from month to month.

Documents that don't balance are set aside first, so the months always do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.functions.calendar import month_start
from tradelens.operators.dedupe import latest_per_key
from tradelens.plans.erp.models import MONEY
from tradelens.session import new_work_dir
from tradelens.sources.loads import write_replacing
from tradelens.sources.tables import Sources

SIDES = ("debit", "credit")


def _sum_of(side: str):
    return F.coalesce(F.sum(F.when(F.col("side") == side, F.col("amount"))), F.lit(0)).cast(MONEY)


def checked_postings(gl_postings: DataFrame) -> DataFrame:
    """Current postings with ``side`` and, for those to set aside, the ``reason``.

    The reason holds for a whole document: 'unknown type' if a posting is
    neither debit nor credit, 'unbalanced' if the two differ. Postings without
    a document have the reason 'no document'. Sums per document are far fewer
    than postings and hold no document of more than a few lines, so no task
    gets a large group.
    """
    columns = ["posting_id", "document_number", "posting_date", "gl_account", "amount", "posting_type", "loaded_at"]
    current = latest_per_key(gl_postings.select(*columns), ["posting_id"], "loaded_at")
    current = current.withColumn("side", F.coalesce(F.lower(F.trim("posting_type")), F.lit("")))
    documents = (current.where("document_number is not null").groupBy("document_number")
                 .agg(F.count_if(~F.col("side").isin(*SIDES)).alias("unknown"), _sum_of("debit").alias("debits"), _sum_of("credit").alias("credits")))
    faulty = documents.withColumn("fault", F.when(F.col("unknown") > 0, "unknown type").when(F.col("debits") != F.col("credits"), "unbalanced"))
    faulty = faulty.where("fault is not null").select("document_number", "fault")
    return (current.join(faulty, "document_number", "left")
            .withColumn("reason", F.when(F.col("document_number").isNull(), "no document").otherwise(F.col("fault"))).drop("fault"))


def monthly_balances(postings: DataFrame) -> DataFrame:
    """Opening and closing balance, debits and credits of each account and month.

    An account has a row for every month from its first posting to the last one
    of any account. Balances are debits minus credits.
    """
    totals = (postings.groupBy("gl_account", month_start("posting_date").alias("month"))
              .agg(_sum_of("debit").alias("debit_total"), _sum_of("credit").alias("credit_total")))
    # One row for each account, so the window over all of them is small.
    calendar = (totals.groupBy("gl_account").agg(F.min("month").alias("first"), F.max("month").alias("last"))
                .withColumn("last", F.max("last").over(Window.partitionBy())))
    months = calendar.select("gl_account", F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"))
    zero = F.lit(0).cast(MONEY)
    rows = months.join(totals, ["gl_account", "month"], "left").withColumns(
        {c: F.coalesce(c, zero) for c in ("debit_total", "credit_total")})
    change = F.col("debit_total") - F.col("credit_total")
    until = Window.partitionBy("gl_account").orderBy("month")
    closing = F.sum(change).over(until).cast(MONEY)
    return rows.select("gl_account", "month", (closing - change).cast(MONEY).alias("opening_balance"),
                       "debit_total", "credit_total", closing.alias("closing_balance"))


def close_months(gl_postings: DataFrame, folder: str) -> DataFrame:
    """Write ``monthly_balances`` and ``postings_set_aside`` to ``folder``; returns the balances.

    The checked postings are stored once, divided by whether they are set aside,
    and both tables are made from them.
    """
    spark = gl_postings.sparkSession
    checked = new_work_dir(spark, "checked-postings")
    checked_postings(gl_postings).withColumn("aside", F.col("reason").isNotNull().cast("int")).write.partitionBy("aside").parquet(checked)
    rows = spark.read.parquet(checked)
    write_replacing(rows.where("aside = 1").drop("aside", "side"), f"{folder}/postings_set_aside")
    write_replacing(monthly_balances(rows.where("aside = 0")), f"{folder}/monthly_balances")
    return spark.read.parquet(f"{folder}/monthly_balances")


def finance_monthly_close(spark: SparkSession, base: str) -> DataFrame:
    """Close every month of the ledger in a new folder; returns the balances."""
    return close_months(Sources(spark, base).gl_postings, new_work_dir(spark, "monthly-close"))
