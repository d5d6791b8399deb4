"""Restartable file streams that keep keyed tables current.

Files arriving in a folder are read with Structured Streaming; each
micro-batch is merged into a Parquet target by key in ``foreachBatch``. The
merge is idempotent and order-free (newest version wins, or the incoming row
when rows of a key are copies), so a replayed micro-batch after a failure, a
re-delivered file or files arriving out of order change nothing. The stream's
checkpoint records which files were processed, so a restart resumes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradelens.functions.calendar import month_start
from tradelens.sources.parts import merge_into_buckets, parts, read_buckets, replace_parts


def file_stream(spark: SparkSession, folder: str, schema: StructType, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


#: Buckets of a stream's target, whose first micro-batch says nothing about its later size.
TARGET_BUCKETS = 64


def merge_batch_into(target_path: str, keys: Sequence[str], version: str | None,
                     buckets: int = TARGET_BUCKETS):
    """A ``foreachBatch`` function that upserts each micro-batch into ``target_path``.

    The target is stored in hash buckets of the key; a micro-batch reads and
    replaces only the buckets its keys fall in. A stop half-way through loses
    nothing, because the restarted stream merges the same micro-batch again.
    """
    return lambda batch, epoch_id: merge_into_buckets(batch, target_path, keys, version, buckets)


def run_until_drained(stream: DataFrame, sink, checkpoint: str, output_mode: str = "append") -> None:
    """Process every file available now, then stop; a later call resumes from ``checkpoint``."""
    q = (stream.writeStream.outputMode(output_mode).foreachBatch(sink)
               .option("checkpointLocation", checkpoint)
               .trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def stream_upsert(spark: SparkSession, source_dir: str, schema: StructType, target_path: str,
                  checkpoint: str, keys: Sequence[str], version: str | None = None,
                  fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Upsert every file now in ``source_dir`` into ``target_path``; returns the target."""
    stream = file_stream(spark, source_dir, schema, fmt, max_files_per_trigger)
    run_until_drained(stream, merge_batch_into(target_path, keys, version), checkpoint)
    return read_buckets(spark, target_path)


DAY, MONTH = "order_date_day", "order_month"


def keep_daily_sales(orders_path: str, target_path: str):
    """A ``foreachBatch`` function that adds orders to a table stored by month and sums the months it touches anew.

    No order is remembered in the stream's state: copies of an order fall on
    its day and are dropped there. Doing a micro-batch again changes nothing.
    One task writes a month, so the number of files depends on the time span
    and not on the number of orders.
    """
    def apply(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        orders = batch.select("order_id", "branch_id", "total_amount", "customer_count",
                              F.to_date("order_date").alias(DAY), month_start("order_date").alias(MONTH))
        months = [r[0] for r in orders.select(MONTH).distinct().collect()]
        if not months:
            return
        if parts(spark, orders_path, MONTH):
            orders = orders.unionByName(spark.read.parquet(orders_path).where(F.col(MONTH).isin(months)))
        touched = [f"{MONTH}={month}" for month in months]
        replace_parts(orders.repartition(MONTH).dropDuplicates(["order_id", DAY, MONTH]), orders_path, MONTH, touched)
        paid = spark.read.parquet(orders_path).where(F.col(MONTH).isin(months) & (F.col("total_amount") > 0))
        daily = paid.groupBy(MONTH, DAY, "branch_id").agg(
            F.sum("total_amount").cast("decimal(38,2)").alias("daily_revenue"),
            F.count(F.lit(1)).alias("daily_orders"),
            F.sum("customer_count").cast("bigint").alias("daily_customers"))
        replace_parts(daily.repartition(MONTH), target_path, MONTH, touched)

    return apply


def daily_sales_stream(spark: SparkSession, source_dir: str, schema: StructType, target_path: str,
                       checkpoint: str, fmt: str = "parquet",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily paid revenue, orders and guests per branch, kept current from order files.

    The orders are kept beside the target, in ``<target>_orders``. Only months
    with new orders are summed again, so late orders of any age count once.
    """
    stream = file_stream(spark, source_dir, schema, fmt, max_files_per_trigger)
    run_until_drained(stream, keep_daily_sales(f"{target_path}_orders", target_path), checkpoint)
    parts(spark, target_path, MONTH)
    return spark.read.parquet(target_path).select(DAY, "branch_id", "daily_revenue", "daily_orders", "daily_customers")


def with_branch_names(daily: DataFrame, branches: DataFrame) -> DataFrame:
    """Attach branch names to the streamed daily table (branches is a small dimension)."""
    b = branches.select("branch_id", "branch_name")
    return daily.join(b, "branch_id", "left").select(
        "order_date_day", "branch_id", "branch_name", "daily_revenue", "daily_orders", "daily_customers")
