"""Source and load queries over a folder of source tables.

Jobs that write keep their files under a fresh folder inside the session's
shared folder (``spark.checkpoint.dir``), visible to every executor.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Observation, SparkSession

from tradelens.session import new_work_dir
from tradelens.sources import landing, loads
from tradelens.sources.schemas import SALES_ORDERS
from tradelens.sources.tables import Sources

DEFAULT_CUTOVER = "2025-01-01 00:00:00"
DEFAULT_AS_OF = "2024-12-31 23:59:59.999999"


def landing_append(spark: SparkSession, base: str) -> DataFrame:
    """Land sales orders as load '1' and again as load '2'; read both back with load_id."""
    orders = Sources(spark, base).sales_orders
    folder = new_work_dir(spark, "landing-sales-orders")
    landing.land_jsonl(orders, folder, "1")
    landing.land_jsonl(orders, folder, "2")
    return landing.read_landing_history(spark, folder, SALES_ORDERS)


def sales_orders_as_of(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Sales orders as they stood at instant ``as_of`` (newest version landed by then)."""
    return landing.read_as_of(Sources(spark, base).sales_orders, ["order_id"], "loaded_at", as_of)


def orders_cursor_extract(spark: SparkSession, base: str, mark: str = DEFAULT_CUTOVER,
                          lookback: timedelta | None = None,
                          report: Observation | str = "orders_cursor_extract") -> DataFrame:
    """Orders newer than the loaded mark, optionally reaching back ``lookback``; ``report`` gets the new mark."""
    orders = loads.extract_after_cursor(Sources(spark, base).pos_orders, "order_date", mark, lookback)
    return loads.observe_mark(orders, "order_date", mark, report)
