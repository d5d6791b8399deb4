"""The refresh of changed months equals a full rebuild and leaves other months' files alone."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.conftest import data_dirs
from tradelens.plans.erp import refresh
from tradelens.plans.erp.models import channel_profitability
from tradelens.sources.tables import read_table

NAMES = ("sales_items", "sales_orders", "materials", "ecommerce_orders")


def files(path):
    return {part: sorted((f, os.stat(os.path.join(path, part, f)).st_mtime_ns) for f in os.listdir(os.path.join(path, part)))
            for part in os.listdir(path) if part.startswith(refresh.MONTH)}


@pytest.mark.parametrize("folder", data_dirs(), ids=os.path.basename)
def test_refresh_equals_rebuild_and_writes_changed_months_only(spark, folder, tmp_path):
    whole = {t: read_table(spark, folder, t) for t in NAMES}
    until = lambda instant: {t: df.where(F.col("loaded_at") < F.lit(instant).cast("timestamp_ntz")) if "loaded_at" in df.columns else df for t, df in whole.items()}
    path = str(tmp_path / "t")
    refresh.build_profitability(until("2025-02-01 00:00:00"), path)
    refresh.refresh_profitability(until("2025-05-20 00:00:00"), path, "2025-02-01 00:00:00")
    before = files(path)
    months = refresh.refresh_profitability(whole, path, "2025-05-20 00:00:00")
    after = files(path)
    want = channel_profitability(*(whole[t] for t in NAMES))
    got = refresh.read_profitability(spark, path)
    assert got.columns == want.columns
    assert_same_rows(got.collect(), want.collect())
    changed = {part for part in before.keys() | after.keys() if before.get(part) != after.get(part)}
    assert changed <= {f"{refresh.MONTH}={m}" for m in months} and len(changed) < len(after) / 2
    assert refresh.refresh_profitability(whole, path, "2030-01-01 00:00:00") == [] and files(path) == after


def test_an_order_whose_date_moved_leaves_its_old_month(spark, tmp_path):
    orders = lambda *rows: spark.createDataFrame([("S1", "c", "d", day, "O", "10", 5, "IDR", status, "TNG", load) for day, status, load in rows],
                                                 "order_id string, customer_id string, distributor_id string, order_date string, sales_org string, "
                                                 "distribution_channel string, net_value int, currency string, status string, plant string, loaded_at string"
                                                 ).withColumn("order_date", F.to_date("order_date")).withColumn("loaded_at", F.col("loaded_at").cast("timestamp_ntz"))
    items = spark.createDataFrame([("S1-1", "S1", "M", 2, 5, "2024-01-02")], "item_id string, order_id string, material_id string, quantity int, net_value int, loaded_at string"
                                  ).withColumn("loaded_at", F.col("loaded_at").cast("timestamp_ntz"))
    market = spark.createDataFrame([], "ecom_order_id string, order_date date, product_sku string, quantity int, revenue int, platform_fee int, shipping_cost int, status string, loaded_at timestamp_ntz")
    sources = {"sales_items": items, "ecommerce_orders": market, "materials": spark.createDataFrame([("M", 1)], "material_id string, cost_price int")}
    first, moved, gone = ("2024-01-02", "new", "2024-01-02"), ("2024-03-01", "new", "2024-03-02"), ("2024-03-01", "cancelled", "2024-04-02")
    path = str(tmp_path / "t")
    refresh.build_profitability(sources | {"sales_orders": orders(first)}, path)
    refresh.refresh_profitability(sources | {"sales_orders": orders(first, moved)}, path, "2024-03-01")
    assert [str(r.sales_month) for r in refresh.read_profitability(spark, path).collect()] == ["2024-03-01"]
    refresh.refresh_profitability(sources | {"sales_orders": orders(first, moved, gone)}, path, "2024-04-01")
    assert files(path) == {}
