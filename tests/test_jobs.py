"""Refresh jobs: an incremental refresh leaves the same tables as a full one, all found by name."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tradelens.plans import jobs, warehouse
from tradelens.plans.erp import queries as erp
from tradelens.plans.retail import models
from tradelens.plans.retail import queries as retail
from tradelens.sources.tables import ERP_TABLES, RETAIL_TABLES, read_table

TIMES = {"pos_orders": "order_date", "inventory": "last_updated", "sales_orders": "loaded_at", "sales_items": "loaded_at", "ecommerce_orders": "loaded_at"}


@pytest.mark.parametrize("business", ["retail", "erp"])
def test_incremental_refresh_leaves_the_tables_of_a_full_one(spark, small_dir, tmp_path, business):
    names = RETAIL_TABLES if business == "retail" else ERP_TABLES
    whole = {t: read_table(spark, small_dir, t) for t in names}
    before = {t: df.where(F.col(TIMES[t]) < F.lit("2025-01-01").cast("timestamp_ntz")) if t in TIMES else df for t, df in whole.items()}
    if business == "retail":
        run = lambda sources, space, **more: jobs.retail_refresh(spark, sources, f"{tmp_path}/{space}", namespace=space, **more)
        run(before, "step")
        run(whole, "step", incremental=True)
    else:
        run = lambda sources, space, **more: jobs.erp_refresh(spark, sources, f"{tmp_path}/{space}", namespace=space, **more)
        run(before, "step")
        run(whole, "step", tables=jobs.ERP_INCREMENTAL_TABLES)
    run(whole, "full")
    tables = [f"{layer}.{t.name}" for layer in ("raw", "marts", "analytics") for t in spark.catalog.listTables(f"full_{layer}") if not t.isTemporary]
    assert len(tables) == (13 if business == "retail" else 14)
    for table in tables:
        step, full = spark.table(f"step_{table}"), spark.table(f"full_{table}")
        assert step.columns == full.columns and not any(c.startswith("__") for c in full.columns)
        assert_same_rows(step.collect(), full.collect())
    for layer in ("raw", "marts", "analytics"):
        for space in ("step", "full"):
            spark.sql(f"DROP DATABASE {space}_{layer} CASCADE")


def test_published_tables_are_found_by_name(spark, small_dir, tmp_path):
    sources = {t: read_table(spark, small_dir, t) for tables in warehouse.SOURCES.values() for t in tables}
    first = warehouse.publish_warehouse(spark, sources, str(tmp_path), "one_").collect()
    assert len(first) == 29 and {(r.business, r.layer) for r in first} == {(b, k) for b in ("retail", "erp") for k in ("raw", "marts", "analytics")}
    warehouse.publish_warehouse(spark, {t: df.limit(3) for t, df in sources.items()}, str(tmp_path), "two_")
    assert spark.table("two_erp_raw.materials").count() == 3
    assert_same_rows(warehouse.publish_warehouse(spark, sources, str(tmp_path), "one_").collect(), first)
    for module, names in ((retail, ["retail_marts.mart_menu_analytics", "retail_analytics.peak_hours"]), (erp, ["erp_marts.mart_distribution_network"])):
        for name in names:
            assert_same_rows(spark.table(f"one_{name}").collect(), getattr(module, name.split(".")[1])(spark, small_dir).collect())


@pytest.mark.parametrize("business", ["retail", "erp"])
def test_models_share_the_sums_that_they_start_from(spark, small_dir, business):
    raw = {t: read_table(spark, small_dir, t) for t in RETAIL_TABLES + ERP_TABLES}
    built = jobs.retail_models(spark, raw) if business == "retail" else jobs.erp_models(raw)
    totals = jobs.retail_totals(raw) if business == "retail" else jobs.erp_totals(raw)
    kept_in = lambda: {name for (_, name), df in built.items()
                       if "InMemoryRelation" in df.select("*")._jdf.queryExecution().withCachedData().toString()}
    with jobs.kept(totals):
        assert kept_in() == {name for _, name in built} - {"mart_inventory_forecast", "mart_inventory_optimization"}
    assert not kept_in()


def test_an_order_counts_once_for_products_of_one_name(spark):
    lines = spark.createDataFrame([(1, 7, 1, 2, Decimal(10)), (2, 7, 2, 1, Decimal(5)), (3, 8, 2, 1, Decimal(5)), (4, 8, 3, 1, Decimal(1))],
                                  "item_id long, order_id long, product_id int, quantity int, subtotal decimal(10,2)")
    products = spark.createDataFrame([(1, "Tea", None), (2, "Tea", None), (3, "Cake", "Sides")],
                                     "product_id int, product_name string, category string")
    found = {tuple(r)[0]: (r.total_quantity, r.order_count) for r in models.menu_popularity(lines, products).collect()}
    assert found == {"Tea": (4, 2), "Cake": (1, 1)}
