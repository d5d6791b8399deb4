"""Physical-plan properties: pruning, no Python in the hot path, one scan of the ledger."""

from __future__ import annotations

import re

import pytest

from tradelens.plans.erp import queries as erp
from tradelens.plans.retail import queries as retail


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_models(spark, small_dir):
    for fn in (retail.mart_revenue_summary, retail.mart_inventory_forecast, erp.mart_executive_summary,
               erp.int_product_margin, erp.brand_monthly_performance, erp.channel_profitability):
        text = plan_text(fn(spark, small_dir))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_inventory_aging_scans_movements_once(spark, small_dir):
    text = plan_text(erp.int_inventory_aging(spark, small_dir))
    assert text.count("inventory_movements.parquet") == 1


def test_scans_read_only_needed_columns(spark, small_dir):
    text = plan_text(erp.channel_sales_mix(spark, small_dir))
    schema_line = [line for line in text.splitlines() if "ReadSchema" in line][0]
    for unused in ("customer_id", "sales_org", "currency", "plant"):
        assert unused not in schema_line


@pytest.mark.parametrize("query, table", [
    (erp.brand_monthly_performance, "sales_items"), (erp.outlet_coverage, "sales_orders"),
    (retail.retail_category_mix, "order_items"), (retail.retail_reorder_alerts, "inventory")])
def test_fact_table_is_scanned_once(spark, small_dir, query, table):
    scans = re.findall(rf"FileScan parquet .*{table}\.parquet", plan_text(query(spark, small_dir)))
    assert len(scans) == 1
