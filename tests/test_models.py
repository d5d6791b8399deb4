"""Hand-computed cases for the models, on small rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tradelens.plans.erp import models as erp
from tradelens.plans.retail import models as retail
from tradelens.sources import schemas

D = Decimal


def ts(s):
    return dt.datetime.fromisoformat(s)


def orders_frame(spark, rows):
    return spark.createDataFrame(rows, schemas.POS_ORDERS)


def branches_frame(spark, rows=((1, "Alpha"),)):
    return spark.createDataFrame([(b, n, None, None, None, None) for b, n in rows], schemas.BRANCHES)


def test_stg_orders_keeps_paid_and_adds_calendar(spark):
    o = orders_frame(spark, [(1, 1, ts("2024-01-07 23:30:00"), 2, "cash", D("10")),
                             (2, 1, ts("2024-01-07 23:30:00"), 2, "cash", D("0")),
                             (3, 1, ts("2024-01-07 23:30:00"), 2, "cash", D("-5")),
                             (1, 1, ts("2024-01-07 23:30:00"), 2, "cash", D("10"))])
    rows = retail.stg_orders(o).collect()
    assert len(rows) == 1 and rows[0]["order_hour"] == 23 and rows[0]["day_of_week"] == 7


def test_revenue_summary_growth_skips_gap_months(spark):
    o = orders_frame(spark, [(1, 1, ts("2024-01-05 10:00:00"), 1, "cash", D("40")),
                             (2, 1, ts("2024-01-06 10:00:00"), 1, "cash", D("61")),
                             (3, 1, ts("2024-03-02 10:00:00"), 1, "cash", D("202"))])
    daily = retail.int_daily_sales(o, branches_frame(spark))
    rows = retail.mart_revenue_summary(daily).collect()
    assert [r["month"].month for r in rows] == [3, 1]
    assert [r["avg_ticket_size"] for r in rows] == [202.0, 51.0]
    assert [r["running_total_revenue"] for r in rows] == [D("303.00"), D("101.00")]
    assert [r["mom_growth_pct"] for r in rows] == [100.0, None]
    cal = retail.mart_revenue_summary(daily, calendar=True).collect()
    assert [r["mom_growth_pct"] for r in cal] == [None, None]


def test_menu_pareto_sums_rounded_shares(spark):
    items = spark.createDataFrame(
        [(i, i, i, 1, D("100"), D("100")) for i in (1, 2, 3)], schemas.ORDER_ITEMS)
    products = spark.createDataFrame(
        [(i, f"p{i}", "Main", D("100"), D("50"), True) for i in (1, 2, 3)], schemas.PRODUCTS)
    perf = retail.int_product_performance(items, products)
    rows = retail.mart_menu_analytics(perf).collect()
    assert [r["revenue_rank"] for r in rows] == [1, 1, 1]
    assert [r["cumulative_revenue_share_pct"] for r in rows] == [33.33, 66.66, 99.99]


def test_unknown_product_line_is_kept_with_nulls(spark):
    items = spark.createDataFrame([(1, 1, 999, 2, D("10"), D("20"))], schemas.ORDER_ITEMS)
    products = spark.createDataFrame([(1, "p1", "Main", D("10"), D("5"), True)], schemas.PRODUCTS)
    row = retail.stg_order_items(items, products).first()
    assert row["product_name"] is None and row["gross_profit"] is None
    assert retail.menu_popularity(items, products).count() == 0


def test_inventory_forecast_flags_on_exact_cover(spark):
    # 720 portions of product 1 at 0.25 over 180 days: usage 1 per day.
    orders = orders_frame(spark, [(1, 1, ts("2025-01-01 10:00:00"), 1, "cash", D("10"))])
    items = spark.createDataFrame([(1, 1, 1, 720, D("1"), D("720"))], schemas.ORDER_ITEMS)
    stock = spark.createDataFrame([
        (1001, 1, 1, D("3.00"), "kg", ts("2025-06-10 00:00:00")),
        (2001, 2, 1, D("3.04"), "kg", ts("2025-06-10 00:00:00")),
        (1009, 1, 9, D("4.50"), "kg", ts("2025-06-10 00:00:00"))], schemas.INVENTORY)
    stock = stock.withColumn("branch_id", F.when(F.col("inventory_id") == 2001, 1).otherwise(F.col("branch_id")))
    ingredients = spark.createDataFrame([(1, "flour", "kg", None, D("2")), (9, "salt", "kg", None, D("1"))],
                                        schemas.INGREDIENTS)
    out = retail.mart_inventory_forecast(stock, ingredients, branches_frame(spark), orders, items,
                                         retail.recipe_frame(spark)).orderBy("inventory_id").collect()
    got = {r["inventory_id"]: (r["est_daily_usage"], r["days_of_stock_remaining"], r["reorder_flag"]) for r in out}
    assert got[1001] == (1.0, 3.0, True)
    assert got[2001] == (1.0, 3.0, False)
    assert got[1009] == (1.5, 3.0, True)


def test_sales_orders_status_channel_plant(spark):
    rows = [("A", None, None, dt.date(2024, 1, 1), "1000", "99", D("1"), "IDR", "created", "XXX", ts("2024-01-01 00:00:00")),
            ("B", None, None, dt.date(2024, 1, 1), "1000", "10", D("1"), "IDR", "cancelled", "TNG", ts("2024-01-01 00:00:00")),
            ("C", None, None, dt.date(2024, 1, 1), "1000", "10", D("1"), "IDR", None, "TNG", ts("2024-01-01 00:00:00")),
            ("D", None, None, dt.date(2024, 1, 1), "1000", "10", D("1"), "IDR", "created", "TNG", ts("2024-01-01 00:00:00")),
            ("D", None, None, dt.date(2024, 1, 1), "1000", "10", D("1"), "IDR", "cancelled", "TNG", ts("2024-01-02 00:00:00"))]
    got = erp.stg_sales_orders(spark.createDataFrame(rows, schemas.SALES_ORDERS)).collect()
    assert [(r["order_id"], r["distribution_channel"], r["plant_city"]) for r in got] == [("A", "Unknown", "XXX")]


def test_aging_buckets_and_transfers(spark):
    def mv(i, mat, typ, q, d):
        return (str(i), mat, "TNG", typ, D(q), dt.date.fromisoformat(d), None, None)
    rows = [mv(1, "M1", "101", "10", "2025-06-01"), mv(2, "M1", "301", "4", "2025-06-02"),
            mv(3, "M1", "601", "6", "2025-06-03"), mv(4, "M2", "101", "12.50", "2025-03-13"),
            mv(5, "M3", "101", "12.49", "2025-03-12")]
    moves = spark.createDataFrame(rows, schemas.INVENTORY_MOVEMENTS)
    mats = spark.createDataFrame([], schemas.MATERIALS)
    got = {r["material_id"]: r for r in erp.int_inventory_aging(moves, mats).collect()}
    assert "M1" not in got
    assert got["M2"]["current_quantity"] == 13 and got["M2"]["stock_age_days"] == 90
    assert got["M2"]["age_bucket"] == "61-90 days"
    assert got["M3"]["current_quantity"] == 12 and got["M3"]["age_bucket"] == "90+ days"
    flags = {r["material_id"]: r["dead_stock_flag"]
             for r in erp.mart_inventory_optimization(erp.int_inventory_aging(moves, mats)).collect()}
    assert flags == {"M2": False, "M3": True}


def test_channel_shares_and_executive_summary(spark):
    day, t0 = dt.date(2024, 5, 3), ts("2024-05-03 00:00:00")
    so = spark.createDataFrame([
        ("A", "c", "d", day, "1000", "10", D("600"), "IDR", "invoiced", "TNG", t0),
        ("B", "c", "d", day, "1000", "30", D("100"), "IDR", "invoiced", "TNG", t0)], schemas.SALES_ORDERS)
    ec = spark.createDataFrame([
        ("E1", "p", day, "M", 1, D("300"), None, None, None, None, "paid", t0),
        ("E2", "p", day, "M", 1, D("50"), None, None, None, None, "returned", t0)], schemas.ECOMMERCE_ORDERS)
    stacked = sorted((r["channel"], r["channel_share_pct"]) for r in erp.int_channel_sales(so, ec).collect())
    assert stacked == [("Ecommerce", 10.0), ("Ecommerce", 30.0), ("GT", 60.0)]
    merged = sorted((r["channel"], r["channel_share_pct"]) for r in erp.int_channel_sales(so, ec, True).collect())
    assert merged == [("Ecommerce", 40.0), ("GT", 60.0)]
    summary = erp.mart_executive_summary(erp.int_channel_sales_exact(so, ec)).first()
    assert summary["ecommerce_share_pct"] == 40.0 and summary["total_orders"] == 3


def test_yearly_growth_counts_rows_unless_consolidated(spark):
    rows_so, rows_ec = [], []
    for m in range(13):
        d = dt.date(2023 + (m // 12), m % 12 + 1, 1)
        t = ts(f"{d.isoformat()} 00:00:00")
        rows_so.append((f"S{m}", "c", "d", d, "1000", "30", D("100"), "IDR", "invoiced", "TNG", t))
        rows_ec.append((f"E{m}", "p", d, "M", 1, D("50"), None, None, None, None, "paid", t))
    so = spark.createDataFrame(rows_so, schemas.SALES_ORDERS)
    ec = spark.createDataFrame(rows_ec, schemas.ECOMMERCE_ORDERS)
    stacked = erp.int_channel_sales(so, ec).where(F.col("yoy_growth_pct").isNotNull())
    assert stacked.agg(F.min("sales_month")).first()[0] == dt.date(2023, 7, 1)
    merged = erp.int_channel_sales(so, ec, True).where(F.col("yoy_growth_pct").isNotNull())
    assert [r["sales_month"] for r in merged.collect()] == [dt.date(2024, 1, 1)]


def test_distributor_zero_limit_and_orphan(spark):
    t0, day = ts("2024-01-01 00:00:00"), dt.date(2024, 1, 1)
    so = spark.createDataFrame([
        ("A", "c1", "DST0001", day, "1000", "10", D("100"), "IDR", "invoiced", "TNG", t0),
        ("B", "c2", "DST9999", day, "1000", "10", D("50"), "IDR", "invoiced", "TNG", t0)], schemas.SALES_ORDERS)
    dist = spark.createDataFrame([("DST0001", "One", "Java", None, None, D("0"), None, None, True)],
                                 schemas.DISTRIBUTORS)
    perf = {r["distributor_id"]: r for r in erp.int_distributor_performance(so, dist).collect()}
    assert perf["DST0001"]["credit_utilization_pct"] is None
    assert perf["DST9999"]["region"] is None
    card = [r["distributor_id"] for r in erp.distributor_scorecard(so, dist).collect()]
    assert card == ["DST0001"]


def test_gl_postings_balance(spark, small_dir):
    from tradelens.plans.erp.ledger import sales_postings
    from tradelens.sources.tables import read_table
    p = sales_postings(read_table(spark, small_dir, "sales_orders"))
    sides = p.groupBy("document_number").agg(
        F.sum(F.when(F.col("posting_type") == "debit", F.col("amount"))).alias("dr"),
        F.sum(F.when(F.col("posting_type") == "credit", F.col("amount"))).alias("cr"))
    assert sides.where(~F.col("dr").eqNullSafe(F.col("cr"))).count() == 0
    assert p.select("posting_id").distinct().count() == p.count()
