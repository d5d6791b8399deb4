"""Ledger close, order history, outlets and demand forecast, on small rows built here and on the sample tables."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tradelens.plans.erp import close, forecast, history, outlets, queries
from tradelens.sources.schemas import SALES_ORDERS
from tradelens.sources.tables import read_table

D = Decimal
POSTINGS = ("posting_id string, document_number string, posting_date date, gl_account string, amount decimal(15,2), "
            "posting_type string, loaded_at timestamp_ntz")


def at(text):
    return dt.datetime.fromisoformat(text)


def test_close_carries_balances_over_gap_months_and_sets_faulty_documents_aside(spark, tmp_path):
    rows, load = [], at("2024-06-01 00:00:00")

    def post(doc, date, debit, credit, amount, credited=None, kind="Credit ", loaded=load):
        for account, value, side in ((debit, amount, " DEBIT"), (credit, credited or amount, kind)):
            rows.append((f"{doc}-{account}", doc, dt.date.fromisoformat(date), account, D(value), side, loaded))

    post("A", "2024-01-31", "1200", "4000", "10.00")
    post("A", "2024-01-31", "1200", "4000", "12.00", loaded=at("2024-06-02 00:00:00"))  # corrected
    post("B", "2024-04-01", "1100", "1200", "5.00")
    post("cent", "2024-05-01", "1200", "4000", "7.00", credited="7.01")
    post("odd", "2024-05-01", "1200", "4000", "7.00", kind="transfer")
    post(None, "2024-05-01", "1200", "4000", "3.00")
    table = spark.createDataFrame(rows + rows[:2], POSTINGS)
    got = close.close_months(table, str(tmp_path)).orderBy("gl_account", "month").collect()
    month = lambda m: dt.date(2024, m, 1)
    assert [tuple(r) for r in got] == [
        ("1100", month(4), D(0), D(5), D(0), D(5)),
        ("1200", month(1), D(0), D(12), D(0), D(12)), ("1200", month(2), D(12), D(0), D(0), D(12)),
        ("1200", month(3), D(12), D(0), D(0), D(12)), ("1200", month(4), D(12), D(0), D(5), D(7)),
        ("4000", month(1), D(0), D(0), D(12), D(-12)), ("4000", month(2), D(-12), D(0), D(0), D(-12)),
        ("4000", month(3), D(-12), D(0), D(0), D(-12)), ("4000", month(4), D(-12), D(0), D(0), D(-12))]
    aside = spark.read.parquet(f"{tmp_path}/postings_set_aside").groupBy("document_number", "reason").count().collect()
    assert set(map(tuple, aside)) == {("cent", "unbalanced", 2), ("odd", "unknown type", 2), (None, "no document", 2)}


def test_closed_months_balance(spark, small_dir):
    months = close.finance_monthly_close(spark, small_dir).groupBy("month").agg(F.sum("debit_total") - F.sum("credit_total"), F.sum("closing_balance"))
    assert {tuple(r)[1:] for r in months.collect()} == {(D(0), D(0))}


def plain_states(landings):
    """States by order from (order_id, status, value, loaded_at)."""
    out = []
    for order in {r[0] for r in landings}:
        states = []
        for row in sorted({r for r in landings if r[0] == order}, key=lambda r: r[3]):
            if not states or states[-1][1:3] != row[1:3]:
                states.append(row)
        ends = [s[3] for s in states[1:]] + [None]
        out += [(*s[:3], k + 1, s[3], end) for k, (s, end) in enumerate(zip(states, ends))]
    return out


@pytest.mark.parametrize("buckets", [1, 5])
def test_history_extended_by_later_landings_equals_history_of_all(spark, tmp_path, buckets):
    draw = random.Random(buckets)
    schema = "order_id string, status string, value int, loaded_at timestamp_ntz"
    landings = [(f"S{draw.randrange(9)}", draw.choice(["new", "new ", None]), draw.choice([1, None]), at("2024-01-01 00:00:00") + dt.timedelta(hours=h))
                for h in range(120)]
    path = str(tmp_path / "history")
    for part in (landings[:50], landings[30:90], landings[90:], []):
        draw.shuffle(part)
        stored = history.extend_history(spark.createDataFrame(part + part[:9], schema), path, buckets)
    want = plain_states(landings)
    assert_same_rows(stored.collect(), want)
    assert_same_rows(history.order_states(spark.createDataFrame(landings, schema)).collect(), want)


def test_current_states_are_the_newest_landings(spark, small_dir):
    landings = read_table(spark, small_dir, "sales_orders")
    last = history.order_states(landings).where("valid_to is null").drop("version", "valid_from", "valid_to")
    assert_same_rows(last.collect(), queries.m.current_sales_orders(landings).drop("loaded_at").select(last.columns).collect())


def test_outlets_of_months_without_orders(spark):
    customers = spark.createDataFrame([("a", "East", None), ("b", "East", dt.date(2024, 2, 9)), ("c", None, dt.date(2030, 1, 1)), ("d", None, None)],
                                      "customer_id string, region string, created_date date")
    order = lambda k, c, day: (k, c, "D", dt.date.fromisoformat(day), "O", "10", D(100), "IDR", "new", "TNG", at("2024-06-01 00:00:00"))
    orders = spark.createDataFrame([order("1", "b", "2024-01-05"), order("2", "a", "2024-04-01"), order("3", "a", "2024-04-30"), order("4", "x", "2024-09-01")],
                                   SALES_ORDERS)
    got = outlets.outlet_penetration_monthly(customers, orders).orderBy(F.asc_nulls_first("region"), "month").collect()
    east = [tuple(r)[2:] for r in got if r.region]
    assert east == [(1, 1, 1, 0, D(100), 100.0), (1, 0, 0, 1, D(0), 0.0), (1, 0, 0, 0, D(0), 0.0), (2, 1, 1, 0, D(200), 50.0)]
    assert [tuple(r)[2:] for r in got if not r.region] == [(1, 0, 0, 0, D(0), 0.0)] * 4


def test_forecast_beats_the_mean_of_eight_weeks(spark, mid_dir):
    s = lambda name: read_table(spark, mid_dir, name)
    quantities = forecast.daily_quantities(s("sales_items"), s("sales_orders"), s("materials")).toPandas()
    got = forecast.forecast_demand(spark.createDataFrame(quantities)).toPandas()
    table = quantities.pivot(index="day", columns="brand", values="quantity").fillna(0).astype(float)
    first = got.forecast_date.min()
    base = table[(table.index < first) & (table.index >= first - dt.timedelta(days=56))].sum() / 56
    error = lambda f: float(np.sqrt(((f - got.actual_quantity) ** 2).mean()))
    assert len(got) == 28 * table.shape[1] and (got.forecast_quantity >= 0).all()
    assert error(got.forecast_quantity) < 0.9 * error(got.brand.map(base))


def test_forecast_learns_nothing_from_its_own_days(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=k) for k in range(60)]
    rows = lambda last: spark.createDataFrame([("A", d, 5 + k % 7 if k < 32 else last) for k, d in enumerate(days)] + [("late", days[-1], 3)],
                                              "brand string, day date, quantity long")
    got = [{r.forecast_date: r.forecast_quantity for r in forecast.forecast_demand(rows(last)).collect()} for last in (0, 900)]
    assert got[0] == got[1] and sorted(got[0]) == days[-28:]
    assert forecast.forecast_demand(rows(1).where("brand = 'late'")).count() == 0
