"""Loads, landing folders, CSV files and file streams, on rows built here."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import Observation

from tests.compare import assert_same_rows
from tradelens.plans.retail import models as retail
from tradelens.sources import files, landing, loads, queries, schemas
from tradelens.streaming import upsert

D = Decimal


def ts(s):
    return dt.datetime.fromisoformat(s)


def fresh(prefix):
    return tempfile.mkdtemp(prefix=f"{prefix}-")


def test_merge_upsert_replaces_keys_and_is_idempotent(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    batch = spark.createDataFrame([(2, "c"), (3, "d")], "k int, v string")
    once = loads.merge_upsert(target, batch, ["k"])
    twice = loads.merge_upsert(once, batch, ["k"])
    assert sorted(map(tuple, twice.collect())) == [(1, "a"), (2, "c"), (3, "d")]


def test_versioned_merge_ignores_older_updates(spark):
    target = spark.createDataFrame([(1, 5, "new")], "k int, ver int, v string")
    batch = spark.createDataFrame([(1, 3, "old"), (2, 1, "x")], "k int, ver int, v string")
    got = loads.merge_upsert(target, batch, ["k"], "ver")
    assert sorted(map(tuple, got.collect())) == [(1, 5, "new"), (2, 1, "x")]


def test_load_merge_keeps_table_readable_and_reruns_cleanly(spark):
    path = os.path.join(fresh("merge"), "t")
    b1 = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    b2 = spark.createDataFrame([(2, "c"), (3, "d")], "k int, v string")
    loads.load_merge(spark, b1, path, ["k"])
    loads.load_merge(spark, b2, path, ["k"])
    loads.load_merge(spark, b2, path, ["k"])
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == [(1, "a"), (2, "c"), (3, "d")]
    assert [n for n in os.listdir(os.path.dirname(path)) if "__staging" in n] == []


def test_cursor_extract_strict_and_lookback(spark):
    rows = [(i, 1, ts(t), 1, "cash", D("1")) for i, t in
            enumerate(["2025-01-01 09:59:00", "2025-01-01 10:00:00", "2025-01-01 10:01:00"])]
    df = spark.createDataFrame(rows, schemas.POS_ORDERS)
    mark = "2025-01-01 10:00:00"
    assert [r["order_id"] for r in loads.extract_after_cursor(df, "order_date", mark).collect()] == [2]
    back = loads.extract_after_cursor(df, "order_date", mark, timedelta(minutes=1))
    assert sorted(r["order_id"] for r in back.collect()) == [0, 1, 2]


@pytest.mark.parametrize("mark, expected", [("2020-01-01 00:00:00", None), ("2999-01-01 00:00:00", "2999-01-01 00:00:00")])
def test_cursor_extract_reports_its_new_mark(spark, small_dir, mark, expected):
    report = Observation()
    rows = queries.orders_cursor_extract(spark, small_dir, mark, report=report).collect()
    assert report.get["mark"] == (ts(expected) if expected else max(r["order_date"] for r in rows))


def test_cursor_filter_reaches_parquet_scan(spark, small_dir):
    from tradelens.sources.tables import read_table
    df = loads.extract_after_cursor(read_table(spark, small_dir, "pos_orders"), "order_date", "2025-01-01 00:00:00")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThan(order_date" in plan


def test_landing_round_trip_is_exact(spark, small_dir):
    from tradelens.sources.tables import read_table
    src = read_table(spark, small_dir, "sales_orders")
    folder = fresh("landing")
    landing.land_jsonl(src, folder, "1")
    before = landing.read_landing_history(spark, folder, schemas.SALES_ORDERS).collect()
    landing.land_jsonl(src, folder, "2")
    hist = landing.read_landing_history(spark, folder, schemas.SALES_ORDERS)
    one = hist.where("load_id = '1'").collect()
    assert_same_rows(one, before)
    assert_same_rows([tuple(r)[:-1] for r in one], src.collect())
    assert hist.count() == 2 * src.count()
    assert any(n.endswith(".json.gz") for n in os.listdir(os.path.join(folder, "load_id=1")))


def test_microsecond_timestamps_survive_landing(spark):
    rows = [("A", None, None, dt.date(2024, 1, 1), "1000", "10", D("12.50"), "IDR", " Invoiced ", None,
             ts("2024-01-01 10:00:00.000001"))]
    df = spark.createDataFrame(rows, schemas.SALES_ORDERS)
    folder = fresh("landing-us")
    landing.land_jsonl(df, folder, "1")
    back = landing.scan_jsonl(spark, folder, schemas.SALES_ORDERS).first()
    assert back["loaded_at"] == ts("2024-01-01 10:00:00.000001")
    assert back["status"] == " Invoiced " and back["net_value"] == D("12.50") and back["plant"] is None


def test_scan_of_missing_folder_is_empty(spark):
    missing = os.path.join(fresh("none"), "absent")
    assert landing.scan_jsonl(spark, missing, schemas.ECOMMERCE_ORDERS).count() == 0


def test_csv_round_trip_keeps_spaces_and_nulls(spark):
    rows = [(1, None, ts("2024-01-01 10:00:00.5"), None, " qris ", D("1.50")),
            (2, 3, ts("2024-01-02 11:00:00"), 2, "CASH", D("-2.00"))]
    df = spark.createDataFrame(rows, schemas.POS_ORDERS)
    folder = fresh("csv")
    files.write_csv(df, folder)
    back = files.scan_csv(spark, folder, schemas.POS_ORDERS).collect()
    assert_same_rows(back, rows)


def test_append_evolving_widens_schema(spark):
    path = os.path.join(fresh("evolve"), "t")
    spark.createDataFrame([(1, "a")], "k int, v string").write.parquet(path)
    got = loads.append_evolving(spark.createDataFrame([(2, "b", 7)], "k int, v string, extra int"), path)
    assert got.columns == ["k", "v", "extra"]
    assert sorted(map(tuple, got.collect())) == [(1, "a", None), (2, "b", 7)]


def test_stream_upsert_survives_restart_and_replay(spark):
    inbox, target, ckpt = fresh("inbox"), os.path.join(fresh("target"), "t"), fresh("ckpt")
    newer = [(1, 1, 1, D("5"), "kg", ts("2025-01-02 00:00:00"))]
    older = [(1, 1, 1, D("9"), "kg", ts("2025-01-01 00:00:00")), (2, 1, 2, D("1"), "kg", ts("2025-01-01 00:00:00"))]
    spark.createDataFrame(newer, schemas.INVENTORY).write.mode("append").parquet(inbox)
    upsert.stream_upsert(spark, inbox, schemas.INVENTORY, target, ckpt, ["inventory_id"], "last_updated")
    spark.createDataFrame(older, schemas.INVENTORY).write.mode("append").parquet(inbox)
    upsert.stream_upsert(spark, inbox, schemas.INVENTORY, target, ckpt, ["inventory_id"], "last_updated")
    again = upsert.stream_upsert(spark, inbox, schemas.INVENTORY, target, ckpt, ["inventory_id"], "last_updated")
    assert sorted((r["inventory_id"], r["quantity"]) for r in again.collect()) == [(1, D("5.00")), (2, D("1.00"))]


def test_daily_sales_stream_equals_batch(spark):
    rows = [(1, 1, ts("2024-01-01 10:00:00"), 2, "cash", D("10")),
            (2, None, ts("2024-01-01 11:00:00"), None, "cash", D("5")),
            (3, 1, ts("2024-01-02 10:00:00"), 1, "qris", D("0"))]
    late = [(4, 1, ts("2024-01-01 12:00:00"), 3, "cash", D("7")), (1, 1, ts("2024-01-01 10:00:00"), 2, "cash", D("10"))]
    inbox, target, ckpt = fresh("inbox"), os.path.join(fresh("daily"), "t"), fresh("ckpt")
    spark.createDataFrame(rows, schemas.POS_ORDERS).write.mode("append").parquet(inbox)
    upsert.daily_sales_stream(spark, inbox, schemas.POS_ORDERS, target, ckpt)
    spark.createDataFrame(late, schemas.POS_ORDERS).write.mode("append").parquet(inbox)
    streamed = upsert.daily_sales_stream(spark, inbox, schemas.POS_ORDERS, target, ckpt)
    branches = spark.createDataFrame([(1, "A", None, None, None, None)], schemas.BRANCHES)
    batch = retail.int_daily_sales(spark.createDataFrame(rows + late, schemas.POS_ORDERS), branches)
    assert_same_rows(upsert.with_branch_names(streamed, branches).collect(), batch.collect())


def test_streamed_orders_of_a_month_share_a_file(spark):
    rows = [(k, k % 3, ts("2024-01-01 10:00:00") + timedelta(days=k % 60), 2, "cash", D("10")) for k in range(600)]
    inbox, target = fresh("inbox"), os.path.join(fresh("daily"), "t")
    spark.createDataFrame(rows, schemas.POS_ORDERS).repartition(4).write.mode("append").parquet(inbox)
    daily = upsert.daily_sales_stream(spark, inbox, schemas.POS_ORDERS, target, fresh("ckpt"))
    assert daily.groupBy().sum("daily_orders").first()[0] == 600
    assert [len(spark.read.parquet(p).inputFiles()) for p in (target, f"{target}_orders")] == [2, 2]


def test_failed_replacement_keeps_the_old_table(spark, tmp_path):
    path = str(tmp_path / "table")
    loads.write_replacing(spark.range(3), path)
    broken = spark.range(3).selectExpr("if(id = 2, raise_error('made to fail'), id) AS id")
    with pytest.raises(Exception, match="made to fail"):
        loads.write_replacing(broken, path)
    assert spark.read.parquet(path).count() == 3
    loads.write_replacing(spark.read.parquet(path).union(spark.range(2)), path)
    assert spark.read.parquet(path).count() == 5


def test_table_as_of_a_load_counts_ids_as_numbers(spark, tmp_path):
    for load, quantity in (("9", 1), ("10", 2), ("11", 3)):
        row = (1, 1, 1, D(quantity), "kg", ts("2025-01-01 00:00:00") + timedelta(days=int(load)))
        landing.land_jsonl(spark.createDataFrame([row], schemas.INVENTORY), str(tmp_path), load)
    at = lambda load: [r["quantity"] for r in landing.read_as_of_load(spark, str(tmp_path), schemas.INVENTORY, ["inventory_id"], "last_updated", load).collect()]
    assert [at("8"), at("9"), at("10"), at("11")] == [[], [1], [2], [3]]


def test_parquet_files_are_found_at_any_depth(spark, tmp_path):
    assert landing.scan_parquet(spark, str(tmp_path / "absent"), schemas.INVENTORY).count() == 0
    for folder in ("a", "b/c"):
        spark.range(2).write.parquet(str(tmp_path / folder))
    assert sorted(r["id"] for r in landing.scan_parquet(spark, str(tmp_path)).collect()) == [0, 0, 1, 1]
