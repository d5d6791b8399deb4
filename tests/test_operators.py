"""Generic building blocks on rows built here."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tradelens.functions.numeric import format_amount
from tradelens.operators import relational as rel
from tradelens.operators.ranking import equal_width_bins
from tradelens.sources.catalog import materialize_view, query_sql


def test_conform_rounds_before_integer_cast(spark):
    df = spark.createDataFrame([("12.49",), ("12.50",), (None,)], "q string")
    got = rel.conform_schema(df, StructType([StructField("q", IntegerType())])).collect()
    assert [r[0] for r in got] == [12, 13, None]


def test_filters_and_bands(spark):
    df = spark.createDataFrame([("a", 5), ("b", None), (None, 50)], "s string, v int")
    assert rel.filter_optional(df, "s", None).count() == 3
    assert rel.filter_exclude(df, "s", "a").count() == 1
    bands = df.select(rel.bucketize("v", [10, 40], ["low", "mid"], True, "high")).collect()
    assert [r[0] for r in bands] == ["low", "high", "high"]


def test_latest_event_and_balances(spark):
    ev = spark.createDataFrame([(1, "in", 3, 10), (1, "out", 5, 4), (2, "out", 1, 2)], "k int, t string, d int, q int")
    base = spark.createDataFrame([(1,), (2,)], "k int")
    got = {r["k"]: r["last_in"] for r in rel.join_latest_event(base, ev, ["k"], "d", F.col("t") == "in", "last_in").collect()}
    assert got == {1: 3, 2: None}
    bal = ev.groupBy("k").agg(rel.signed_balance(F.col("t") == "in", "q").alias("b"),
                              rel.conditional_sum(F.col("t") == "in", "q").alias("i")).orderBy("k").collect()
    assert [(r["b"], r["i"]) for r in bal] == [(6, 10), (-2, 0)]


def test_top_bottom_and_histogram(spark):
    df = spark.createDataFrame([(str(i), float(i)) for i in range(5)], "id string, v double")
    tb = rel.top_bottom(df, "v", "id", 2).collect()
    assert [(r["position"], r["place"], r["id"]) for r in tb] == [
        ("top", 1, "4"), ("top", 2, "3"), ("bottom", 1, "0"), ("bottom", 2, "1")]
    bins = equal_width_bins(spark.createDataFrame([(0,), (5,), (10,)], "a int"), "a", 2).orderBy("a").collect()
    assert [r["bin"] for r in bins] == [1, 2, 2]
    same = equal_width_bins(spark.createDataFrame([(7,), (7,)], "a int"), "a", 20).collect()
    assert {(r["bin"], r["bin_start"], r["bin_end"]) for r in same} == {(1, 7.0, 7.0)}


def test_amount_label_and_sql(spark):
    df = spark.createDataFrame([(1234567.89,)], "v double")
    assert df.select(format_amount("v")).first()[0] == "Rp 1,234,568"
    materialize_view(df, "amounts")
    assert query_sql(spark, "SELECT count(*) AS n FROM amounts WHERE v > :lo", {"lo": 10}).first()["n"] == 1
