"""Column expressions: exact rounding, calendar parts and code decoding."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from tradelens.functions.calendar import iso_weekday, month_label_long, month_label_short, month_start
from tradelens.functions.codes import age_bucket, decode_channel, plant_city, price_segment
from tradelens.functions.numeric import exact_ratio, round_half_away


def test_exact_ratio_rounds_ties_away_from_zero(spark):
    rows = [(Decimal("12.345"), Decimal("100")), (Decimal("-12.345"), Decimal("100")),
            (Decimal("1"), Decimal("3")), (Decimal("2"), Decimal("3")), (Decimal("5"), Decimal("0")),
            (None, Decimal("1")), (Decimal("1"), None)]
    df = spark.createDataFrame(rows, "n decimal(12,3), d decimal(12,3)")
    got = [r[0] for r in df.select(exact_ratio("n", "d")).collect()]
    assert got == [12.35, -12.35, 33.33, 66.67, None, None, None]


def test_round_half_away_whole_and_one_place(spark):
    df = spark.createDataFrame([(Decimal("50.5"),), (Decimal("-50.5"),), (Decimal("2.25"),)], "v decimal(10,2)")
    assert [r[0] for r in df.select(round_half_away("v", 0)).collect()] == [51.0, -51.0, 2.0]
    assert [r[0] for r in df.select(round_half_away("v", 1)).collect()] == [50.5, -50.5, 2.3]


def test_iso_weekday_and_month_labels(spark):
    df = spark.createDataFrame([("2024-01-07 23:30:00",), ("2024-01-08 00:00:00",)], "s string")
    df = df.select(F.col("s").cast("timestamp_ntz").alias("t"))
    got = df.select(iso_weekday("t"), month_start("t"), month_label_long("t"), month_label_short("t")).collect()
    assert [r[0] for r in got] == [7, 1]
    assert str(got[0][1]) == "2024-01-01"
    assert got[0][2] == "January 2024" and got[0][3] == "Jan 2024"


def test_age_buckets_and_segments(spark):
    ages = spark.createDataFrame([(a,) for a in (-1, 30, 31, 60, 61, 90, 91)], "a int")
    assert [r[0] for r in ages.select(age_bucket("a")).collect()] == [
        "0-30 days", "0-30 days", "31-60 days", "31-60 days", "61-90 days", "61-90 days", "90+ days"]
    prices = spark.createDataFrame([(Decimal(p),) for p in ("0", "39999.99", "40000", "100000")], "p decimal(12,2)")
    assert [r[0] for r in prices.select(price_segment("p")).collect()] == ["mass", "mass", "mid", "premium"]


def test_decoding_is_exact(spark):
    df = spark.createDataFrame([("10", "TNG"), ("30", "XXX"), ("99", None), (None, "SBY"), (" 10", "tng")],
                               "c string, p string")
    got = df.select(decode_channel("c"), plant_city("p")).collect()
    assert [tuple(r) for r in got] == [("GT", "Tangerang"), ("Ecommerce", "XXX"), ("Unknown", None),
                                      ("Unknown", "Surabaya"), ("Unknown", "tng")]
