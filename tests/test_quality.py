"""Repeated keys, and rows behind the counts of missing required values."""

from tradelens.plans.quality import checks, queries


def test_tasks_that_compare_keys_grow_in_number_and_not_in_size(spark, monkeypatch):
    monkeypatch.setattr(checks, "TASK_ROWS", 100)
    table = spark.range(2000).selectExpr("nullif(id % 1990, 5) AS k")
    found = checks.check_unique(table, "t", "k")
    assert sorted(map(tuple, found.collect())) == sorted(("t", "k", str(k), 2) for k in range(10) if k != 5)
    assert found.rdd.getNumPartitions() == 20


def test_rows_with_missing_values_on_request(spark, tmp_path):
    rows = [(1, "a", "kg"), (2, None, "kg"), (3, "", "g"), (None, "d", None)]
    for name in queries.RETAIL_TABLES + queries.ERP_TABLES:
        spark.createDataFrame(rows, "ingredient_id int, ingredient_name string, unit string").write.parquet(str(tmp_path / f"{name}.parquet"))
    found = queries.required_value_check(spark, str(tmp_path), rows_of="ingredients").collect()
    assert {tuple(r) for r in found} == {(2, None, "kg"), (None, "d", None)}
