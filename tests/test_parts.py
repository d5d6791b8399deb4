"""Tables stored in parts: only touched parts change, failures lose nothing, old versions don't pile up."""

from __future__ import annotations

import os
import random

import pytest

from tradelens.sources import loads, parts
from tradelens.sources.storage import _move


def files(path):
    """Name and time of each data file, by part."""
    return {name: sorted((f, os.stat(os.path.join(path, name, f)).st_mtime_ns) for f in os.listdir(os.path.join(path, name)))
            for name in os.listdir(path) if name.startswith(f"{parts.BUCKET}=")}


def frame(spark, rows):
    return spark.createDataFrame(rows, "k int, ver int, v string")


def rows(spark, path):
    return sorted(map(tuple, parts.read_buckets(spark, path).collect()), key=str)


@pytest.mark.parametrize("buckets", [1, 7])
def test_merges_in_any_order_keep_the_newest_rows(spark, tmp_path, buckets):
    draw = random.Random(buckets)
    batches = [[(draw.choice([None, *range(12)]), v, f"{v}") for v in draw.sample(range(1000), 15)] for _ in range(4)]
    newest = {}
    for k, ver, v in sorted(sum(batches, []), key=lambda r: r[1]):
        newest[k] = (k, ver, v)
    for order in (batches, batches[::-1] + batches[:1]):
        path = str(tmp_path / f"t{order is batches}")
        for batch in order:
            parts.merge_into_buckets(frame(spark, batch + batch[:2]), path, ["k"], "ver", buckets)
        assert rows(spark, path) == sorted(newest.values(), key=str)
        assert parts.read_buckets(spark, path).columns == ["k", "ver", "v"]


def test_untouched_buckets_keep_their_files(spark, tmp_path):
    path = str(tmp_path / "t")
    parts.merge_into_buckets(frame(spark, [(k, 1, "old") for k in range(50)]), path, ["k"], "ver", 8)
    before = files(path)
    touched = parts.merge_into_buckets(frame(spark, [(3, 2, "new"), (3, 0, "older")]), path, ["k"], "ver", 5)
    after = files(path)
    assert len(touched) == 1 and set(before) == set(after)
    assert [name for name in before if before[name] != after[name]] == touched
    assert parts.merge_into_buckets(frame(spark, []), path, ["k"], "ver") == []
    assert files(path) == after
    assert (3, 2, "new") in rows(spark, path) and len(rows(spark, path)) == 50


def test_a_failed_merge_leaves_the_old_rows(spark, tmp_path):
    path = str(tmp_path / "t")
    parts.merge_into_buckets(frame(spark, [(k, 1, "old") for k in range(20)]), path, ["k"], "ver", 4)
    broken = frame(spark, [(k, 2, "new") for k in range(20)]).selectExpr("k", "ver", "if(k = 19, raise_error('made to fail'), v) AS v")
    with pytest.raises(Exception, match="made to fail"):
        parts.merge_into_buckets(broken, path, ["k"], "ver")
    assert rows(spark, path) == sorted(((k, 1, "old") for k in range(20)), key=str)


@pytest.mark.parametrize("renames", [1, 2])
def test_a_stop_between_renames_loses_no_part(spark, tmp_path, monkeypatch, renames):
    path = str(tmp_path / "t")
    parts.merge_into_buckets(frame(spark, [(k, 1, "old") for k in range(20)]), path, ["k"], "ver", 4)
    done = []

    def stopping(*move):
        if len(done) == renames:
            raise KeyboardInterrupt
        done.append(_move(*move))

    batch = frame(spark, [(k, 2, "new") for k in range(20)])
    with monkeypatch.context() as patched:
        patched.setattr("tradelens.sources.storage._move", stopping)
        with pytest.raises(KeyboardInterrupt):
            parts.merge_into_buckets(batch, path, ["k"], "ver")
    assert len(rows(spark, path)) == 20
    parts.merge_into_buckets(batch, path, ["k"], "ver")
    assert rows(spark, path) == sorted(((k, 2, "new") for k in range(20)), key=str)


def test_old_versions_do_not_pile_up(spark, tmp_path):
    bucketed, whole = str(tmp_path / "b"), str(tmp_path / "w")
    count = lambda: sum(f.endswith(".parquet") for _, _, names in os.walk(tmp_path) for f in names)
    for k in range(6):
        parts.merge_into_buckets(frame(spark, [(1, k, "x")]), bucketed, ["k"], "ver", 2)
        loads.write_replacing(frame(spark, [(1, k, "x")]).coalesce(1), whole)
        if k == 1:
            after_two = count()
    assert count() == after_two


def test_incoming_rows_replace_stored_ones_without_a_version(spark, tmp_path):
    path = str(tmp_path / "t")
    for v in ("a", "b"):
        parts.merge_into_buckets(frame(spark, [(1, 1, v), (1, 1, v)]), path, ["k"])
    assert rows(spark, path) == [(1, 1, "b")]


def test_first_merge_of_nothing_gives_an_empty_table(spark, tmp_path):
    path = str(tmp_path / "t")
    assert parts.merge_into_buckets(frame(spark, []), path, ["k"], "ver") == []
    assert rows(spark, path) == []
    parts.merge_into_buckets(frame(spark, [(1, 1, "a")]), path, ["k"], "ver")
    assert rows(spark, path) == [(1, 1, "a")]


def test_a_large_first_load_is_dealt_to_several_tasks(spark, tmp_path):
    path = str(tmp_path / "t")
    assert len(parts.merge_into_buckets(spark.range(1 << 21).toDF("k"), path, ["k"])) == 4
    assert parts.read_buckets(spark, path).distinct().count() == 1 << 21


def test_parts_without_rows_go_away(spark, tmp_path):
    path = str(tmp_path / "t")
    table = lambda months: spark.createDataFrame([(m, 1) for m in months], "month int, n int")
    parts.replace_parts(table([1, 2, 3]), path, "month", [])
    parts.replace_parts(table([2]), path, "month", ["month=1", "month=2"])
    assert sorted(r.month for r in spark.read.parquet(path).collect()) == [2, 3]
