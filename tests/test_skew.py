"""Skew handling: the salted alignment of hot keys and the scattering of null keys
give exactly the records of the plain full join."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from snapdiff.functions.rules import POLICIES
from snapdiff.operators import skew
from snapdiff.operators.align import Aligned, align
from snapdiff.operators.diff import diff_records, layout
from tests.conftest import data_dir


def _sides(spark):
    # Made-up rows: key 7/HOT holds most of the rows on both sides, one pile of
    # identical keys with a null part, repeats, and null values.
    old = [(7, "HOT", f"r{i % 40}", f"s{i % 3}", i % 5 if i % 11 else None) for i in range(400)]
    old += [(1, "A", "x", "a", 1), (1, "A", "x", "a", 1), (2, "B", "y", None, None), (3, "C", "z", "c", 3)]
    old += [(9, "N", None, "n", i) for i in range(60)]
    new = [(7, "HOT", f"r{i % 40}", f"s{i % 4}", i % 5) for i in range(120)]
    new += [(1, "A", "x", "b", 1), (2, "B", "y", "y", 2), (4, "D", "w", "d", 4)]
    new += [(9, "N", None, "n", i) for i in range(30)]
    schema = "ws long, doc string, rcp string, status string, n int"
    return spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)


@pytest.mark.parametrize("old_spread", [True, False, None])
def test_salted_alignment_matches_plain_join(spark, old_spread):
    old, new = _sides(spark)
    keys, values = ["ws", "doc", "rcp"], ["status", "n"]
    plain = align(old, new, keys, values, skew_safe=False)
    found = skew.detect_hot_keys(
        _packed(old, keys, values, "_old"), _packed(new, keys, values, "_new"), ["_k0", "_k1", "_k2"], min_hits=5,
        min_bytes=0,
    )
    assert found is not None and len(found.rows) == 40
    # More salts than most keys have rows, so that some stay empty.
    both = [r for r in found.rows if old_spread is None or r[2] != "only old"]
    hot = skew.HotKeys([(*r[:3], 7, r[4] if old_spread is None else old_spread) for r in found.rows], found.schema)
    o = _packed(old, keys, values, "_old")
    n = _packed(new, keys, values, "_new")
    salted = skew.salted_full_join(o, n, ["_k0", "_k1", "_k2"], hot, "_old", "_new")
    meta = (plain.by, plain.keys, plain.values, plain.by_types, plain.key_types, plain.value_types)
    salted_aligned = Aligned(salted, *meta)
    for policy in POLICIES:
        a = Counter(tuple(r) for r in layout(diff_records(plain, policy), plain).collect())
        b = Counter(tuple(r) for r in layout(diff_records(salted_aligned, policy), salted_aligned).collect())
        assert a == b, policy
        assert sum(a.values()) > 0


def _packed(df, keys, values, side):
    return df.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.struct(*values).alias(side))


def test_null_keys_are_scattered(spark):
    old, new = _sides(spark)
    o = skew.with_null_spread(_packed(old, ["ws", "doc", "rcp"], ["status", "n"], "_old"), ["_k0", "_k1", "_k2"])
    spreads = {r["_spread"] for r in o.where(F.col("_k2").isNull()).collect()}
    assert len(spreads) > 1
    assert {r["_spread"] for r in o.where(F.col("_k2").isNotNull()).collect()} == {0}


def test_small_inputs_skip_sampling(spark):
    old = spark.read.parquet(f"{data_dir('sf0.01')}/docs_old.parquet")
    new = spark.read.parquet(f"{data_dir('sf0.01')}/docs_new.parquet")
    cols = ["workspace_id", "doc_ref", "recipient"]
    assert skew.estimated_bytes(old) < skew.skew_threshold_bytes(old)
    assert skew.detect_hot_keys(old, new, cols, min_hits=2) is None
    assert skew.detect_hot_keys(old, new, cols, min_hits=2, min_bytes=0) is not None


def test_align_with_sampling_matches_plain_join(spark):
    old, new = _sides(spark)
    keys, values = ["ws", "doc", "rcp"], ["status", "n"]
    a = align(old, new, keys, values, skew_safe=True)
    b = align(old, new, keys, values, skew_safe=False)
    for policy in POLICIES:
        assert Counter(map(tuple, layout(diff_records(a, policy), a).collect())) == Counter(
            map(tuple, layout(diff_records(b, policy), b).collect()))


def test_align_detects_and_salts_a_hot_key_by_itself(spark):
    # Made-up rows: key 5/HOT holds 300 old and 150 new rows, far above the rest.
    old = [(5, "HOT", "r", f"s{i % 7}", i) for i in range(300)] + [(k, "C", "r", "a", k) for k in range(50)]
    new = [(5, "HOT", "r", f"s{i % 5}", i) for i in range(150)] + [(k, "C", "r", "b", k) for k in range(25, 80)]
    schema = "ws long, doc string, rcp string, status string, n int"
    o, n = spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)
    keys, values = ["ws", "doc", "rcp"], ["status", "n"]
    key = "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "1KB")
    try:
        salted = align(o, n, keys, values)
    finally:
        spark.conf.set(key, before)
    plan = salted.df._jdf.queryExecution().optimizedPlan().toString()
    assert "_salt" in plan
    plain = align(o, n, keys, values, skew_safe=False)
    for policy in POLICIES:
        a = Counter(map(tuple, layout(diff_records(salted, policy), salted).collect()))
        b = Counter(map(tuple, layout(diff_records(plain, policy), plain).collect()))
        assert a == b, policy


def test_keys_hot_on_different_sides_meet_in_one_join(spark):
    # Made-up rows: one key is hot in old, one in new, one only in old and one only in new.
    old = [("a", k) for k in range(500)] + [("b", k) for k in range(3)] + [("c", k) for k in range(90)] + [("e", 1), (None, 2)]
    new = [("a", k) for k in range(2)] + [("b", k) for k in range(400)] + [("d", k) for k in range(80)] + [("f", 1), (None, 3)]
    o, n = (spark.createDataFrame(rows, "k string, v long").select(F.col("k").alias("_k0"), F.struct("v").alias(side))
            for rows, side in ((old, "_old"), (new, "_new")))
    hot = skew.detect_hot_keys(o, n, ["_k0"], min_hits=50, rows_per_salt=50, min_bytes=0)
    assert {r[0]: r[1:] for r in hot.rows} == {"a": (10, True), "b": (8, False), "c": (2, True), "d": (2, False)}
    salted = skew.salted_full_join(o, n, ["_k0"], hot, "_old", "_new")
    plain = o.join(n, "_k0", "full")
    assert Counter(map(str, salted.collect())) == Counter(map(str, plain.collect()))
    plan = salted._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join FullOuter") == 1 and plan.count("Join ") == 3  # two with the broadcast hot keys


def test_hot_null_safe_keys_are_salted(spark):
    # Made-up rows: a key with a null part is hot on both sides and matches itself.
    old = [(1, None, k) for k in range(300)] + [(None, None, 0), (2, "x", 0)]
    new = [(1, None, k) for k in range(20)] + [(None, None, 1), (3, "x", 0)]
    o, n = (spark.createDataFrame(rows, "a long, b string, v long") for rows in (old, new))
    key = "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "1KB")
    try:
        salted = align(o, n, ["a", "b"], ["v"], null_safe_keys=True).df
    finally:
        spark.conf.set(key, before)
    assert "_salt" in salted._jdf.queryExecution().optimizedPlan().toString()
    expected = [(1, None, (x,), (y,)) for x in range(300) for y in range(20)]
    expected += [(None, None, (0,), (1,)), (2, "x", (0,), None), (3, "x", None, (0,))]
    assert Counter(map(tuple, salted.collect())) == Counter(expected)
