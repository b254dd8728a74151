"""The six policies on small hand-made snapshots: the original golden CSV case,
null transitions, added and removed keys, the full truth table, and edge cases."""

import glob
import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapdiff import POLICIES, align, diff
from snapdiff.sources.files import diff_files, diff_views, read_snapshot

KEYS = ["c1", "c2", "c3"]
VALUES = ["c4", "c5"]


def _write(path, text):
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_golden_csv_report(spark, scratch_dir):
    old = os.path.join(scratch_dir, "old.csv")
    new = os.path.join(scratch_dir, "new.csv")
    _write(old, "c1,c2,c3,c4,c5\n1,A,X,10,20\n2,B,Y,15,25\n3,C,Z,20,30\n")
    _write(new, "c1,c2,c3,c4,c5\n1,A,X,10,22\n2,B,Y,17,25\n4,D,W,30,40\n")
    schema = "c1 BIGINT, c2 STRING, c3 STRING, c4 DOUBLE, c5 DOUBLE"
    out = os.path.join(scratch_dir, "report")
    report = diff_files(spark, old, new, KEYS, VALUES, policy="row_value", schema=schema,
                        result_path=out, single_file=True)
    files = glob.glob(os.path.join(out, "*.csv"))
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as fh:
        text = fh.read()
    assert text == (
        "type,key,column_name,old_value,new_value\n"
        'New,"4, D, W",c4,,30.0\n'
        'New,"4, D, W",c5,,40.0\n'
        'Missed,"3, C, Z",c4,20.0,\n'
        'Missed,"3, C, Z",c5,30.0,\n'
        'Changed,"1, A, X",c5,20.0,22.0\n'
        'Changed,"2, B, Y",c4,15.0,17.0\n'
    )
    assert report.count() == 6


def test_empty_report_still_has_a_header(spark, scratch_dir):
    path = os.path.join(scratch_dir, "same.csv")
    _write(path, "c1,c2,c3,c4,c5\n1,A,X,10,20\n")
    out = os.path.join(scratch_dir, "empty")
    assert diff_files(spark, path, path, KEYS, VALUES, result_path=out, single_file=True).count() == 0
    (only,) = glob.glob(os.path.join(out, "*.csv"))
    with open(only, encoding="utf-8") as fh:
        assert fh.read().strip() == "type,key,column_name,old_value,new_value"


B_SCHEMA = "c1 BIGINT, c2 STRING, c3 BIGINT, c4 STRING, c5 BIGINT"


@pytest.mark.parametrize(
    "old_vals,new_vals,expected",
    [
        ([(None, None), (None, None)], [("X", 10), ("Y", 20)],
         {("New", "1, A, 100", "c4", None, "X"), ("New", "1, A, 100", "c5", None, "10"),
          ("New", "2, B, 200", "c4", None, "Y"), ("New", "2, B, 200", "c5", None, "20")}),
        ([("X", 10), ("Y", 20)], [(None, None), (None, None)],
         {("Missed", "1, A, 100", "c4", "X", None), ("Missed", "1, A, 100", "c5", "10", None),
          ("Missed", "2, B, 200", "c4", "Y", None), ("Missed", "2, B, 200", "c5", "20", None)}),
        ([("X", 10), ("Y", 20)], [("Z", 15), ("Y", 25)],
         {("Changed", "1, A, 100", "c4", "X", "Z"), ("Changed", "1, A, 100", "c5", "10", "15"),
          ("Changed", "2, B, 200", "c5", "20", "25")}),
        ([("X", 10), ("Y", 20)], [("X", 10), ("Y", 20)], set()),
    ],
    ids=["new", "missed", "changed", "unchanged"],
)
def test_null_transitions_on_matched_keys(spark, old_vals, new_vals, expected):
    keys = [(1, "A", 100), (2, "B", 200)]
    old = spark.createDataFrame([k + v for k, v in zip(keys, old_vals)], B_SCHEMA)
    new = spark.createDataFrame([k + v for k, v in zip(keys, new_vals)], B_SCHEMA)
    got = {tuple(r) for r in diff(old, new, KEYS, VALUES, policy="cell").collect()}
    assert got == expected


C_SCHEMA = "c1 STRING, c2 STRING, c3 STRING, c4 BIGINT, c5 BIGINT"
P, Q = ("A", "B", "C", 1, 2), ("D", "E", "F", 3, 4)


@pytest.mark.parametrize(
    "old_rows,new_rows,expected",
    [
        ([P], [P, Q], [("D", "E", "F", "c4", None, 3, "New"), ("D", "E", "F", "c5", None, 4, "New")]),
        ([P, Q], [P], [("D", "E", "F", "c4", 3, None, "Missed"), ("D", "E", "F", "c5", 4, None, "Missed")]),
        ([P], [("A", "B", "C", 5, 2)], [("A", "B", "C", "c4", 1, 5, "Changed")]),
        ([P], [P], []),
    ],
    ids=["new", "missed", "changed", "unchanged"],
)
def test_added_and_removed_keys_keep_types(spark, old_rows, new_rows, expected):
    old, new = spark.createDataFrame(old_rows, C_SCHEMA), spark.createDataFrame(new_rows, C_SCHEMA)
    report = diff(old, new, KEYS, VALUES, policy="cell", key_format="columns")
    assert report.schema["old_value"].dataType == T.LongType()
    assert sorted(tuple(r) for r in report.collect()) == sorted(expected)


ABSENT = "absent"
# Each case: old (c4, c5), new (c4, c5), then the expected labels per policy as
# (label, column) pairs; N, M, C, U are New, Missed, Changed, Unchanged.
TRUTH = [
    (("a", "b"), ("a", "b"), "", "", "", "", "U4 U5", ""),
    (("a", "b"), ("a", "z"), "C5", "C5", "C5", "C4 C5", "C4 C5", ""),
    (("a", "b"), ("y", "z"), "C4 C5", "C4 C5", "C4 C5", "C4 C5", "C4 C5", "C4 C5"),
    (ABSENT, ("y", "z"), "N4 N5", "N4 N5", "N4 N5", "N4 N5", "N4 N5", "N4 N5"),
    (ABSENT, ("y", None), "N4", "N4 N5", "N4 N5", "N4 N5", "N4 N5", "N4 N5"),
    (ABSENT, (None, None), "", "", "N4 N5", "N4 N5", "N4 N5", "N4 N5"),
    (("a", "b"), ABSENT, "M4 M5", "M4 M5", "M4 M5", "M4 M5", "M4 M5", "M4 M5"),
    (("a", None), ABSENT, "M4", "M4 M5", "M4 M5", "M4 M5", "M4 M5", "M4 M5"),
    ((None, None), ABSENT, "", "", "M4 M5", "M4 M5", "M4 M5", "M4 M5"),
    ((None, None), ("y", "z"), "N4 N5", "N4 N5", "", "", "C4 C5", "N4 N5"),
    (("a", "b"), (None, None), "M4 M5", "M4 M5", "", "", "M4 M5", "M4 M5"),
    (("a", None), ("a", "z"), "N5", "", "", "", "C4 C5", ""),
    (("a", None), ("y", None), "C4", "", "C4", "C4 C5", "C4 C5", ""),
    (("a", None), (None, "z"), "M4 N5", "", "", "", "C4 C5", ""),
    ((None, None), (None, None), "", "", "", "", "U4 U5", ""),
]
LETTER = {"N": "New", "M": "Missed", "C": "Changed", "U": "Unchanged"}


def _truth_sides(spark):
    old, new = [], []
    for i, (o, n, *_rest) in enumerate(TRUTH, start=1):
        if o != ABSENT:
            old.append((i, *o))
        if n != ABSENT:
            new.append((i, *n))
    schema = "id INT, c4 STRING, c5 STRING"
    return spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)


@pytest.mark.parametrize("policy", POLICIES)
def test_truth_table(spark, policy):
    old, new = _truth_sides(spark)
    col = POLICIES.index(policy) + 2
    expected = set()
    for i, row in enumerate(TRUTH, start=1):
        for item in row[col].split():
            expected.add((LETTER[item[0]], str(i), "c" + item[1]))
    got = [(r["type"], r["key"], r["column_name"]) for r in diff(old, new, ["id"], VALUES, policy=policy).collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected
    assert len(got) == {"cell": 17, "row_value": 15, "row_key": 16, "row_context": 18,
                        "full_listing": 30, "whole_row": 18}[policy]


@pytest.mark.parametrize("policy", POLICIES)
def test_a_table_against_itself(spark, policy):
    old, _ = _truth_sides(spark)
    labels = {r["type"] for r in diff(old, old, ["id"], VALUES, policy=policy).collect()}
    assert labels <= {"Unchanged"}


def test_swapping_sides_swaps_new_and_missed(spark):
    old, new = _truth_sides(spark)
    swap = {"New": "Missed", "Missed": "New", "Changed": "Changed"}
    forward = Counter((r["type"], r["key"], r["column_name"], r["old_value"], r["new_value"])
                      for r in diff(old, new, ["id"], VALUES).collect())
    backward = Counter((swap[r["type"]], r["key"], r["column_name"], r["new_value"], r["old_value"])
                       for r in diff(new, old, ["id"], VALUES).collect())
    assert forward == backward


def test_odd_names_and_name_collisions(spark):
    schema = "`a.b` INT, `sp ace` STRING, `type` STRING, `old` STRING, `tick``s` STRING"
    old = spark.createDataFrame([(1, "k", "t1", "o1", "x")], schema)
    new = spark.createDataFrame([(1, "k", "t2", "o1", "y")], schema)
    keys, values = ["a.b", "sp ace"], ["type", "old", "tick`s"]
    got = {tuple(r) for r in diff(old, new, keys, values).collect()}
    assert got == {("Changed", "1, k", "type", "t1", "t2"), ("Changed", "1, k", "tick`s", "x", "y")}
    with pytest.raises(ValueError):
        diff(old, new, ["type"], ["old"], key_format="columns")
    old.createOrReplaceTempView("`old snapshot.v1`")
    new.createOrReplaceTempView("`select`")
    assert diff_views(spark, "old snapshot.v1", "select", keys, values).count() == 2


@pytest.mark.parametrize("bad", [dict(keys=[]), dict(values=[]), dict(values=["missing"]),
                                 dict(values=["c4", "c4"]), dict(values=["c1"])])
def test_bad_column_lists_are_rejected(spark, bad):
    df = spark.createDataFrame([("a", "b", "c", 1, 2)], C_SCHEMA)
    args = dict(keys=KEYS, values=VALUES) | bad
    with pytest.raises(ValueError):
        diff(df, df, args["keys"], args["values"])


def test_floats_maps_and_nested_values(spark):
    schema = "k INT, f DOUBLE, m MAP<STRING, INT>, a ARRAY<STRING>, s STRUCT<x: INT, y: STRING>"
    old = spark.createDataFrame([
        (1, float("nan"), {"a": 1, "b": 2}, ["x", None], (1, None)),
        (2, -0.0, {"a": 1}, ["x", "y"], (2, "b")),
    ], schema)
    new = spark.createDataFrame([
        (1, float("nan"), {"b": 2, "a": 1}, ["x", None], (1, None)),
        (2, 0.0, {"a": 2}, ["y", "x"], (2, "c")),
    ], schema)
    got = {(r["key"], r["column_name"]) for r in diff(old, new, ["k"], ["f", "m", "a", "s"]).collect()}
    assert got == {("2", "m"), ("2", "a"), ("2", "s")}


def test_two_hundred_value_columns(spark):
    names = [f"v{i}" for i in range(200)]
    old = spark.createDataFrame([(1, *range(200))], ["k", *names])
    new = spark.createDataFrame([(1, *[x if x % 50 else x + 1 for x in range(200)])], ["k", *names])
    got = {r["column_name"] for r in diff(old, new, ["k"], names).collect()}
    assert got == {"v0", "v50", "v100", "v150"}


def test_empty_sides(spark):
    df = spark.createDataFrame([("a", "b", "c", 1, None)], C_SCHEMA)
    empty = df.where(F.lit(False))
    assert {r["type"] for r in diff(empty, df, KEYS, VALUES).collect()} == {"New"}
    assert {r["type"] for r in diff(df, empty, KEYS, VALUES, policy="row_key").collect()} == {"Missed"}
    assert diff(empty, empty, KEYS, VALUES).count() == 0


def test_types_that_differ_between_sides(spark):
    old = spark.createDataFrame([(1, 5, "7")], "k INT, n INT, t STRING")
    new = spark.createDataFrame([(1, 6.0, 7.0)], "k BIGINT, n DOUBLE, t DOUBLE")
    got = {(r["column_name"], r["old_value"], r["new_value"]) for r in diff(old, new, ["k"], ["n", "t"]).collect()}
    assert got == {("n", "5.0", "6.0"), ("t", "7", "7.0")}


def test_one_large_file_is_read_by_several_tasks(spark, scratch_dir):
    path = os.path.join(scratch_dir, "large.csv")
    _write(path, "id,v\n" + "".join(f"{k},value {k}\n" for k in range(200_000)))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500k")
    try:
        df = read_snapshot(spark, path)
        assert df.select(F.spark_partition_id()).distinct().count() > 3 and df.count() == 200_000
        assert diff_files(spark, path, path, ["id"], ["v"]).count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_tables_in_a_schema_and_names_with_dots(spark):
    spark.sql("CREATE SCHEMA IF NOT EXISTS sales_of_the_test")
    spark.createDataFrame([(1, 2)], "k INT, v INT").write.mode("overwrite").saveAsTable("sales_of_the_test.old")
    spark.createDataFrame([(1, 3)], "k INT, v INT").createOrReplaceTempView("`a.new`")
    try:
        assert [tuple(r) for r in diff_views(spark, "sales_of_the_test.old", "a.new", ["k"], ["v"]).collect()] == [
            ("Changed", "1", "v", "2", "3")]
    finally:
        spark.sql("DROP SCHEMA sales_of_the_test CASCADE")


def test_nested_values_differ_as_text(spark):
    schema = "k INT, s STRUCT<at: TIMESTAMP_NTZ, n: STRING>"
    old = spark.sql("SELECT 1 k, named_struct('at', TIMESTAMP_NTZ'2026-01-01 00:00:00.000001', 'n', CAST(NULL AS STRING)) s")
    new = spark.sql("SELECT 1 k, named_struct('at', TIMESTAMP_NTZ'2026-01-01 00:00:00.000002', 'n', CAST(NULL AS STRING)) s")
    assert old.schema.simpleString() == spark.createDataFrame([], schema).schema.simpleString()
    row = diff(old, new, ["k"], ["s"]).first()
    assert row["old_value"] == '{"at":"2026-01-01T00:00:00.000001","n":null}'
    assert row["new_value"] == '{"at":"2026-01-01T00:00:00.000002","n":null}'


def test_null_safe_keys_pair_null_parts(spark):
    schema = "a STRING, b STRING, v INT"
    old = spark.createDataFrame([("x", None, 1)], schema)
    new = spark.createDataFrame([("x", None, 2)], schema)
    assert {r["type"] for r in diff(old, new, ["a", "b"], ["v"]).collect()} == {"New", "Missed"}
    assert [tuple(r) for r in diff(old, new, ["a", "b"], ["v"], null_safe_keys=True).collect()] == [
        ("Changed", "x", "v", "1", "2")]


def test_wide_float_rendering_is_finite(spark):
    old = spark.createDataFrame([(1, 1e7)], "k INT, f DOUBLE")
    new = spark.createDataFrame([(1, 2.5e-3)], "k INT, f DOUBLE")
    (r,) = diff(old, new, ["k"], ["f"]).collect()
    assert math.isclose(float(r["old_value"]), 1e7) and math.isclose(float(r["new_value"]), 2.5e-3)


def test_check_unique_reports_a_repeated_key(spark):
    df = spark.createDataFrame([("a", "b", "c", 1, 2), ("a", "b", "c", 1, 3), ("x", "y", None, 1, 1),
                                ("x", "y", None, 1, 1)], C_SCHEMA)
    ok = spark.createDataFrame([("a", "b", "c", 1, 2)], C_SCHEMA)
    with pytest.raises(ValueError, match="old side"):
        diff(df, ok, KEYS, VALUES, check_unique=True)
    assert diff(ok, ok, KEYS, VALUES, check_unique=True).count() == 0
    assert diff(df, ok, KEYS, VALUES).count() > 0
