"""Key candidates, ranges of bounded size, and the comparison of two large CSV files."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from snapdiff.operators.audit import key_candidates
from snapdiff.operators.ranges import bounded_ranges
from snapdiff.plans import audits, audits_sql, exports, exports_sql
from snapdiff.session import read_table
from tests.conftest import data_dir
from tests.helpers import assert_same, duck, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_key_candidates_match_reference_sql(spark, scale):
    report = audits.key_candidates_report(spark, data_dir(scale))
    assert_same(rows_of_spark(report), rows_of_duck(duck(data_dir(scale)), audits_sql.KEY_CANDIDATES))


def test_key_candidates_read_each_table_once(spark):
    plan = audits.key_candidates_report(spark, data_dir("odd"))._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan parquet") == 2


def test_key_candidates_shuffle_a_row_once_for_each_column(spark):
    rows = spark.range(1000).selectExpr("id AS a", "id + 1 AS b", "array(id, null) AS c", "string(id) AS d", "if(id < 10, null, id) AS e")
    report = key_candidates(rows, rows.selectExpr("a", "b", "array(null, a) AS c", "d", "e"), list("abcde"))
    plan = report._jdf.queryExecution()
    plan.toRdd().count()
    assert 0 < shuffled_records(plan.executedPlan()) <= 2000 * 5 + 1000
    found = {",".join(r["key_columns"]): r[1:] for r in report.collect()}
    assert (found["a,b"], found["a,c"], found["d,e"]) == ((0, 0, 0, 0, 1000), (0, 0, 0, 0, 0), (10, 10, 0, 0, 990))


def shuffled_records(node):
    """Records written by all shuffles below a node of an executed plan."""
    kind = node.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return shuffled_records(node.executedPlan())
    if kind.endswith("QueryStageExec"):
        return shuffled_records(node.plan())
    own = node.metrics().apply("shuffleRecordsWritten").value() if kind == "ShuffleExchangeExec" else 0
    return own + sum(shuffled_records(node.children().apply(k)) for k in range(node.children().size()))


def test_rows_without_a_key_are_counted(spark):
    folder = data_dir("odd")
    columns = ("workspace_id BIGINT, doc_ref STRING, recipient STRING, status STRING, amount DECIMAL(18,2), currency STRING, tax_rate DOUBLE, "
               "page_count BIGINT, title STRING, updated_at TIMESTAMP_NTZ, tags ARRAY<STRING>, signer STRUCT<name: STRING, email: STRING, signed_at: TIMESTAMP_NTZ>")
    report = audits.keyless_row_diff(spark, folder)
    assert {f.name: f.dataType for f in report.schema.fields if "copies" not in f.name} == {
        f.name: f.dataType for f in spark.createDataFrame([], columns).schema.fields}
    counts = {name: Counter(repr([x + 0.0 if isinstance(x, float) else x for x in r]) for r in read_table(spark, folder, name).select(*report.columns[:-2]).collect())
              for name in ("docs_old", "docs_new")}
    expected = {r: (counts["docs_old"][r], counts["docs_new"][r]) for r in counts["docs_old"] | counts["docs_new"]
                if counts["docs_old"][r] != counts["docs_new"][r]}
    rows = report.collect()
    assert len(rows) == len(expected)
    assert {repr([x + 0.0 if isinstance(x, float) else x for x in r[:-2]]): tuple(r[-2:]) for r in rows} == expected


def test_ranges_hold_both_size_laws(spark):
    rng = np.random.default_rng(8)
    for sizes in (rng.integers(1, 900, 400), np.append(rng.integers(1, 30, 100), 50_000), rng.permutation([499, 500, 501, 999, 1000, 1001, 1] * 9), [3], []):
        counts = spark.createDataFrame([(int(k * 3 + 1), int(n)) for k, n in enumerate(sizes)], "g long, n long").repartition(3)
        rows = sorted(tuple(r) for r in bounded_ranges(counts, "g", "n", 1000).collect())
        assert [r[0] for r in rows] == [k * 3 + 1 for k in range(len(sizes))]
        held, groups = Counter(), Counter()
        for (group, start, end, total), n in zip(rows, sizes):
            assert start <= group <= end
            held[start, end] += n
            groups[start, end] += 1
        ranges = sorted(held)
        assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
        assert all(n <= 1000 or groups[r] == 1 for r, n in held.items())
        assert len(ranges) <= sum(sizes) / 250 + 1
        assert all(held[start, end] == total for _, start, end, total in rows)


@pytest.mark.parametrize("most", [40, 10_000])
def test_partitioned_reports_hold_all_records(spark, most):
    folder = data_dir("odd")
    report = exports.diff_by_workspace_partition(spark, folder, most=most).cache()
    columns = ["type", "key", "column_name", "old_value", "new_value"]
    assert_same(rows_of_spark(report.select(*columns)), rows_of_spark(exports.diff_cells(spark, folder).select(*columns)))
    assert report.where("workspace_id < range_start or workspace_id > range_end").count() == 0
    held = report.groupBy("range_start", "range_end").agg(F.count("*").alias("n"), F.countDistinct("workspace_id").alias("workspaces")).collect()
    assert all(r["n"] <= most or r["workspaces"] == 1 for r in held)
    assert len(held) <= report.count() / (most / 4) + 1


def test_large_csv_files_are_compared_by_several_tasks(spark, scratch_dir):
    folder = data_dir("sf0.01")
    con = duck(folder)
    for table in ("docs_old", "docs_new"):
        texts = ", ".join(f"nullif(translate({c}, chr(13) || chr(10), '  '), '') AS {c}" for c in ("doc_ref", "recipient", "status", "title"))
        con.execute(f"CREATE OR REPLACE VIEW {table} AS SELECT * REPLACE ({texts}) FROM read_parquet('{folder}/{table}.parquet')")
    assert_same(rows_of_spark(exports.large_csv_diff(spark, folder, scratch_dir)), rows_of_duck(con, exports_sql.CELL_DIFF))
    text = exports.csv_text(spark, f"{scratch_dir}/old")
    assert len(text.inputFiles()) == 1
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        assert exports.csv_text(spark, f"{scratch_dir}/old").select(F.spark_partition_id()).distinct().count() > 4
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
