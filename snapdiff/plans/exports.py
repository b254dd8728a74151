"""Comparisons of the two document-registry exports (``docs_old`` against ``docs_new``).

Every job takes a Spark session and the folder holding the tables, and returns a
lazy DataFrame. The row key is (workspace_id, doc_ref, recipient); the compared
values are status, amount, page_count and title. ``page_count`` is an int in the
old export and a bigint in the new one, so both sides compare as bigint.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.functions.columns import col
from snapdiff.functions.rules import CHANGED, MISSED, NEW, POLICIES
from snapdiff.operators.align import (
    added_rows,
    align,
    aligned_frame,
    bucketed_snapshot,
    removed_rows,
    rows_without_counterpart,
)
from snapdiff.operators.diff import (
    changed_rows,
    column_status,
    diff,
    diff_records,
    layout,
    row_status,
    rows_with_differences,
    unpivot_pairs,
)
from snapdiff.operators.ranges import bounded_ranges
from snapdiff.operators.reshape import label_rank, union_reports, unpivot_snapshot, with_ordinal
from snapdiff.session import cut_lineage, read_table, run_dir
from snapdiff.sources.files import diff_views, read_snapshot
from snapdiff.sources.reports import write_csv_folder, write_single_csv

KEYS = ["workspace_id", "doc_ref", "recipient"]
VALUES = ["status", "amount", "page_count", "title"]
RANGE_REPORT = ["range_start", "range_end", "workspace_id", "type", "key", "column_name", "old_value", "new_value"]


def exports(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    """The old and new exports."""
    return read_table(spark, tables, "docs_old"), read_table(spark, tables, "docs_new")


def _diff(spark: SparkSession, tables: str, policy: str, **kw) -> DataFrame:
    old, new = exports(spark, tables)
    return diff(old, new, KEYS, kw.pop("values", VALUES), policy=policy, **kw)


def diff_cells(spark: SparkSession, tables: str) -> DataFrame:
    """Each compared cell judged on its own: null to value is New, value to null is
    Missed, two different values are Changed."""
    return _diff(spark, tables, "cell")


def diff_cells_typed(spark: SparkSession, tables: str) -> DataFrame:
    """The cell rule on page counts, keeping the keys and counts in their own types."""
    return _diff(spark, tables, "cell", values=["page_count"], key_format="columns")


def diff_rows_by_value(spark: SparkSession, tables: str) -> DataFrame:
    """Rows wholly empty on one side are New or Missed in full; changed cells are
    reported only for rows without a null on either side."""
    return _diff(spark, tables, "row_value")


def diff_rows_by_key(spark: SparkSession, tables: str) -> DataFrame:
    """Added and removed keys in full, and the differing cells of kept keys."""
    return _diff(spark, tables, "row_key")


def diff_rows_with_context(spark: SparkSession, tables: str) -> DataFrame:
    """As by key, but a changed row reports all its cells, equal ones included."""
    return _diff(spark, tables, "row_context")


def diff_full_listing(spark: SparkSession, tables: str) -> DataFrame:
    """Every cell of every aligned row, under one label per row."""
    return _diff(spark, tables, "full_listing")


def diff_whole_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Rows added or filled, removed or cleared, or changed in every column."""
    return _diff(spark, tables, "whole_row")


def diff_all_shared_columns(spark: SparkSession, tables: str) -> DataFrame:
    """The cell rule over every non-key column both exports have, lists and
    structs included (compared element by element, null equal to null inside)."""
    old, new = exports(spark, tables)
    shared = [c for c in old.columns if c in set(new.columns) and c not in KEYS]
    return diff(old, new, KEYS, shared, policy="cell")


def null_safe_key_diff(spark: SparkSession, tables: str) -> DataFrame:
    """The cell rule where a null key part pairs with a null key part."""
    return _diff(spark, tables, "cell", null_safe_keys=True)


def all_policies_report(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """The records of all six policies from one alignment and one generator pass,
    tagged by policy, written as one folder per policy and read back."""
    old, new = exports(spark, tables)
    aligned = align(old, new, KEYS, VALUES)
    report = layout(diff_records(aligned, POLICIES), aligned, "string")
    target = out_dir or run_dir(spark, "all_policies_report")
    report.write.mode("overwrite").partitionBy("policy").parquet(target)
    back = spark.read.parquet(target)
    return back.select("policy", "type", "key", "column_name", "old_value", "new_value")


def report_ordered(spark: SparkSession, tables: str, out_file_dir: str | None = None) -> DataFrame:
    """The row-by-values report numbered in a fixed order, written as one headed CSV file.

    Order: New, Missed, Changed; then workspace_id, doc_ref, recipient ascending
    (text by code points, nulls first); then the column's position in the value
    list; then old_value and new_value, nulls first.
    """
    old, new = exports(spark, tables)
    aligned = align(old, new, KEYS, VALUES)
    records = diff_records(aligned, "row_value")
    order = [label_rank(F.col("type")), *[F.col(k).asc_nulls_first() for k in aligned.key_cols], F.col("position"),
             F.col("old_value").asc_nulls_first(), F.col("new_value").asc_nulls_first()]
    staged = records.select(
        *aligned.key_cols, "position", "type", aligned.key_text().alias("key"), "column_name", "old_value", "new_value"
    )
    numbered = with_ordinal(staged, order)
    report = numbered.select("ordinal", "type", "key", "column_name", "old_value", "new_value")
    target = out_file_dir or run_dir(spark, "report_ordered")
    return write_single_csv(report, target, order_by=None)


def diff_prepared(spark: SparkSession, tables: str, buckets: int | None = None) -> DataFrame:
    """Both exports written once as tables bucketed and sorted on the key (under the
    shared folder), then compared under the cell and row_key policies; the joins
    read the buckets side by side, with no shuffle and no sort. Rows whose key has a null
    part can pair with nothing; they stay out of the buckets and are reported on their own.
    The reports are unioned and tagged by policy."""
    old, new = exports(spark, tables)
    incomplete = reduce(Column.__or__, [col(k).isNull() for k in KEYS])
    n_buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    base = run_dir(spark, "diff_prepared")
    tag = base.rstrip("/").rsplit("/", 1)[-1]
    o = bucketed_snapshot(old.where(~incomplete).select(*KEYS, *VALUES), KEYS, f"snapdiff_old_{tag}", f"{base}/old", n_buckets)
    n = bucketed_snapshot(new.where(~incomplete).select(*KEYS, *VALUES), KEYS, f"snapdiff_new_{tag}", f"{base}/new", n_buckets)
    reports = [
        report.select(F.lit(p).alias("policy"), "*") for p in ("cell", "row_key")
        for report in (diff(o, n, KEYS, VALUES, policy=p, skew_safe=False, spread_nulls=False),
                       diff(old.where(incomplete), new.where(incomplete), KEYS, VALUES, policy=p, skew_safe=False))
    ]
    return union_reports(*reports)


def align_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    """One row per matched pair and per unmatched row, each side's values in a struct
    that is null exactly when the side has no row."""
    old, new = exports(spark, tables)
    return aligned_frame(align(old, new, KEYS, VALUES))


def align_left(spark: SparkSession, tables: str) -> DataFrame:
    """Every old row with the values of its matching new rows, if any."""
    old, new = exports(spark, tables)
    return aligned_frame(align(old, new, KEYS, VALUES, how="left"))


def rows_added(spark: SparkSession, tables: str) -> DataFrame:
    """New-export rows whose key is not in the old export, all columns."""
    old, new = exports(spark, tables)
    return added_rows(old, new, KEYS)


def rows_removed(spark: SparkSession, tables: str) -> DataFrame:
    """Old-export rows whose key is not in the new export, all columns."""
    old, new = exports(spark, tables)
    return removed_rows(old, new, KEYS)


def rows_without_counterpart_report(spark: SparkSession, tables: str) -> DataFrame:
    """Rows of either export whose key has no populated row on the other side."""
    old, new = exports(spark, tables)
    cols = [*[col(k) for k in KEYS], col("status"), col("amount"), col("page_count").cast("bigint"), col("title")]
    gone = rows_without_counterpart(old, new, KEYS, VALUES).select(F.lit("old").alias("side"), *cols)
    came = rows_without_counterpart(new, old, KEYS, VALUES).select(F.lit("new").alias("side"), *cols)
    return gone.unionByName(came)


def rows_changed(spark: SparkSession, tables: str) -> DataFrame:
    """Matched pairs with a value that differs (both sides non-null), side by side."""
    old, new = exports(spark, tables)
    return changed_rows(old, new, KEYS, VALUES)


def column_status_report(spark: SparkSession, tables: str) -> DataFrame:
    """One status label per compared column for every aligned row."""
    old, new = exports(spark, tables)
    return column_status(align(old, new, KEYS, VALUES))


def rows_with_differences_report(spark: SparkSession, tables: str) -> DataFrame:
    """The aligned rows with at least one labelled column."""
    old, new = exports(spark, tables)
    return rows_with_differences(align(old, new, KEYS, VALUES))


def row_status_report(spark: SparkSession, tables: str) -> DataFrame:
    """One row-level label for every aligned row, unchanged rows included."""
    old, new = exports(spark, tables)
    return row_status(align(old, new, KEYS, VALUES))


def _cells_with_label(spark: SparkSession, tables: str, label: str) -> DataFrame:
    old, new = exports(spark, tables)
    aligned = align(old, new, KEYS, VALUES)
    records = diff_records(aligned, "cell").where(F.col("type") == label)
    return layout(records, aligned, "string")


def cells_new(spark: SparkSession, tables: str) -> DataFrame:
    """Cells empty in the old export and filled in the new one."""
    return _cells_with_label(spark, tables, NEW).select("key", "column_name", "new_value")


def cells_missed(spark: SparkSession, tables: str) -> DataFrame:
    """Cells filled in the old export and empty in the new one."""
    return _cells_with_label(spark, tables, MISSED).select("key", "column_name", "old_value")


def cells_changed(spark: SparkSession, tables: str) -> DataFrame:
    """Cells present on both sides with different values."""
    return _cells_with_label(spark, tables, CHANGED).select("key", "column_name", "old_value", "new_value")


def unpivot_old_export(spark: SparkSession, tables: str) -> DataFrame:
    """The old export in long form: one row per row and compared column, nulls kept."""
    old = read_table(spark, tables, "docs_old")
    return unpivot_snapshot(old, KEYS, VALUES)


def unpivot_aligned_exports(spark: SparkSession, tables: str) -> DataFrame:
    """The aligned exports in long form, old and new values side by side."""
    old, new = exports(spark, tables)
    return unpivot_pairs(align(old, new, KEYS, VALUES))


def diff_registered_exports(spark: SparkSession, tables: str) -> DataFrame:
    """Register both exports as views and compare them by name, by key presence and
    differing cells."""
    old, new = exports(spark, tables)
    old.createOrReplaceTempView("docs_old")
    new.createOrReplaceTempView("docs_new")
    return diff_views(spark, "docs_old", "docs_new", KEYS, VALUES, policy="row_key")


def diff_by_workspace_partition(spark: SparkSession, tables: str, target: str | None = None, most: int = 10_000) -> DataFrame:
    """The cell records of both exports, with one report per range of workspaces. A range has
    at most ``most`` records unless a single workspace has more; very large ones are written
    by several tasks. Returns the reports as written."""
    old, new = exports(spark, tables)
    aligned = align(old, new, KEYS, VALUES)
    records = layout(diff_records(aligned, "cell"), aligned, "string", keep=["_k0"]).withColumnRenamed("_k0", "workspace_id")
    records = cut_lineage(records)
    counts = records.groupBy("workspace_id").agg(F.count(F.lit(1)).alias("records"))
    placed = records.join(bounded_ranges(counts, "workspace_id", "records", most), "workspace_id")
    piece = F.pmod(F.xxhash64("key"), 1 + F.floor(F.col("range_rows") / 1_000_000))
    target = target or run_dir(spark, "diff_by_workspace_partition")
    (placed.repartition("range_start", "range_end", piece).drop("range_rows")
     .write.mode("overwrite").partitionBy("range_start", "range_end").parquet(target))
    if placed.isEmpty():
        return placed.select(*RANGE_REPORT)
    back = spark.read.parquet(target)
    return back.select(*[F.col(c).cast("bigint").alias(c) for c in RANGE_REPORT[:3]], *RANGE_REPORT[3:])


def large_csv_diff(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Write each export as one large CSV file with one record per line, compare the two files
    cell by cell as text, and write the differences as headed CSV. As no record spans lines,
    many tasks share the reading of one file."""
    folder = folder or run_dir(spark, "large_csv_diff")
    sides = []
    for name, export in zip(("old", "new"), exports(spark, tables)):
        lines = export.select(*[F.translate(col(c).cast("string"), "\r\n", "  ").alias(c) for c in [*KEYS, *VALUES]])
        write_single_csv(lines, f"{folder}/{name}", order_by=None)
        sides.append(csv_text(spark, f"{folder}/{name}"))
    return write_csv_folder(diff(*sides, KEYS, VALUES), f"{folder}/differences")


def csv_text(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file with one record per line, every field as text and empty ones null."""
    records = read_snapshot(spark, path)
    return records.select(*[F.nullif(col(c), F.lit("")).alias(c) for c in records.columns])
