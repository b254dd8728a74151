"""Compare two versions of a keyed table on Spark.

Given an old and a new snapshot, the key columns and the value columns, report
which values are new, missing or changed, cell by cell or row by row, under one
of six policies with explicit rules for nulls. Everything runs as built-in Spark
operations with one join per comparison.
"""

from snapdiff.functions.rules import POLICIES
from snapdiff.operators.align import (
    Aligned,
    added_rows,
    align,
    aligned_frame,
    bucketed_snapshot,
    prepare,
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

__all__ = [
    "POLICIES",
    "Aligned",
    "added_rows",
    "align",
    "aligned_frame",
    "bucketed_snapshot",
    "changed_rows",
    "column_status",
    "diff",
    "diff_records",
    "layout",
    "prepare",
    "removed_rows",
    "row_status",
    "rows_with_differences",
    "rows_without_counterpart",
    "unpivot_pairs",
]
