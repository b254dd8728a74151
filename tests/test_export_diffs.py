"""Export comparisons checked against independent DuckDB formulations."""

import pytest

from snapdiff.plans import exports, exports_sql
from tests.conftest import data_dir
from tests.helpers import assert_same, duck, rows_of_duck, rows_of_spark

CASES = [
    (exports.diff_cells, exports_sql.CELL_DIFF),
    (exports.diff_rows_by_value, exports_sql.ROW_VALUE_DIFF),
    (exports.diff_rows_by_key, exports_sql.ROW_KEY_DIFF),
    (exports.diff_rows_with_context, exports_sql.ROW_CONTEXT_DIFF),
    (exports.diff_full_listing, exports_sql.FULL_LISTING),
    (exports.diff_whole_rows, exports_sql.WHOLE_ROW_DIFF),
    (exports.diff_cells_typed, exports_sql.PAGE_COUNT_CELL_DIFF),
    (exports.null_safe_key_diff, exports_sql.NULL_SAFE_CELL_DIFF),
    (exports.cells_new, exports_sql.CELLS_NEW),
    (exports.cells_missed, exports_sql.CELLS_MISSED),
    (exports.cells_changed, exports_sql.CELLS_CHANGED),
    (exports.unpivot_aligned_exports, exports_sql.UNPIVOTED_PAIRS),
    (exports.unpivot_old_export, exports_sql.UNPIVOTED_OLD_EXPORT),
    (exports.column_status_report, exports_sql.COLUMN_STATUS_ALL),
    (exports.rows_with_differences_report, exports_sql.ROWS_WITH_DIFFERENCES),
    (exports.row_status_report, exports_sql.ROW_STATUS),
    (exports.rows_changed, exports_sql.ROWS_CHANGED),
    (exports.rows_added, exports_sql.ROWS_ADDED),
    (exports.rows_removed, exports_sql.ROWS_REMOVED),
    (exports.rows_without_counterpart_report, exports_sql.ROWS_WITHOUT_COUNTERPART),
    (exports.diff_registered_exports, exports_sql.ROW_KEY_DIFF),
    (exports.align_snapshots, exports_sql.ALIGNED_PAIRS),
    (exports.align_left, exports_sql.OLD_ROWS_WITH_MATCHES),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, scale):
    folder = data_dir(scale)
    assert_same(rows_of_spark(job(spark, folder)), rows_of_duck(duck(folder), sql))


def test_prepared_comparison(spark):
    folder = data_dir("sf0.01")
    assert_same(rows_of_spark(exports.diff_prepared(spark, folder)),
                rows_of_duck(duck(folder), exports_sql.CELL_AND_ROW_KEY))


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_ordered_report_numbering_and_file(spark, scale, scratch_dir):
    import csv
    import glob

    folder = data_dir(scale)
    report = exports.report_ordered(spark, folder, scratch_dir)
    assert_same(rows_of_spark(report), rows_of_duck(duck(folder), exports_sql.ORDERED_ROW_VALUE_REPORT))
    (path,) = glob.glob(f"{scratch_dir}/*.csv")
    with open(path, encoding="utf-8", newline="") as fh:
        rows = list(csv.reader(fh))
    assert rows[0] == ["ordinal", "type", "key", "column_name", "old_value", "new_value"]
    assert [int(r[0]) for r in rows[1:]] == list(range(1, len(rows)))


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_all_shared_columns_against_python(spark, scale):
    import pyarrow.parquet as pq
    from collections import Counter

    from tests import model

    folder = data_dir(scale)
    old = pq.read_table(f"{folder}/docs_old.parquet").to_pylist()
    new = pq.read_table(f"{folder}/docs_new.parquet").to_pylist()
    keys = ["workspace_id", "doc_ref", "recipient"]
    shared = [c for c in old[0] if c in new[0] and c not in keys]
    expected = Counter()
    for o, n in model.pairs(old, new, keys):
        row = o or n
        for label, c, a, b in model.labels("cell", o, n, shared):
            expected[(label, model.key_text(row, keys), c, a is None, b is None)] += 1
    got = Counter((r["type"], r["key"], r["column_name"], r["old_value"] is None, r["new_value"] is None)
                  for r in exports.diff_all_shared_columns(spark, folder).collect())
    assert got == expected
