"""Audits and summaries checked against DuckDB, or against a direct Python version."""

import unicodedata

import pyarrow.parquet as pq
import pytest

from snapdiff.plans import audits, audits_sql
from tests.conftest import data_dir
from tests.helpers import assert_same, duck, rows_of_duck, rows_of_spark

CASES = [
    (audits.duplicate_key_audit, audits_sql.DUPLICATE_KEYS),
    (audits.null_key_audit, audits_sql.NULL_KEYS),
    (audits.reconciliation_summary, audits_sql.RECONCILIATION_SUMMARY),
    (audits.diff_summary_by_column, audits_sql.SUMMARY_BY_COLUMN),
    (audits.diff_summary_by_workspace, audits_sql.SUMMARY_BY_WORKSPACE),
    (audits.control_totals_by_workspace, audits_sql.CONTROL_TOTALS),
    (audits.top_amount_changes, audits_sql.TOP_AMOUNT_CHANGES),
    (audits.status_transition_matrix, audits_sql.STATUS_TRANSITIONS),
    (audits.silent_changes, audits_sql.SILENT_CHANGES),
    (audits.export_cutoff_violations, audits_sql.CUTOFF_VIOLATIONS),
    (audits.near_miss_keys, audits_sql.NEAR_MISS_KEYS),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, scale):
    folder = data_dir(scale)
    assert_same(rows_of_spark(job(spark, folder)), rows_of_duck(duck(folder), sql))


def test_top_amount_changes_is_ordered(spark):
    rows = audits.top_amount_changes(spark, data_dir("sf0.01")).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    deltas = [abs(r["delta"]) for r in rows]
    assert deltas == sorted(deltas, reverse=True)


def test_schema_changes(spark):
    got = {r["column_name"]: tuple(r)[1:] for r in audits.schema_changes(spark, data_dir("sf0.001")).collect()}
    assert got["legacy_code"] == ("string", None, 13, None, "removed")
    assert got["folder"] == (None, "string", None, 4, "added")
    assert got["page_count"] == ("int", "bigint", 8, 9, "type_changed")
    assert got["status"] == ("string", "string", 4, 7, "moved")
    assert got["workspace_id"] == ("bigint", "bigint", 1, 1, "same")
    assert got["signer"][0] == "struct<name:string,email:string,signed_at:timestamp_ntz>"
    assert got["tags"] == ("array<string>", "array<string>", 11, 12, "moved")
    assert len(got) == 15


def _fold(v):
    return unicodedata.normalize("NFC", v).strip().casefold()


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_cosmetic_changes_against_python(spark, scale):
    folder = data_dir(scale)
    old = pq.read_table(f"{folder}/docs_old.parquet").to_pylist()
    new = pq.read_table(f"{folder}/docs_new.parquet").to_pylist()
    by_key = {}
    for r in new:
        by_key.setdefault((r["workspace_id"], r["doc_ref"], r["recipient"]), []).append(r)
    expected = []
    for o in old:
        k = (o["workspace_id"], o["doc_ref"], o["recipient"])
        if None in k:
            continue
        for n in by_key.get(k, []):
            for c in ("status", "title"):
                a, b = o[c], n[c]
                if a is not None and b is not None and a != b and _fold(a) == _fold(b):
                    expected.append((", ".join(str(p) for p in k), c, a, b))
    got = [tuple(r) for r in audits.cosmetic_changes(spark, folder).collect()]
    assert sorted(got) == sorted(expected)
    assert expected
