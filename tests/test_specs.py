"""Comparison requests: validation against DuckDB, and execution counts against the
policies' reference SQL."""

import pytest

from snapdiff.plans import exports_sql, specs, specs_sql
from tests.conftest import data_dir
from tests.helpers import assert_same, duck, rows_of_duck, rows_of_spark

POLICY_SQL = {
    "cell": exports_sql.CELL_DIFF,
    "row_value": exports_sql.ROW_VALUE_DIFF,
    "row_key": exports_sql.ROW_KEY_DIFF,
    "row_context": exports_sql.ROW_CONTEXT_DIFF,
    "full_listing": exports_sql.FULL_LISTING,
    "whole_row": exports_sql.WHOLE_ROW_DIFF,
}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_validation_matches_reference_sql(spark, scale):
    folder = data_dir(scale)
    assert_same(rows_of_spark(specs.spec_validation(spark, folder)), rows_of_duck(duck(folder), specs_sql.SPEC_PROBLEMS))


def test_runner_outcomes(spark, scratch_dir):
    folder = data_dir("sf0.01")
    outcomes = {r["spec_id"]: r for r in specs.spec_runner(spark, folder, scratch_dir).collect()}
    valid = {r["spec_id"]: r["valid"] for r in specs.spec_validation(spark, folder).collect()}
    assert set(outcomes) == set(valid)
    for spec_id, ok in valid.items():
        assert (outcomes[spec_id]["status"] == "ok") == ok, outcomes[spec_id]
        assert (outcomes[spec_id]["records"] is None) == (not ok)
    con = duck(folder)
    table = spark.read.parquet(f"{folder}/compare_specs.parquet").collect()
    standard = [r for r in table if r["pair_name"] == "docs" and r["key_format"] == "string"
                and list(r["key_columns"] or []) == ["workspace_id", "doc_ref", "recipient"]
                and list(r["value_columns"] or []) == ["status", "amount", "page_count", "title"]
                and r["policy"] in POLICY_SQL and r["result_name"]]
    assert len(standard) == 6
    for r in standard:
        expected = con.execute(f"SELECT COUNT(*) FROM ({POLICY_SQL[r['policy']]})").fetchall()[0][0]
        assert outcomes[r["spec_id"]]["records"] == expected, r["policy"]


def test_result_names_stay_under_the_root_and_apart():
    names = ["a/b", "/etc", "../up", "same", "same"]
    folders = specs.result_folders([{"spec_id": k, "result_name": n} for k, n in enumerate(names)], "/root-of-test")
    assert folders == {0: "/root-of-test/a/b", 1: "/root-of-test/%2F/etc", 2: "/root-of-test/%2E%2E/up",
                       3: "/root-of-test/same/spec_id=3", 4: "/root-of-test/same/spec_id=4"}


def test_requests_on_the_same_keys_share_one_alignment(spark, scratch_dir, monkeypatch):
    aligned, plain = [], specs.align
    monkeypatch.setattr(specs, "align", lambda old, new, keys, values, **how: (
        aligned.append((*keys, *how.get("by", ()))) or plain(old, new, keys, values, **how)))
    assert specs.spec_runner(spark, data_dir("sf0.001"), scratch_dir).where("status = 'ok'").count() > len(aligned)
    assert len(aligned) == len(set(aligned))
