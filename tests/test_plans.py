"""Plan shape of the comparisons: one join, two pruned scans, no Python in the plan."""

import re

import pytest

from snapdiff import POLICIES
from snapdiff.plans import audits, exports
from tests.conftest import data_dir


def physical(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


@pytest.mark.parametrize("policy", POLICIES)
def test_one_join_two_pruned_scans(spark, policy):
    old, new = exports.exports(spark, data_dir("sf0.01"))
    from snapdiff import diff

    plan = physical(diff(old, new, exports.KEYS, exports.VALUES, policy=policy))
    assert len(re.findall(r"SortMergeJoin", plan)) == 1
    assert len(re.findall(r"FileScan parquet", plan)) == 2
    assert not re.search(r"Python", plan)
    for unused in ("tags", "signer", "legacy_code", "folder", "superseded_by", "tax_rate", "currency"):
        assert unused not in plan


def test_all_policies_share_one_join(spark):
    old, new = exports.exports(spark, data_dir("sf0.01"))
    from snapdiff import align, diff_records, layout

    aligned = align(old, new, exports.KEYS, exports.VALUES)
    plan = physical(layout(diff_records(aligned, POLICIES), aligned))
    assert len(re.findall(r"SortMergeJoin", plan)) == 1


def test_cutoff_filter_reaches_the_scan(spark):
    plan = physical(audits.export_cutoff_violations(spark, data_dir("sf0.01")))
    assert len(re.findall(r"PushedFilters: \[[^\]]*GreaterThan\(updated_at", plan)) == 2


def test_summaries_do_not_unpivot(spark):
    plan = physical(audits.diff_summary_by_workspace(spark, data_dir("sf0.01")))
    assert "Generate" not in plan.split("HashAggregate")[-1]
    assert len(re.findall(r"SortMergeJoin|BroadcastHashJoin|ShuffledHashJoin", plan)) <= 2
