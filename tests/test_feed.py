"""Change-feed jobs checked against DuckDB, plus chain resolution on hand-made links."""

import pytest

from snapdiff.operators.chains import resolve_chains
from snapdiff.plans import feed, feed_sql
from tests.conftest import data_dir
from tests.helpers import assert_same, duck, rows_of_duck, rows_of_spark

CASES = [
    (feed.cdc_merge_current_state, feed_sql.CURRENT_STATE),
    (feed.feed_vs_export_diff, feed_sql.FEED_VS_EXPORT),
    (feed.feed_sequence_audit, feed_sql.SEQUENCE_AUDIT),
    (feed.supersede_chain_resolution, feed_sql.SUPERSEDE_CHAINS),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, scale):
    folder = data_dir(scale)
    assert_same(rows_of_spark(job(spark, folder)), rows_of_duck(duck(folder), sql))


def test_chains_on_hand_made_links(spark):
    links = spark.createDataFrame(
        [
            ("a", "b"), ("b", "c"), ("c", "d"), ("d", "e"), ("e", "f"),  # a chain of five links ending at f
            ("s", "s"),  # a self-link
            ("x", "y"), ("y", "z"), ("z", "y"),  # a tail leading into a two-node cycle
            ("p", "gone"),  # a link to a document with no link of its own
        ],
        "node string, target string",
    )
    got = {r["node"]: (r["final"], r["hops"], r["cyclic"]) for r in resolve_chains(links).collect()}
    assert got == {
        "a": ("f", 5, False), "b": ("f", 4, False), "c": ("f", 3, False), "d": ("f", 2, False), "e": ("f", 1, False),
        "s": (None, None, True),
        "x": (None, None, True), "y": (None, None, True), "z": (None, None, True),
        "p": ("gone", 1, False),
    }


def test_rejected_events_are_quarantined(spark):
    _, rejected = feed.current_state(spark, data_dir("odd"))
    reasons = {r["reason"] for r in rejected.collect()}
    assert reasons <= {"unknown_op", "null_key"}
    assert reasons


def test_merge_writes_state_and_quarantine_tables(spark, scratch_dir):
    folder = data_dir("odd")
    state_path, quarantine_path = f"{scratch_dir}/state", f"{scratch_dir}/quarantine"
    state = feed.cdc_merge_current_state(spark, folder, state_path, quarantine_path)
    first = state.count()
    assert spark.read.parquet(state_path).count() == first > 0
    rejected = spark.read.parquet(quarantine_path)
    assert rejected.count() > 0
    assert {r["reason"] for r in rejected.select("reason").distinct().collect()} <= {"unknown_op", "null_key"}
    again = feed.cdc_merge_current_state(spark, folder, state_path, quarantine_path)
    assert again.count() == first
