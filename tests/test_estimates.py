"""Estimates checked against exact values computed by DuckDB, within their stated
bounds, also with sketches that remember fewer keys than there are."""

import math
from collections import Counter

import pytest

from snapdiff.operators.approx import LOG_ENTRIES
from snapdiff.plans import estimates, exports, exports_sql
from tests.conftest import data_dir
from tests.helpers import duck

PAIRS = """
FROM docs_old o JOIN docs_new n
  ON o.workspace_id = n.workspace_id AND o.doc_ref = n.doc_ref AND o.recipient = n.recipient
"""
COMPLETE = "workspace_id IS NOT NULL AND doc_ref IS NOT NULL AND recipient IS NOT NULL"


def exact(con, sql):
    return con.execute(sql).fetchall()[0][0]


@pytest.mark.parametrize("scale,log_entries", [("odd", LOG_ENTRIES), ("sf0.1", LOG_ENTRIES), ("sf0.1", 9)])
def test_key_counts(spark, scale, log_entries):
    folder = data_dir(scale)
    con = duck(folder)
    got = {r["side"]: r["distinct_keys"] for r in estimates.approx_key_counts(spark, folder, log_entries).collect()}
    for side, table in (("old", "docs_old"), ("new", "docs_new")):
        truth = exact(con, f"SELECT COUNT(*) FROM (SELECT DISTINCT workspace_id, doc_ref, recipient FROM {table} "
                           f"WHERE {COMPLETE})")
        assert abs(got[side] - truth) <= 0.02 * truth


@pytest.mark.parametrize("scale,log_entries", [("odd", LOG_ENTRIES), ("sf0.1", LOG_ENTRIES), ("sf0.1", 9)])
def test_key_overlap(spark, scale, log_entries):
    folder = data_dir(scale)
    con = duck(folder)
    keys = f"SELECT DISTINCT workspace_id, doc_ref, recipient FROM {{}} WHERE {COMPLETE}"
    o, n = keys.format("docs_old"), keys.format("docs_new")
    truth = {
        "shared_keys": exact(con, f"SELECT COUNT(*) FROM ({o} INTERSECT {n})"),
        "added_keys": exact(con, f"SELECT COUNT(*) FROM ({n} EXCEPT {o})"),
        "removed_keys": exact(con, f"SELECT COUNT(*) FROM ({o} EXCEPT {n})"),
    }
    union = exact(con, f"SELECT COUNT(*) FROM ({o} UNION {n})")
    got = estimates.approx_key_overlap(spark, folder, log_entries).first().asDict()
    for k, v in truth.items():
        assert abs(got[k] - v) <= max(0.05 * v, 0.005 * union), (k, got[k], v)


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_changed_share(spark, scale):
    folder = data_dir(scale)
    con = duck(folder)
    changed = exact(con, f"""SELECT COUNT(*) {PAIRS} WHERE o.status IS DISTINCT FROM n.status
        OR o.amount IS DISTINCT FROM n.amount OR CAST(o.page_count AS BIGINT) IS DISTINCT FROM n.page_count
        OR o.title IS DISTINCT FROM n.title""")
    truth = changed / exact(con, f"SELECT COUNT(*) {PAIRS}")
    got = estimates.approx_changed_share(spark, folder).first()["changed_share"]
    assert abs(got - truth) <= 0.05 * truth


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_amount_delta_quantiles(spark, scale):
    folder = data_dir(scale)
    sample = sorted(float(r[0]) for r in duck(folder).execute(
        f"SELECT ABS(n.amount - o.amount) {PAIRS} WHERE o.amount IS NOT NULL AND n.amount IS NOT NULL "
        "AND o.amount <> n.amount").fetchall())
    got = {r["q"]: r["abs_delta"] for r in estimates.approx_amount_delta_quantiles(spark, folder).collect()}
    assert set(got) == {0.5, 0.9, 0.99}
    size = len(sample)
    for q, v in got.items():
        lo_rank = sum(1 for x in sample if x < v) + 1
        hi_rank = sum(1 for x in sample if x <= v)
        assert v in sample
        assert hi_rank >= (q - 0.01) * size and lo_rank <= (q + 0.01) * size, (q, v, lo_rank, hi_rank, size)


def test_sampled_cell_diff_is_a_sub_multiset_of_plausible_size(spark):
    folder = data_dir("sf0.1")
    every = Counter(tuple(r) for r in exports.diff_cells(spark, folder).collect())
    sample = Counter(tuple(r) for r in estimates.sampled_cell_diff(spark, folder).collect())
    assert not (sample - every)
    total, kept = sum(every.values()), sum(sample.values())
    assert abs(kept - 0.01 * total) <= 4 * math.sqrt(0.01 * total) + 3


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_heavy_workspaces(spark, scale):
    folder = data_dir(scale)
    rows = duck(folder).execute(exports_sql.ALIGNED_EXPORTS + """
        SELECT workspace_id, COUNT(*) FROM c WHERE cell_type IS NOT NULL GROUP BY workspace_id""").fetchall()
    n = dict(rows)
    total = sum(n.values())
    got = {r["workspace_id"]: r["est_records"] for r in estimates.approx_heavy_workspaces(spark, folder).collect()}
    for w, c in n.items():
        if c > 0.02 * total:
            assert w in got
        if c < 0.01 * total:
            assert w not in got
    for w, est in got.items():
        assert abs(est - n[w]) <= 0.005 * total
    assert got
