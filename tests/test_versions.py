"""Jobs over successive exports, against DuckDB and by the laws they keep."""

import datetime

import pytest
from pyspark.sql import functions as F

from snapdiff.operators.versions import by_key, history, merged
from snapdiff.plans import versions, versions_sql
from snapdiff.plans.exports import KEYS, VALUES
from snapdiff.session import read_table
from snapdiff.sources.versioned import VersionedTable
from tests.conftest import data_dir
from tests.helpers import assert_same, duck, rows_of_duck, rows_of_spark

CASES = [
    (versions.sync_target_table, versions_sql.SYNC_CHANGES),
    (versions.snapshot_history, versions_sql.HISTORY),
    (versions.three_way_merge, versions_sql.MERGE),
    (versions.key_drift_report, versions_sql.KEY_DRIFT),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, scale):
    folder = data_dir(scale)
    got = rows_of_spark(job(spark, folder))
    assert got
    assert_same(got, rows_of_duck(duck(folder), sql))


def test_a_second_sync_changes_nothing_and_keeps_rows_set_aside(spark, scratch_dir):
    folder = data_dir("odd")
    assert versions.sync_target_table(spark, folder, f"{scratch_dir}/t").count() > 0
    table = VersionedTable(spark, f"{scratch_dir}/t")
    assert table.current()[0] == 2
    assert versions.sync_target_table(spark, folder, f"{scratch_dir}/t").count() == 0
    old = read_table(spark, folder, "docs_old").where("recipient is null").select(*KEYS, *VALUES)
    assert_same(rows_of_spark(table.read().where("recipient is null").select(*KEYS, *VALUES)), rows_of_spark(old))


def test_a_stop_before_the_switch_leaves_the_old_table(spark, scratch_dir, monkeypatch):
    rows = spark.createDataFrame([(1, "a", "x", "sent", 1, 1, "t")], "workspace_id long, doc_ref string, recipient string, status string, amount int, page_count int, title string")
    table = VersionedTable(spark, f"{scratch_dir}/t")
    with pytest.raises(ValueError):
        table.read()
    table.publish(table.stage(rows))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(VersionedTable, "publish", stop)
        with pytest.raises(KeyboardInterrupt):
            versions.sync_table(table, rows.withColumn("status", F.lit("viewed")), f"{scratch_dir}/q1")
    assert [r["status"] for r in table.read().collect()] == ["sent"]
    changed = versions.sync_table(table, rows.withColumn("status", F.lit("viewed")), f"{scratch_dir}/q2")
    assert [(r["op"], r["status"]) for r in changed.collect()] == [("update", "viewed")]
    assert [r["status"] for r in table.read().collect()] == ["viewed"]


def test_every_export_can_be_rebuilt_from_its_date(spark):
    folder = data_dir("odd")
    written = versions.snapshot_history(spark, folder).cache()
    names = list(versions.EXPORT_DATES)
    paired = by_key({n: read_table(spark, folder, n) for n in names}, KEYS, VALUES).where("set_aside is null").cache()
    for name, date in versions.EXPORT_DATES.items():
        valid = written.where((F.col("valid_from") <= date) & (F.col("valid_to").isNull() | (F.col("valid_to") > date)))
        assert_same(rows_of_spark(valid.select(*KEYS, *VALUES)), rows_of_spark(paired.where(F.col(name).isNotNull()).select(*KEYS, f"{name}.*")))


def test_history_of_keys_that_return(spark):
    def export(*rows):
        return spark.createDataFrame([*rows], "k int, v string")

    paired = by_key({"a": export((1, "x"), (2, "x"), (3, None)), "b": export((2, "x"), (3, None), (3, None)),
                     "c": export((1, "x"), (2, "y"), (3, None)), "d": export((1, "x"), (2, "x"), (4, "p"), (4, "q"), (None, "z"))}, ["k"], ["v"])
    dates = {"a": "2026-01-01", "b": "2026-02-01", "c": "2026-03-01", "d": "2026-04-01"}
    got = {(r["k"], r["v"], r["valid_from"].month, r["valid_to"] and r["valid_to"].month) for r in history(paired, ["k"], dates).collect()}
    assert got == {(1, "x", 1, 2), (1, "x", 3, None), (2, "x", 1, 3), (2, "y", 3, 4), (2, "x", 4, None), (3, None, 1, 4)}
    assert {r["k"]: r["set_aside"] for r in paired.where("set_aside is not null").collect()} == {4: "conflicting_values", None: "null_key"}


def test_swapping_the_sides_changes_only_conflicting_values(spark):
    folder = data_dir("odd")
    paired = by_key({"base": read_table(spark, folder, "docs_old"), "left": read_table(spark, folder, "docs_new"),
                     "right": read_table(spark, folder, "docs_next")}, KEYS, VALUES).cache()
    one = {tuple(r[k] for k in KEYS): r for r in merged(paired, KEYS, VALUES, "base", "left", "right").collect()}
    two = {tuple(r[k] for k in KEYS): r for r in merged(paired, KEYS, VALUES, "base", "right", "left").collect()}
    assert one.keys() == two.keys()
    assert any(r["conflicts"] for r in one.values())
    for key, r in one.items():
        assert r["conflicts"] == two[key]["conflicts"]
        assert all(r[v] == two[key][v] for v in VALUES if v not in r["conflicts"])


def test_dates_are_dates(spark):
    assert isinstance(versions.snapshot_history(spark, data_dir("odd")).first()["valid_from"], datetime.date)
