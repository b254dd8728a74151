"""Jobs over successive exports of the document registry: bring a table in line with the
latest export, keep the history of every row, and merge copies that changed independently.

Rows are told apart by workspace, document and recipient and compared by status, amount, page
count and title. Keys with a null part, or with conflicting rows within one export, are set
aside in a quarantine table and never guessed at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.operators.versions import by_key, changes, history, merged, rows_of_keys_set_aside
from snapdiff.plans.exports import KEYS, VALUES
from snapdiff.plans.feed import current_state
from snapdiff.session import cut_lineage, read_table, run_dir
from snapdiff.sources.versioned import VersionedTable

EXPORT_DATES = {"docs_old": "2026-03-01", "docs_new": "2026-04-01", "docs_next": "2026-05-01"}


def _quarantine(paired: DataFrame, path: str) -> None:
    """Write the keys set aside and the reasons."""
    paired.where(F.col("set_aside").isNotNull()).select(*KEYS, F.col("set_aside").alias("reason")).write.parquet(path)


def sync_table(table: VersionedTable, source: DataFrame, quarantine_path: str) -> DataFrame:
    """Bring a keyed table in line with ``source`` and return the changes applied.

    The changed table is written beside the old one, compared with the source, and only then
    made current. Rows whose key is set aside stay as they are in the table. Running this
    again with the same source changes nothing and returns no rows."""
    target = table.read()
    paired = cut_lineage(by_key({"target": target, "source": source}, KEYS, VALUES))
    _quarantine(paired, quarantine_path)
    settled = paired.where(F.col("set_aside").isNull() & F.col("source").isNotNull()).select(*KEYS, "source.*")
    folder = table.stage(settled.unionByName(rows_of_keys_set_aside(target, paired, KEYS)))
    left = changes(by_key({"target": table.staged(folder), "source": source}, KEYS, VALUES), KEYS, "target", "source")
    if not left.isEmpty():
        raise RuntimeError("the changed table does not match its source; the old version stays current")
    table.publish(folder)
    return changes(paired, KEYS, "target", "source")


def sync_target_table(spark: SparkSession, tables: str, target_path: str | None = None) -> DataFrame:
    """Bring a copy of the old export in line with the new one. An existing table at
    ``target_path`` is brought in line as it is; otherwise it starts as the old export."""
    base = run_dir(spark, "sync_target_table")
    table = VersionedTable(spark, target_path or f"{base}/target")
    if not table.current()[0]:
        old = read_table(spark, tables, "docs_old")
        table.publish(table.stage(old.select(*KEYS, *VALUES).withColumn("page_count", F.col("page_count").cast("bigint"))))
    return sync_table(table, read_table(spark, tables, "docs_new"), f"{base}/quarantine")


def snapshot_history(spark: SparkSession, tables: str, history_path: str | None = None) -> DataFrame:
    """Write the history of every row over the three exports and return it as written."""
    base = run_dir(spark, "snapshot_history")
    history_path = history_path or f"{base}/history"
    paired = cut_lineage(by_key({name: read_table(spark, tables, name) for name in EXPORT_DATES}, KEYS, VALUES))
    _quarantine(paired, f"{base}/quarantine")
    history(paired, KEYS, EXPORT_DATES).write.mode("overwrite").parquet(history_path)
    return spark.read.parquet(history_path)


def three_way_merge(spark: SparkSession, tables: str, merged_path: str | None = None, conflicts_path: str | None = None) -> DataFrame:
    """Merge the new export with the state that the change feed gives, both descended from
    the old export; write the merged table, and the conflicts with all three values."""
    base = run_dir(spark, "three_way_merge")
    merged_path, conflicts_path = merged_path or f"{base}/merged", conflicts_path or f"{base}/conflicts"
    versions = {"base": read_table(spark, tables, "docs_old"), "left": read_table(spark, tables, "docs_new"),
                "right": current_state(spark, tables)[0]}
    paired = cut_lineage(by_key(versions, KEYS, VALUES))
    _quarantine(paired, f"{base}/quarantine")
    rows = merged(paired, KEYS, VALUES, "base", "left", "right")
    rows.where(F.size("conflicts") > 0).select(*KEYS, "conflicts", "base", "left", "right").write.mode("overwrite").parquet(conflicts_path)
    rows.drop("base", "left", "right").write.mode("overwrite").parquet(merged_path)
    return spark.read.parquet(merged_path)


def key_drift_report(spark: SparkSession, tables: str) -> DataFrame:
    """Rows that moved to another workspace between the last two exports: every key that is
    gone together with every added one of the same document and recipient."""
    sides = {name: read_table(spark, tables, name).select(*KEYS).na.drop().distinct() for name in ("docs_new", "docs_next")}
    old, new = sides["docs_new"], sides["docs_next"]
    gone, came = old.join(new, KEYS, "left_anti"), new.join(old, KEYS, "left_anti")
    return gone.withColumnRenamed("workspace_id", "old_workspace_id").join(
        came.withColumnRenamed("workspace_id", "new_workspace_id"), ["doc_ref", "recipient"]).select(
        "doc_ref", "recipient", "old_workspace_id", "new_workspace_id")
