"""Audits, summaries and focused reports over the two document-registry exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapdiff.functions.columns import col
from snapdiff.functions.rules import Sides
from snapdiff.functions.text import text_fold
from snapdiff.operators.align import align, removed_rows, added_rows
from snapdiff.operators.audit import (
    cell_counts_by,
    cell_label_counts,
    control_totals,
    duplicate_keys,
    key_candidates,
    key_summary,
    null_key_counts,
    rows_after,
    schema_diff,
    unequal_row_counts,
)
from snapdiff.plans.exports import KEYS, VALUES, exports
from snapdiff.session import read_table

# When each export was taken; rows stamped later break the export's cut-off.
OLD_EXPORT_CUTOFF = "2026-03-01 00:00:00"
NEW_EXPORT_CUTOFF = "2026-04-01 00:00:00"


def schema_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Columns added, removed, retyped or moved between the exports."""
    old, new = exports(spark, tables)
    return schema_diff(spark, old, new)


def duplicate_key_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Keys held by more than one row of an export, with how many distinct rows they hold."""
    old, new = exports(spark, tables)
    parts = [duplicate_keys(df, KEYS).select(F.lit(side).alias("side"), *KEYS, "rows", "distinct_rows")
             for side, df in (("old", old), ("new", new))]
    return parts[0].unionByName(parts[1])


def null_key_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Per export and key column, the rows that cannot pair because that part is null."""
    old, new = exports(spark, tables)
    parts = [null_key_counts(df, KEYS).select(F.lit(side).alias("side"), "key_column", "null_rows")
             for side, df in (("old", old), ("new", new))]
    return parts[0].unionByName(parts[1])


def reconciliation_summary(spark: SparkSession, tables: str) -> DataFrame:
    """One row of headline counts: rows, keys, shared, added, removed, changed, unchanged."""
    old, new = exports(spark, tables)
    return key_summary(old, new, KEYS, VALUES)


def diff_summary_by_column(spark: SparkSession, tables: str) -> DataFrame:
    """Cell-rule records counted per compared column and label."""
    old, new = exports(spark, tables)
    return cell_label_counts(align(old, new, KEYS, VALUES))


def diff_summary_by_workspace(spark: SparkSession, tables: str) -> DataFrame:
    """Cell-rule records per workspace and label, with the workspace's name and region."""
    old, new = exports(spark, tables)
    aligned = align(old, new, KEYS, VALUES)
    counts = cell_counts_by(aligned, F.col("_k0"), "workspace_id")
    workspaces = read_table(spark, tables, "workspaces").select("workspace_id", "name", "region")
    return counts.join(workspaces, "workspace_id", "left").select(
        "workspace_id", "name", "region", "new_cells", "missed_cells", "changed_cells"
    )


def control_totals_by_workspace(spark: SparkSession, tables: str) -> DataFrame:
    """Row counts and amount totals per workspace and currency on each side, and the delta."""
    old, new = exports(spark, tables)
    return control_totals(old, new, ["workspace_id", "currency"], "amount")


def top_amount_changes(spark: SparkSession, tables: str, top: int = 100) -> DataFrame:
    """The matched rows whose amount changed most (largest absolute change first).

    A distributed top-k: each partition keeps its best ``top`` rows and only those
    are merged, so the ranking window runs over at most ``top`` rows.
    """
    old, new = exports(spark, tables)
    aligned = align(old, new, KEYS, ["amount"], how="inner")
    o, n = F.col("_old.amount"), F.col("_new.amount")
    cand = aligned.df.where(o.isNotNull() & n.isNotNull() & (o != n)).select(
        *aligned.named_by_and_keys(), o.alias("old_amount"), n.alias("new_amount"), (n - o).alias("delta")
    )
    order = [F.abs("delta").desc(), *[F.col(k).asc_nulls_first() for k in KEYS]]
    best = cand.orderBy(*order).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *KEYS, "old_amount", "new_amount", "delta")


def status_transition_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """How matched rows moved between statuses, unchanged ones included."""
    old, new = exports(spark, tables)
    aligned = align(old, new, KEYS, ["status"], how="inner")
    return aligned.df.groupBy(
        F.col("_old.status").alias("old_status"), F.col("_new.status").alias("new_status")
    ).agg(F.count(F.lit(1)).alias("pairs"))


def cosmetic_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Changed status or title cells that differ only in case, surrounding white space
    or Unicode normal form. The folding runs only on cells that already differ."""
    old, new = exports(spark, tables)
    text_cols = ["status", "title"]
    aligned = align(old, new, KEYS, text_cols, how="inner")
    s = aligned.sides
    cells = [
        F.struct(F.lit(c).alias("column_name"), s.o(c).alias("old_value"), s.n(c).alias("new_value"))
        for c in text_cols
    ]
    changed = aligned.df.select(aligned.key_text().alias("key"), F.inline(F.array(*cells))).where(
        F.col("old_value").isNotNull() & F.col("new_value").isNotNull() & (F.col("old_value") != F.col("new_value"))
    )
    return changed.where(text_fold("old_value") == text_fold("new_value"))


def _loose(c):
    """Recipient with white space trimmed at both ends and lower-cased."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def near_miss_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Removed and added rows of the same document whose recipients differ only in
    case or surrounding white space. Repeated rows are merged before the join, and the
    loose recipient is part of its key, so repeats do not multiply."""
    old, new = exports(spark, tables)
    gone = removed_rows(old, new, KEYS).where(F.col("recipient").isNotNull()).select(
        "workspace_id", "doc_ref", F.col("recipient").alias("old_recipient"),
        _loose(F.col("recipient")).alias("_loose"),
    ).distinct()
    came = added_rows(old, new, KEYS).where(F.col("recipient").isNotNull()).select(
        "workspace_id", "doc_ref", F.col("recipient").alias("new_recipient"),
        _loose(F.col("recipient")).alias("_loose"),
    ).distinct()
    pairs = gone.join(came, ["workspace_id", "doc_ref", "_loose"]).where(
        F.col("old_recipient") != F.col("new_recipient")
    )
    return pairs.select("workspace_id", "doc_ref", "old_recipient", "new_recipient")


def silent_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Matched rows whose compared values changed while updated_at stayed the same."""
    old, new = exports(spark, tables)
    aligned = align(old, new, KEYS, [*VALUES, "updated_at"], how="inner")
    s = Sides(F.col("_old"), F.col("_new"), VALUES)
    changed = F.filter(
        F.array(*[F.when(s.differs_null_safe(c), F.lit(c)) for c in VALUES]), lambda x: x.isNotNull()
    )
    same_time = F.col("_old.updated_at").eqNullSafe(F.col("_new.updated_at"))
    return aligned.df.where(same_time & s.any_differs_null_safe).select(
        *aligned.named_by_and_keys(), changed.alias("changed_columns"), F.col("_old.updated_at").alias("updated_at")
    )


def export_cutoff_violations(
    spark: SparkSession, tables: str, old_cutoff: str = OLD_EXPORT_CUTOFF, new_cutoff: str = NEW_EXPORT_CUTOFF
) -> DataFrame:
    """Rows of either export stamped after the moment the export was taken."""
    old, new = exports(spark, tables)
    cols = [*[col(k) for k in KEYS], col("updated_at")]
    late_old = rows_after(old, "updated_at", old_cutoff).select(F.lit("old").alias("side"), *cols)
    late_new = rows_after(new, "updated_at", new_cutoff).select(F.lit("new").alias("side"), *cols)
    return late_old.unionByName(late_new)


def key_candidates_report(spark: SparkSession, tables: str) -> DataFrame:
    """Which columns could serve as the row key for comparing the two exports."""
    old, new = exports(spark, tables)
    return key_candidates(old, new, ["workspace_id", "doc_ref", "recipient", "title", "updated_at"])


def keyless_row_diff(spark: SparkSession, tables: str) -> DataFrame:
    """Whole rows that the exports do not hold equally often, over the columns both have."""
    old, new = exports(spark, tables)
    return unequal_row_counts(old, new, [c for c in old.columns if c in new.columns])
