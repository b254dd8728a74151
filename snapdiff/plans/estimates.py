"""Quick estimates over the two exports, each with a stated error bound.

- approx_key_counts, approx_key_overlap: sketches of the distinct keys
  (:mod:`snapdiff.operators.approx`).
- approx_changed_share, approx_heavy_workspaces: counts over all rows, one small
  aggregate on top of a join of the compared columns.
- approx_amount_delta_quantiles: a quantile sketch over all matched amounts.
- sampled_cell_diff: an independent 1% Bernoulli sample of the cell records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.operators.align import align
from snapdiff.operators.approx import LOG_ENTRIES, distinct_keys, key_overlap
from snapdiff.operators.diff import diff_records, layout
from snapdiff.plans.exports import KEYS, VALUES, exports
from snapdiff.session import cut_lineage

QUANTILES = [0.5, 0.9, 0.99]
HEAVY_SHARE = 0.015


def approx_key_counts(spark: SparkSession, tables: str, log_entries: int = LOG_ENTRIES) -> DataFrame:
    """Estimated distinct complete keys per export, far within 2%."""
    old, new = (distinct_keys(df, KEYS, log_entries).select(F.lit(side).alias("side"), "distinct_keys")
                for side, df in zip(("old", "new"), exports(spark, tables)))
    return old.unionByName(new)


def approx_key_overlap(spark: SparkSession, tables: str, log_entries: int = LOG_ENTRIES) -> DataFrame:
    """Estimated shared, added and removed distinct keys, within 0.5% of all distinct keys."""
    return key_overlap(*exports(spark, tables), KEYS, log_entries)


def approx_changed_share(spark: SparkSession, tables: str) -> DataFrame:
    """Share of matched pairs with a differing value (null-safe), counted over all pairs."""
    aligned = align(*exports(spark, tables), KEYS, VALUES, how="inner")
    changed = F.count(F.when(aligned.sides.any_differs_null_safe, 1))
    return aligned.df.agg(F.try_divide(changed, F.count(F.lit(1))).cast("double").alias("changed_share"))


def approx_amount_delta_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate quantiles of |new - old| amount over matched pairs whose amounts
    differ, with rank error at most 1/10000 of the sample; each returned value
    occurs in the data. Only the key and amount columns are read and joined; the
    quantile sketch replaces a global sort."""
    old, new = exports(spark, tables)
    aligned = align(old, new, KEYS, ["amount"], how="inner")
    o, n = F.col("_old.amount"), F.col("_new.amount")
    deltas = aligned.df.where(o.isNotNull() & n.isNotNull() & (o != n)).select(F.abs(n - o).cast("double").alias("d"))
    qs = deltas.agg(F.percentile_approx("d", QUANTILES, 10000).alias("v"))
    return qs.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("q"),
                              F.coalesce(F.col("v"), F.array_repeat(F.lit(None).cast("double"), len(QUANTILES)))
                              .alias("abs_delta")))
    )


def sampled_cell_diff(spark: SparkSession, tables: str, fraction: float = 0.01, seed: int = 20260401) -> DataFrame:
    """Each cell-rule record kept independently with probability ``fraction``."""
    old, new = exports(spark, tables)
    aligned = align(old, new, KEYS, VALUES)
    records = layout(diff_records(aligned, "cell"), aligned, "string")
    return records.sample(withReplacement=False, fraction=fraction, seed=seed)


def approx_heavy_workspaces(spark: SparkSession, tables: str) -> DataFrame:
    """Workspaces holding more than about 1.5% of all cell-rule records, with
    their record counts (every workspace above 2% is returned, none below 1%).

    Per-workspace counts (one row per workspace) are materialised once; their total
    is a single number, and the threshold is applied to the same materialised counts.
    """
    aligned = align(*exports(spark, tables), KEYS, VALUES)
    s = aligned.sides
    per_row = sum(
        F.when(s.filled(c) | s.cleared(c) | s.differs(c), 1).otherwise(0) for c in VALUES
    )
    counts = cut_lineage(aligned.df.groupBy(F.col("_k0").alias("workspace_id")).agg(F.sum(per_row).alias("_n")))
    total = counts.agg(F.sum("_n")).first()[0] or 0
    return counts.where(F.col("_n") > F.lit(total * HEAVY_SHARE)).select(
        "workspace_id", F.col("_n").cast("double").alias("est_records")
    )
