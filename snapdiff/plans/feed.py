"""Jobs over the change feed: merged current state, its check against the new export,
sequence-number audit, and resolution of supersession links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.operators.align import align
from snapdiff.operators.cdc import apply_winners, first_delivery, sequence_gaps, split_valid, winning_events
from snapdiff.operators.chains import resolve_chains
from snapdiff.operators.diff import diff_records, layout
from snapdiff.plans.exports import KEYS, VALUES
from snapdiff.session import read_table, run_dir

EVENT_ORDER = ["seq", "event_at", "change_id"]
STATE_COLUMNS = [*KEYS, "status", "amount", "page_count", "title", "updated_at", "source"]


def valid_events(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    """Change events counted once per change_id, split into valid ones (known
    operation, complete key; op trimmed and lower-cased) and rejected ones."""
    feed = read_table(spark, tables, "change_feed")
    return split_valid(first_delivery(feed), KEYS)


def current_state(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    """The old export with the change feed applied as upserts and deletes, and the
    rejected events. Per key the event with the highest seq, then latest event time,
    then largest change_id wins; insert and update act alike."""
    old = read_table(spark, tables, "docs_old")
    events, rejected = valid_events(spark, tables)
    winners = winning_events(events, KEYS, EVENT_ORDER, ["op", "status", "amount", "page_count", "title"])
    kept, upserts = apply_winners(old, winners, KEYS)
    from_old = kept.select(
        *KEYS, "status", "amount", F.col("page_count").cast("bigint").alias("page_count"), "title", "updated_at",
        F.lit("old").alias("source"),
    )
    from_feed = upserts.select(
        *KEYS, "status", "amount", "page_count", "title", F.col("event_at").alias("updated_at"),
        F.lit("feed").alias("source"),
    )
    return from_old.unionByName(from_feed), rejected


def cdc_merge_current_state(
    spark: SparkSession, tables: str, state_path: str | None = None, quarantine_path: str | None = None
) -> DataFrame:
    """Write the merged document state as a table (replacing the previous one) and
    the rejected events to a quarantine table; return the state as written."""
    state, rejected = current_state(spark, tables)
    base = run_dir(spark, "cdc_merge_current_state")
    state_path = state_path or f"{base}/state"
    quarantine_path = quarantine_path or f"{base}/quarantine"
    rejected.write.mode("overwrite").parquet(quarantine_path)
    state.write.mode("overwrite").parquet(state_path)
    return spark.read.parquet(state_path).select(*STATE_COLUMNS)


def feed_vs_export_diff(spark: SparkSession, tables: str) -> DataFrame:
    """Cell-rule comparison of the feed-maintained state (old side) with the new export."""
    state, _ = current_state(spark, tables)
    new = read_table(spark, tables, "docs_new")
    aligned = align(state, new, KEYS, VALUES)
    return layout(diff_records(aligned, "cell"), aligned, "string")


def feed_sequence_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Keys of the change feed whose sequence numbers repeat or skip values."""
    feed = first_delivery(read_table(spark, tables, "change_feed"))
    audit = sequence_gaps(feed, KEYS)
    return audit.where((F.col("ties") > 0) | (F.col("gaps") > 0)).select(
        *KEYS, "events", "max_seq", "ties", "gaps"
    )


def supersede_chain_resolution(spark: SparkSession, tables: str) -> DataFrame:
    """Each superseded document of the new export resolved to its final replacement.

    A document's link is its smallest non-null superseded_by; links are followed
    until a document without one. Walks that revisit a document are cyclic.
    """
    new = read_table(spark, tables, "docs_new")
    links = new.where(F.col("superseded_by").isNotNull()).groupBy("doc_ref").agg(
        F.min("superseded_by").alias("target")
    )
    resolved = resolve_chains(links, node="doc_ref", target="target")
    return resolved.select(
        "doc_ref", F.col("final").alias("final_ref"), F.col("hops").cast("int").alias("hops"), "cyclic"
    )
