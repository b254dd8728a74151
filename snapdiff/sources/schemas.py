"""Comparison of two database schemas, table by table, as after a migration."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.functions.columns import quote
from snapdiff.functions.rules import CHANGED, MISSED, NEW
from snapdiff.operators.align import align
from snapdiff.operators.audit import cell_label_counts

COUNTS = ("old_rows", "new_rows", "new_cells", "missed_cells", "changed_cells")


def tables_of(spark: SparkSession, schema: str) -> set[str]:
    """The names of the tables and views in a schema."""
    return {t.name for t in spark.catalog.listTables(quote(schema)) if not t.isTemporary}


def reconcile_schemas(spark: SparkSession, old_schema: str, new_schema: str, default_keys: Sequence[str],
                      keys: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """One row per table name in either schema: ``presence`` (both, only_old or only_new), the
    rows on each side, and for tables on both sides the New, Missed and Changed cells over all
    columns they share. ``keys`` names the key columns of single tables, ``default_keys``
    those of the others. Counts are null for an absent table."""
    sides = {"old": tables_of(spark, old_schema), "new": tables_of(spark, new_schema)}
    schemas, counted = {"old": old_schema, "new": new_schema}, []
    for name in sorted(sides["old"] | sides["new"]):
        found = {side: spark.table(f"{quote(schemas[side])}.{quote(name)}") for side in sides if name in sides[side]}
        presence = "both" if len(found) == 2 else f"only_{next(iter(found))}"
        for side, table in found.items():
            counted.append(_counts(table.agg(F.count(F.lit(1)).alias(f"{side}_rows")), name, presence))
        if len(found) == 2:
            by = (keys or {}).get(name, default_keys)
            shared = [c for c in found["old"].columns if c in found["new"].columns and c not in by]
            cells = {"new_cells": NEW, "missed_cells": MISSED, "changed_cells": CHANGED}
            labels = cell_label_counts(align(found["old"], found["new"], by, shared)) if shared else spark.range(0).selectExpr("'' AS type", "id AS records")
            counted.append(_counts(labels.agg(*[F.coalesce(F.sum(F.when(F.col("type") == label, F.col("records"))), F.lit(0)).alias(c)
                                                for c, label in cells.items()]), name, presence))
    if not counted:
        return spark.createDataFrame([], "table_name string, presence string, " + ", ".join(f"{c} long" for c in COUNTS))
    return reduce(DataFrame.unionByName, counted).groupBy("table_name", "presence").agg(*[F.sum(c).alias(c) for c in COUNTS])


def _counts(one_row: DataFrame, name: str, presence: str) -> DataFrame:
    """Some counts of a table, the others null."""
    return one_row.select(F.lit(name).alias("table_name"), F.lit(presence).alias("presence"),
                          *[(F.col(c) if c in one_row.columns else F.lit(None)).cast("long").alias(c) for c in COUNTS])
