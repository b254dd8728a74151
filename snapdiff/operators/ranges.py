"""Running totals over a whole table, and contiguous ranges of groups with bounded sizes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapdiff.functions.columns import col
from snapdiff.session import cut_lineage


def running_totals(df: DataFrame, order: str, amounts: Mapping[str, Column]) -> DataFrame:
    """``df`` with, for each name in ``amounts``, the sum of that amount over all rows before
    this one by ``order``, whose values are distinct.

    The rows are sorted in ranges and written once. Each range is summed on its own; only one
    row per range is brought together to find where every range starts."""
    names = list(amounts)
    parts = df.select("*", *[a.alias(f"_{n}") for n, a in amounts.items()]).orderBy(col(order)).withColumn("_part", F.spark_partition_id())
    parts = cut_lineage(parts)
    sums = parts.groupBy("_part").agg(*[F.sum(f"_{n}").alias(f"_{n}") for n in names])
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("_part", *[F.coalesce(F.sum(f"_{n}").over(earlier), F.lit(0)).alias(f"_before_{n}") for n in names])
    inside = Window.partitionBy("_part").orderBy(col(order)).rowsBetween(Window.unboundedPreceding, -1)
    totals = [(F.col(f"_before_{n}") + F.coalesce(F.sum(f"_{n}").over(inside), F.lit(0))).alias(n) for n in names]
    return parts.join(F.broadcast(starts), "_part").select(*[col(c) for c in df.columns], *totals)


def bounded_ranges(counts: DataFrame, group: str, count: str, most: int) -> DataFrame:
    """Ranges of consecutive groups that hold at most ``most`` rows each, unless a single group
    holds more: ``range_start`` and ``range_end`` for every group in ``counts``.

    A group with half of ``most`` or more is a range by itself. The smaller ones between two
    such groups are cut wherever their running total passes a multiple of that half. So there
    are at most four ranges for every ``most`` rows, and one more."""
    half, n = most // 2, col(count)
    placed = running_totals(counts, group, {"_large": F.when(n >= half, 1).otherwise(0), "_small": F.when(n < half, n).otherwise(0)})
    ranges = placed.withColumn("_piece", F.when(n >= half, -1).otherwise(F.floor(F.col("_small") / half)))
    whole = Window.partitionBy("_large", "_piece")
    return ranges.select(col(group), F.min(col(group)).over(whole).alias("range_start"), F.max(col(group)).over(whole).alias("range_end"),
                         F.sum(n).over(whole).alias("range_rows"))
