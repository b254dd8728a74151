"""Estimates of distinct keys in large snapshots, from theta sketches.

Keys are split by a hash over ``PARTS`` sketches, so that they are merged in parallel and
their estimates add up. Only sketches are shuffled. Together they remember about a million
keys: fewer distinct keys than that are counted exactly, more with a standard error near 0.1%
of all keys, whatever the size of the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdiff.functions.columns import col, common_type, field_types

PARTS = 64
#: Binary logarithm of the keys that one sketch remembers.
LOG_ENTRIES = 14


def key_sketches(df: DataFrame, keys: Sequence[str], log_entries: int = LOG_ENTRIES) -> DataFrame:
    """``part`` and ``sketch``: the keys without a null part, in up to ``PARTS`` sketches."""
    complete = df.where(reduce(lambda a, b: a & b, [col(k).isNotNull() for k in keys]))
    hashed = complete.select(F.xxhash64(*[col(k) for k in keys]).alias("_key"))
    return hashed.groupBy(F.pmod("_key", F.lit(PARTS)).alias("part")).agg(
        F.theta_sketch_agg("_key", log_entries).alias("sketch"))


def distinct_keys(df: DataFrame, keys: Sequence[str], log_entries: int = LOG_ENTRIES) -> DataFrame:
    """One row with ``distinct_keys``, the estimated number of distinct complete keys."""
    counted = F.sum(F.theta_sketch_estimate("sketch"))
    return key_sketches(df, keys, log_entries).agg(F.coalesce(counted, F.lit(0)).cast("double").alias("distinct_keys"))


def key_overlap(old: DataFrame, new: DataFrame, keys: Sequence[str], log_entries: int = LOG_ENTRIES) -> DataFrame:
    """Estimated shared, added and removed distinct keys, in one row."""
    ot, nt = field_types(old), field_types(new)
    o, n = (key_sketches(df.select(*[col(k).cast(common_type(ot[k], nt[k])).alias(k) for k in keys]), keys, log_entries)
            .withColumnRenamed("sketch", side) for df, side in ((old, "old"), (new, "new")))

    def only(side: str, other: str) -> Column:
        return F.coalesce(F.theta_sketch_estimate(F.theta_difference(side, other)), F.theta_sketch_estimate(side))

    counts = {"shared_keys": F.theta_sketch_estimate(F.theta_intersection("old", "new")),
              "added_keys": only("new", "old"), "removed_keys": only("old", "new")}
    return o.join(n, "part", "full").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("double").alias(name) for name, c in counts.items()])
