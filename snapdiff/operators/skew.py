"""Skew-safe full outer alignment.

Adaptive execution splits skewed partitions for inner, outer-on-one-side, semi
and anti joins, but not for full outer joins: every row of a key lands in one
task. Two measures keep a hot key from stalling a comparison:

- Rows whose key has a null part can never pair. They get a spread value in the
  join key, so a pile of identical null keys is scattered instead of gathered.
- Hot keys are found from a Bernoulli sample of about ``SAMPLE_ROWS`` key values
  (key columns only; the fraction comes from the optimizer's row estimate, so only
  the sample is computed). A key holding ``MIN_HITS / SAMPLE_ROWS`` of the drawn
  sample (and at least ``MIN_HITS`` rows of it) is hot, so at most
  ``SAMPLE_ROWS / MIN_HITS`` keys come back whatever the sample size; that bound
  is what makes broadcasting them safe. For each hot key the side with more rows is
  spread over salts and the other side is copied to every salt.

All rows then meet in one full join on key and salt, each side read once. A copied row
that finds no partner has met an empty salt: its key was sampled on the spread side, so it
pairs elsewhere, and the unmatched copy is dropped.

Inputs whose estimated size is below the skewed-partition threshold of adaptive
execution cannot form a skewed partition, so they skip the sampling pass; the estimate
comes from the optimizer's statistics and costs no job.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

SAMPLE_ROWS = 4_000_000
MIN_HITS = 100
ROWS_PER_SALT = 1_000_000
NULL_SPREAD = 1024
UNKNOWN_SIZE = 1 << 62


@dataclass(frozen=True)
class HotKeys:
    """Hot keys: per key its values, the number of salts, and whether the old side is the
    one spread over them (the new side is then copied)."""

    rows: list[tuple]
    schema: T.StructType


def _any_null(cols: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def row_hash(df: DataFrame) -> Column:
    """A number that depends on the row alone, so that a task run again after a lost executor
    sends every row where it went before."""
    return F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])


def with_null_spread(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Add ``_spread``: 0 for complete keys, a spread value for keys with a null part."""
    spread = F.when(_any_null(cols), F.pmod(row_hash(df), F.lit(NULL_SPREAD))).otherwise(0)
    return df.withColumn("_spread", spread.cast("int"))


def spread_full_join(old: DataFrame, new: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Full outer join on ``cols`` with null-key rows scattered across partitions."""
    joined = with_null_spread(old, cols).join(with_null_spread(new, cols), [*cols, "_spread"], "full")
    return joined.drop("_spread")


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of a DataFrame, without running it."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size) if isinstance(size, int) else int(size.toString())


def estimated_rows(df: DataFrame) -> int:
    """Rows implied by the optimizer's size estimate and the schema's row width; a
    file scan's estimate comes from file sizes, so no job runs. Inputs of unknown
    size (built from local data) are counted. Only the sampling fraction depends on
    it, and a wrong guess changes the sample size, not the result of the comparison."""
    stats = df._jdf.queryExecution().optimizedPlan().stats()
    counted = stats.rowCount()
    if counted.isDefined():
        value = counted.get()
        return int(value) if isinstance(value, int) else int(value.toString())
    size = estimated_bytes(df)
    if size >= UNKNOWN_SIZE:
        return df.count()
    width = max(1, int(df._jdf.schema().defaultSize()))
    return max(1, size // width)


def skew_threshold_bytes(df: DataFrame) -> int:
    conf = df.sparkSession.conf.get("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "256MB")
    units = {"k": 1 << 10, "m": 1 << 20, "g": 1 << 30, "t": 1 << 40}
    text = conf.strip().lower().rstrip("b")
    return int(float(text[:-1]) * units[text[-1]]) if text and text[-1] in units else int(text)


def detect_hot_keys(
    old: DataFrame,
    new: DataFrame,
    cols: Sequence[str],
    sample_rows: int = SAMPLE_ROWS,
    min_hits: int = MIN_HITS,
    rows_per_salt: int = ROWS_PER_SALT,
    min_bytes: int | None = None,
) -> HotKeys | None:
    """Complete keys holding a large share of rows, from a sample of both sides.
    Returns None without running anything when both inputs together are smaller
    than ``min_bytes`` (by default the skewed-partition threshold)."""
    floor = skew_threshold_bytes(old) if min_bytes is None else min_bytes
    if estimated_bytes(old) + estimated_bytes(new) < floor:
        return None
    total = estimated_rows(old) + estimated_rows(new)
    fraction = min(1.0, sample_rows / max(total, 1))
    complete = ~_any_null(cols)

    def sampled(df: DataFrame, side: str) -> DataFrame:
        keys = df.where(complete).select(*cols)
        keys = keys if fraction >= 1.0 else keys.sample(withReplacement=False, fraction=fraction, seed=17)
        return keys.withColumn("_o", F.lit(1 if side == "old" else 0)).withColumn("_n", F.lit(0 if side == "old" else 1))

    sample = sampled(old, "old").unionByName(sampled(new, "new")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # A key is hot when it holds min_hits / sample_rows of the sample actually
        # drawn, so at most sample_rows / min_hits keys qualify however far the row
        # estimate was off: the bound that makes broadcasting them safe.
        drawn = sample.count()
        threshold = max(min_hits, math.ceil(drawn * min_hits / sample_rows))
        counts = sample.groupBy(*cols).agg(F.sum("_o").alias("_o"), F.sum("_n").alias("_n"))
        hot = counts.where((F.col("_o") + F.col("_n")) >= threshold).collect()
    finally:
        sample.unpersist()
    if not hot:
        return None
    schema = T.StructType([*[old.schema[c] for c in cols], T.StructField("_salts", T.IntegerType()),
                           T.StructField("_old_spread", T.BooleanType())])

    def salts(r: Row) -> int:
        return max(2, math.ceil(max(r["_o"], r["_n"]) / fraction / rows_per_salt))

    return HotKeys([(*[r[c] for c in cols], salts(r), r["_o"] >= r["_n"]) for r in hot], schema)


def _salted(df: DataFrame, cols: Sequence[str], hot_keys: DataFrame, spread: Column, copied: str) -> DataFrame:
    """``df`` with ``_salt``, and ``copied`` true for rows that every salt of their key gets."""
    marked = with_null_spread(df, cols).join(F.broadcast(hot_keys), list(cols), "left").withColumn(
        copied, F.coalesce(~spread, F.lit(False))).withColumn("_at", row_hash(df))
    one = F.coalesce(F.pmod("_at", "_salts").cast("int"), F.col("_spread"))
    every = F.sequence(F.lit(0), F.col("_salts") - 1)
    salts = F.when(F.col(copied), every).otherwise(F.array(one))
    return marked.withColumn("_salt", F.explode(salts)).drop("_salts", "_old_spread", "_spread", "_at")


def salted_full_join(
    old: DataFrame, new: DataFrame, cols: Sequence[str], hot: HotKeys, old_side: str, new_side: str
) -> DataFrame:
    """Full outer join on ``cols`` where the keys in ``hot`` are joined salted.
    ``old_side`` and ``new_side`` name the struct column each side carries."""
    hot_keys = old.sparkSession.createDataFrame(hot.rows, hot.schema)
    joined = _salted(old, cols, hot_keys, F.col("_old_spread"), "_old_copied").join(
        _salted(new, cols, hot_keys, ~F.col("_old_spread"), "_new_copied"), [*cols, "_salt"], "full")
    # The marks are null where their side has no row.
    unmet = (F.col("_old_copied") & F.col("_new_copied").isNull()) | (F.col("_new_copied") & F.col("_old_copied").isNull())
    return joined.where(~F.coalesce(unmet, F.lit(False))).select(*cols, old_side, new_side)
