"""Several versions of a keyed table brought together: one row per key, one struct per version.

The versions are unioned and grouped once on the key, so any number of them costs one shuffle
and no join, and rows that repeat are combined before it. Keys that cannot be compared are set
aside with a reason: those with a null part, and those whose rows disagree within one version.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdiff.functions.columns import col, common_type, comparable, field_types

NULL_KEY, CONFLICT = "null_key", "conflicting_values"


def by_key(versions: Mapping[str, DataFrame], keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key held by any version: the key, a struct of ``values`` under the name of
    each version (null where it lacks the key), and ``set_aside``, the reason why the key
    cannot be compared, or null. Rows equal in key and values count once; null equals null.
    Types are reconciled over all versions first."""
    names = [*keys, *values]
    types = {c: reduce(common_type, [field_types(df)[c] for df in versions.values()]) for c in names}
    tagged = [
        df.select(*[col(k).cast(types[k]).alias(f"_k{i}") for i, k in enumerate(keys)], F.lit(n).alias("_version"),
                  F.struct(*[comparable(col(v).cast(types[v]), types[v]).alias(v) for v in values]).alias("_row"))
        for n, df in enumerate(versions.values())
    ]
    row = [F.when(F.col("_version") == n, F.col("_row")) for n in range(len(tagged))]
    grouped = reduce(DataFrame.unionByName, tagged).groupBy(*[f"_k{i}" for i in range(len(keys))]).agg(
        *[F.min(r).alias(f"_least{n}") for n, r in enumerate(row)], *[F.max(r).alias(f"_most{n}") for n, r in enumerate(row)])
    incomplete = reduce(Column.__or__, [F.col(f"_k{i}").isNull() for i in range(len(keys))])
    split = reduce(Column.__or__, [~F.col(f"_least{n}").eqNullSafe(F.col(f"_most{n}")) for n in range(len(row))])
    return grouped.select(*[F.col(f"_k{i}").alias(k) for i, k in enumerate(keys)],
                          *[F.col(f"_least{n}").alias(name) for n, name in enumerate(versions)],
                          F.when(incomplete, NULL_KEY).when(split, CONFLICT).alias("set_aside"))


def changes(paired: DataFrame, keys: Sequence[str], target: str, source: str) -> DataFrame:
    """What would bring version ``target`` in line with ``source``: one row per key that differs,
    with ``op`` (insert, update or delete), the key and the source's values, null for a delete.
    ``paired`` comes from :func:`by_key`; keys set aside give no row."""
    before, after = F.col(target), F.col(source)
    op = F.when(before.isNull(), "insert").when(after.isNull(), "delete").otherwise("update")
    differing = paired.where(F.col("set_aside").isNull() & ~before.eqNullSafe(after))
    return differing.select(op.alias("op"), *[col(k) for k in keys], f"{source}.*")


def rows_of_keys_set_aside(df: DataFrame, paired: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows of ``df``, repeats included, whose key is set aside in ``paired``."""
    incomplete = reduce(Column.__or__, [col(k).isNull() for k in keys])
    disputed = paired.where(F.col("set_aside") == CONFLICT).select(*[col(k) for k in keys])
    return df.where(incomplete).unionByName(df.join(disputed, list(keys), "left_semi").select(*df.columns))


def history(paired: DataFrame, keys: Sequence[str], dates: Mapping[str, str]) -> DataFrame:
    """One row per key and longest run of consecutive versions that hold it with the same
    values: the key, the values, ``valid_from`` (the date of the run's first version) and
    ``valid_to`` (the date of the version after the run, null if there is none).

    ``dates`` gives the date of every version, in order. A key that comes back starts a new
    run. The rows valid on a version's date (``valid_from <= date < valid_to``) are that
    version without the keys set aside."""
    names = list(dates)
    runs, until = [], F.lit(None).cast("date")
    for k in range(len(names) - 1, -1, -1):
        row = F.col(names[k])
        if k + 1 < len(names):
            until = F.when(~row.eqNullSafe(F.col(names[k + 1])), F.lit(dates[names[k + 1]]).cast("date")).otherwise(until)
        starts = row.isNotNull() & ~row.eqNullSafe(F.col(names[k - 1])) if k else row.isNotNull()
        runs.append(F.when(starts, F.struct(row.alias("row"), F.lit(dates[names[k]]).cast("date").alias("valid_from"), until.alias("valid_to"))))
    found = paired.where(F.col("set_aside").isNull()).select(*[col(k) for k in keys], F.explode(F.array_compact(F.array(*runs))).alias("run"))
    return found.select(*[col(k) for k in keys], "run.row.*", "run.valid_from", "run.valid_to")


def merged(paired: DataFrame, keys: Sequence[str], values: Sequence[str], base: str, left: str, right: str) -> DataFrame:
    """Two versions that changed independently since a common base, merged column by column.

    Each column takes the value that differs from the base. Where both sides changed it, and
    differently, ``left`` wins and ``conflicts`` names the column. A row that one side dropped
    is dropped if the other left it unchanged; otherwise the changed row stays, with the
    conflict ``row``. Keys set aside give no row. Besides the merged columns the result keeps
    the three structs, so that conflicts can be settled later."""
    b, ours, theirs = F.col(base), F.col(left), F.col(right)
    both, only = ours.isNotNull() & theirs.isNotNull(), F.coalesce(ours, theirs)

    def changed(side: Column, v: str) -> Column:
        return ~side[v].eqNullSafe(b[v])

    merged_values = [F.when(both, F.when(changed(ours, v), ours[v]).otherwise(theirs[v])).otherwise(only[v]).alias(v) for v in values]
    disputed = [F.when(both & changed(ours, v) & changed(theirs, v) & ~ours[v].eqNullSafe(theirs[v]), F.lit(v)) for v in values]
    conflicts = F.array_compact(F.array(F.when(~both & b.isNotNull(), F.lit("row")), *disputed))
    dropped = ~both & only.eqNullSafe(b)  # also where neither side has the row and the base lacks it
    kept = paired.where(F.col("set_aside").isNull() & only.isNotNull() & ~dropped)
    return kept.select(*[col(k) for k in keys], *merged_values, conflicts.alias("conflicts"), base, left, right)
