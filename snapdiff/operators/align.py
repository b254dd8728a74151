"""Alignment of two snapshots on their key: the one join every comparison is built on.

Each side is projected to its key columns plus one struct holding the compared
values, so the join carries exactly what is compared and nothing else. Columns
get positional internal names before the join, which keeps user names with dots,
spaces, backticks or names such as ``old`` and ``type`` out of the way; the public
helpers put the original names back.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapdiff.functions.columns import check_columns, col, common_type, comparable, field_types
from snapdiff.functions.render import key_text
from snapdiff.functions.rules import Sides
from snapdiff.operators.skew import detect_hot_keys, salted_full_join, spread_full_join

OLD, NEW = "_old", "_new"


@dataclass(frozen=True)
class Aligned:
    """An aligned pair of snapshots: internal key columns ``_b*`` (partition keys such
    as a batch id, joined on but not part of the rendered key), ``_k*`` (row key) and
    one struct per side, null where the side has no row."""

    df: DataFrame
    by: tuple[str, ...]
    keys: tuple[str, ...]
    values: tuple[str, ...]
    by_types: tuple[T.DataType, ...]
    key_types: tuple[T.DataType, ...]
    value_types: tuple[T.DataType, ...]

    @property
    def by_cols(self) -> list[str]:
        return [f"_b{i}" for i in range(len(self.by))]

    @property
    def key_cols(self) -> list[str]:
        return [f"_k{i}" for i in range(len(self.keys))]

    @property
    def sides(self) -> Sides:
        return Sides(F.col(OLD), F.col(NEW), self.values)

    def key_text(self) -> Column:
        return key_text([F.col(k) for k in self.key_cols])

    def named_by_and_keys(self) -> list[Column]:
        return [F.col(i).alias(n) for i, n in zip(self.by_cols + self.key_cols, self.by + self.keys)]

    def value_type(self, name: str) -> T.DataType:
        return self.value_types[self.values.index(name)]


def with_values(aligned: Aligned, values: Sequence[str]) -> Aligned:
    """The same alignment for some of its value columns."""
    def packed(side: str) -> Column:
        return F.when(F.col(side).isNotNull(), F.struct(*[F.col(side).getField(v).alias(v) for v in values])).alias(side)

    df = aligned.df.select(*aligned.by_cols, *aligned.key_cols, packed(OLD), packed(NEW))
    return replace(aligned, df=df, values=tuple(values), value_types=tuple(aligned.value_type(v) for v in values))


def _pack(
    df: DataFrame,
    by: Sequence[str],
    keys: Sequence[str],
    values: Sequence[str],
    by_types: Sequence[T.DataType],
    key_types: Sequence[T.DataType],
    raw_value_types: Sequence[T.DataType],
    side: str,
) -> DataFrame:
    parts = [col(b).cast(t).alias(f"_b{i}") for i, (b, t) in enumerate(zip(by, by_types))]
    parts += [col(k).cast(t).alias(f"_k{i}") for i, (k, t) in enumerate(zip(keys, key_types))]
    packed = [comparable(col(v).cast(t), t).alias(v) for v, t in zip(values, raw_value_types)]
    return df.select(*parts, F.struct(*packed).alias(side))


def align(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    *,
    by: Sequence[str] = (),
    how: str = "full",
    null_safe_keys: bool = False,
    skew_safe: bool = True,
    spread_nulls: bool = True,
    check_unique: bool = False,
) -> Aligned:
    """Join two snapshots on ``by + keys``.

    ``how`` is ``full`` (every row of either side), ``left`` (every old row) or
    ``inner`` (matched pairs only). Keys match with ``=``, so a key with a null part
    never matches, unless ``null_safe_keys`` makes null match null. Duplicate keys
    are not collapsed: m old and n new rows of one key give m x n pairs. Column
    types are reconciled first (an ``int`` meets a ``bigint`` as ``bigint``).

    A full join scatters rows whose key can match nothing, and with ``skew_safe``
    first samples the keys and joins any hot key salted
    (:mod:`snapdiff.operators.skew`). Inner, left and anti joins rely on adaptive
    execution, which splits skewed partitions for those join types.
    ``skew_safe=False`` skips the sampling pass where no key can be large, for
    example when each side comes from one bounded file. ``spread_nulls=False``
    keeps the join on the key alone, so inputs already hash-partitioned on the key
    (:func:`prepare`) are joined without another shuffle. ``check_unique`` first
    verifies that no complete key repeats on either side and raises if one does.
    """
    by, keys, values = tuple(by), tuple(keys), tuple(values)
    check_columns(old, new, keys, values, by)
    if check_unique:
        for side, df in (("old", old), ("new", new)):
            repeated = first_repeated_key(df, [*by, *keys])
            if repeated is not None:
                raise ValueError(f"key {repeated} occurs more than once on the {side} side")
    ot, nt = field_types(old), field_types(new)
    by_types = tuple(common_type(ot[c], nt[c]) for c in by)
    key_types = tuple(common_type(ot[c], nt[c]) for c in keys)
    raw_types = tuple(common_type(ot[c], nt[c]) for c in values)
    o = _pack(old, by, keys, values, by_types, key_types, raw_types, OLD)
    n = _pack(new, by, keys, values, by_types, key_types, raw_types, NEW)
    value_types = tuple(f.dataType for f in o.schema[OLD].dataType.fields)
    join_cols = [f"_b{i}" for i in range(len(by))] + [f"_k{i}" for i in range(len(keys))]
    if how == "full":
        # Fields of equal structs may both be null, so a key in one struct matches null-safely.
        on = ["_key"] if null_safe_keys else join_cols
        if null_safe_keys:
            o, n = (df.select(F.struct(*join_cols).alias("_key"), side) for df, side in ((o, OLD), (n, NEW)))
        hot = detect_hot_keys(o, n, on) if skew_safe else None
        if hot is not None:
            joined = salted_full_join(o, n, on, hot, OLD, NEW)
        elif spread_nulls and not null_safe_keys:
            joined = spread_full_join(o, n, on)
        else:
            joined = o.join(n, on=on, how="full")
        joined = joined.select(*["_key.*" if null_safe_keys else c for c in on], OLD, NEW)
    elif not null_safe_keys:
        joined = o.join(n, on=join_cols, how=how)
    else:
        a, b = o.alias("a"), n.alias("b")
        cond = reduce(lambda x, y: x & y, [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in join_cols])
        joined = a.join(b, on=cond, how=how).select(
            *[F.coalesce(F.col(f"a.{c}"), F.col(f"b.{c}")).alias(c) for c in join_cols],
            F.col(f"a.{OLD}"),
            F.col(f"b.{NEW}"),
        )
    return Aligned(joined, by, keys, values, by_types, key_types, value_types)


def first_repeated_key(df: DataFrame, keys: Sequence[str]) -> tuple | None:
    """One complete key held by more than one row, or None. A grouped count that
    combines map-side; only a single key ever reaches the Spark driver."""
    counted = df.where(reduce(lambda a, b: a & b, [col(k).isNotNull() for k in keys])).groupBy(
        *[col(k) for k in keys]).count()
    found = counted.where(F.col("count") > 1).limit(1).collect()
    return tuple(found[0])[: len(keys)] if found else None


def aligned_frame(aligned: Aligned, old_name: str = "old", new_name: str = "new") -> DataFrame:
    """The aligned pair with its original key names and one struct per side."""
    return aligned.df.select(
        *aligned.named_by_and_keys(), F.col(OLD).alias(old_name), F.col(NEW).alias(new_name)
    )


def _keys_present(df: DataFrame, keys: Sequence[str], where: Column | None = None) -> DataFrame:
    """Distinct-free projection of the join keys, rows with a null key part dropped
    (they can never match and only cost shuffle volume)."""
    sel = df if where is None else df.where(where)
    sel = sel.where(reduce(lambda a, b: a & b, [col(k).isNotNull() for k in keys]))
    return sel.select(*[col(k).alias(f"_k{i}") for i, k in enumerate(keys)])


def _anti(rows: DataFrame, other_keys: DataFrame, keys: Sequence[str], types: Sequence[T.DataType]) -> DataFrame:
    cond = reduce(
        lambda a, b: a & b,
        [rows[_q(k)].cast(t) == other_keys[f"_k{i}"].cast(t) for i, (k, t) in enumerate(zip(keys, types))],
    )
    return rows.join(other_keys, on=cond, how="left_anti")


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _key_types(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> list[T.DataType]:
    at, bt = field_types(a), field_types(b)
    return [common_type(at[k], bt[k]) for k in keys]


def added_rows(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``new`` whose key matches no row of ``old`` (a key with a null part
    never matches). Every column of ``new`` is kept, repeats included."""
    return _anti(new, _keys_present(old, keys), keys, _key_types(old, new, keys))


def removed_rows(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``old`` whose key matches no row of ``new``."""
    return _anti(old, _keys_present(new, keys), keys, _key_types(old, new, keys))


def rows_without_counterpart(
    a: DataFrame, b: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Rows of ``a`` whose key has no row in ``b`` holding at least one non-null value."""
    populated = reduce(lambda x, y: x | y, [col(v).isNotNull() for v in values])
    return _anti(a, _keys_present(b, keys, populated), keys, _key_types(a, b, keys))


def prepare(df: DataFrame, keys: Sequence[str], num_partitions: int | None = None) -> DataFrame:
    """Hash-partition a snapshot on its key within one job, with a fixed partition
    count (the session's shuffle partitions by default) so adaptive execution keeps
    the layout for the operators that follow."""
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *[col(k) for k in keys])


def bucketed_snapshot(df: DataFrame, keys: Sequence[str], table: str, path: str, buckets: int) -> DataFrame:
    """Write a snapshot once as a table bucketed and sorted on its key, stored at
    ``path``, and return it. Two snapshots bucketed alike on the same key join
    without any shuffle or sort, however many comparisons read them; compare them
    with ``spread_nulls=False`` so the join keys are exactly the bucket keys."""
    (df.write.mode("overwrite").option("path", path).bucketBy(buckets, *keys).sortBy(*keys)
     .saveAsTable(_q(table)))
    return df.sparkSession.table(_q(table))
