"""Audits and summaries over snapshots: schemas, key quality, counts and control totals.

All aggregations group on small keys with partial (map-side) aggregation, so a
hot key such as one large workspace is combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapdiff.functions.columns import col, common_type
from snapdiff.functions.rules import CHANGED, MISSED, NEW, Sides, cell_label
from snapdiff.operators.align import Aligned

SCHEMA_DIFF_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("old_type", T.StringType()),
        T.StructField("new_type", T.StringType()),
        T.StructField("old_position", T.IntegerType()),
        T.StructField("new_position", T.IntegerType()),
        T.StructField("change", T.StringType()),
    ]
)


def schema_diff(spark: SparkSession, old: DataFrame, new: DataFrame) -> DataFrame:
    """One row per column name of either side: types in lower-case SQL form,
    1-based positions, and the change: added, removed, type_changed, moved or same.
    Works on schemas only, which are part of each table's metadata."""
    o = {f.name: (i + 1, f.dataType.simpleString()) for i, f in enumerate(old.schema.fields)}
    n = {f.name: (i + 1, f.dataType.simpleString()) for i, f in enumerate(new.schema.fields)}
    rows = []
    for name in [*o, *[c for c in n if c not in o]]:
        op, ot = o.get(name, (None, None))
        np_, nt = n.get(name, (None, None))
        if name not in o:
            change = "added"
        elif name not in n:
            change = "removed"
        elif ot != nt:
            change = "type_changed"
        elif op != np_:
            change = "moved"
        else:
            change = "same"
        rows.append((name, ot, nt, op, np_, change))
    return spark.createDataFrame(rows, SCHEMA_DIFF_SCHEMA)


def _all_present(keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [col(k).isNotNull() for k in keys])


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys (null equal to null) held by more than one row: ``rows`` and the number
    of ``distinct_rows`` among them over all columns.

    Only the key columns are shuffled to find the repeated keys; full rows of those
    keys alone are then grouped to count distinct rows. Both aggregations combine
    map-side, so a key repeated on a third of the rows stays cheap.
    """
    counted = df.groupBy(*[col(k) for k in keys]).agg(F.count(F.lit(1)).alias("_rows"))
    repeated = counted.where(F.col("_rows") > 1)
    cond = reduce(lambda a, b: a & b, [df[_q(k)].eqNullSafe(repeated[_q(k)]) for k in keys])
    rows_of_repeated = df.join(repeated, cond, "left_semi")
    distinct_rows = rows_of_repeated.groupBy(*[col(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
    return distinct_rows.groupBy(*[col(k) for k in keys]).agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _digest(c: Column, kind: T.DataType) -> list[Column]:
    """Two independent 64-bit hashes of a value. Nested values are hashed as JSON, in which
    the place of a null counts."""
    value = F.to_json(F.struct(c), {"ignoreNullFields": "false"}) if isinstance(kind, (T.ArrayType, T.StructType)) else c
    return [F.xxhash64(F.lit(seed), value) for seed in (1, 2)]


def key_candidates(old: DataFrame, new: DataFrame, columns: Sequence[str], most: int = 3) -> DataFrame:
    """How well every set of up to ``most`` of the ``columns`` would serve as the row key.

    One row per set (``key_columns``): on each side the rows with a null in the key and those
    whose complete key is also on another row, and the distinct complete keys found on both
    sides. Both tables are read once. A row is shuffled once for each column, by its value
    there, and the sets that end with this column are counted where it arrives. Values travel
    as digests of 128 bits, however long they are; a null is spread, as it is only counted."""
    old_types, new_types = ({f.name: f.dataType for f in df.schema.fields} for df in (old, new))
    types = [common_type(old_types[c], new_types[c]) for c in columns]
    sets = [s for size in range(1, most + 1) for s in combinations(range(len(columns)), size)]
    places = range(len(columns))

    def side(df: DataFrame, is_old: int) -> DataFrame:
        digests = [F.when(col(c).isNotNull(), d).alias(f"{n}{i}") for i, (c, t) in enumerate(zip(columns, types))
                   for n, d in zip("xy", _digest(col(c).cast(t), t))]
        return df.select(*digests, F.lit(is_old).alias("_o"), F.lit(1 - is_old).alias("_n"))

    def sent(last: int) -> Column:
        spread = F.xxhash64(*[f"x{i}" for i in places])
        return F.struct(F.lit(last).alias("_last"), F.coalesce(f"x{last}", spread).alias("_to"), *[
            (F.col(f"{n}{i}") if i <= last else F.lit(None).cast("long")).alias(f"{n}{i}") for i in places for n in "xy"])

    def key(number: int, chosen: Sequence[int]) -> Column:
        complete = reduce(lambda a, b: a & b, [F.col(f"x{i}").isNotNull() for i in chosen])
        return F.struct(F.lit(number).alias("_set"), *[
            F.when(complete, F.xxhash64(*[f"{n}{i}" for i in chosen])).alias(f"_{n}") for n in "xy"])

    rows = side(old, 1).unionByName(side(new, 0)).select(F.inline(F.array(*[sent(i) for i in places])), "_o", "_n").repartition("_to")
    ending = F.coalesce(*[F.when(F.col("_last") == i, F.array(*[key(k, s) for k, s in enumerate(sets) if s[-1] == i])) for i in places])
    keys = rows.select("_to", F.inline(ending), "_o", "_n")
    counted = keys.groupBy("_to", "_set", "_x", "_y").agg(F.sum("_o").alias("_o"), F.sum("_n").alias("_n"))
    no_null = F.col("_x").isNotNull()
    totals = counted.groupBy("_set").agg(*[
        F.sum(F.when(where, n)).alias(name) for name, where, n in (
            ("old_null_rows", ~no_null, F.col("_o")), ("new_null_rows", ~no_null, F.col("_n")),
            ("old_repeated_rows", no_null & (F.col("_o") > 1), F.col("_o")), ("new_repeated_rows", no_null & (F.col("_n") > 1), F.col("_n")),
            ("shared_keys", no_null & (F.col("_o") > 0) & (F.col("_n") > 0), F.lit(1)))])
    names = old.sparkSession.createDataFrame([(k, [columns[i] for i in s]) for k, s in enumerate(sets)], "_set int, key_columns array<string>")
    return names.join(totals, "_set", "left").select(
        "key_columns", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in totals.columns if c != "_set"])


def unequal_row_counts(old: DataFrame, new: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The distinct rows over ``columns`` that do not occur equally often on both sides, with
    ``old_copies`` and ``new_copies``. For tables without a key: one aggregation, no join.
    Null equals null, NaN equals NaN and -0.0 equals 0.0."""
    old_types, new_types = ({f.name: f.dataType for f in df.schema.fields} for df in (old, new))

    def side(df: DataFrame, is_old: int) -> DataFrame:
        return df.select(*[col(c).cast(common_type(old_types[c], new_types[c])).alias(c) for c in columns],
                         F.lit(is_old).alias("_o"), F.lit(1 - is_old).alias("_n"))

    counted = side(old, 1).unionByName(side(new, 0)).groupBy(*[col(c) for c in columns]).agg(
        F.sum("_o").alias("old_copies"), F.sum("_n").alias("new_copies"))
    return counted.where(F.col("old_copies") != F.col("new_copies"))


def null_key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key column, the number of rows where it is null (zero included)."""
    agg = df.agg(*[F.count(F.when(col(k).isNull(), 1)).alias(f"_n{i}") for i, k in enumerate(keys)])
    pairs = [F.struct(F.lit(k).alias("key_column"), F.col(f"_n{i}").alias("null_rows")) for i, k in enumerate(keys)]
    return agg.select(F.inline(F.array(*pairs)))


def key_summary(old: DataFrame, new: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row of headline counts: rows and null-key rows per side; distinct keys per
    side, shared, added and removed; shared keys with a changed value in some
    old-new row combination (null equal to null), and unchanged ones.

    Each side is first reduced to one row per key carrying the smallest and largest
    value struct; a key is unchanged exactly when every old row and every new row
    carry the same values, i.e. all four structs are equal. The join is then on
    distinct keys, so repeated keys never multiply.
    """

    def per_key(df: DataFrame, side: str) -> DataFrame:
        packed = F.struct(*[col(v).alias(v) for v in values])
        return df.groupBy(*[col(k).alias(f"_k{i}") for i, k in enumerate(keys)]).agg(
            F.count(F.lit(1)).alias(f"{side}_rows"),
            F.min(packed).alias(f"{side}_lo"),
            F.max(packed).alias(f"{side}_hi"),
        )

    types = {f.name: f.dataType for f in old.schema.fields}
    new_types = {f.name: f.dataType for f in new.schema.fields}
    cast_old = old.select(*[col(c).cast(common_type(types[c], new_types[c])).alias(c) for c in [*keys, *values]])
    cast_new = new.select(*[col(c).cast(common_type(types[c], new_types[c])).alias(c) for c in [*keys, *values]])
    kcols = [f"_k{i}" for i in range(len(keys))]
    o, n = per_key(cast_old, "o"), per_key(cast_new, "n")
    complete_key = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in kcols])
    joined = o.join(n, kcols, "full")
    has_o, has_n = F.col("o_rows").isNotNull(), F.col("n_rows").isNotNull()
    same = (
        F.col("o_lo").eqNullSafe(F.col("o_hi"))
        & F.col("n_lo").eqNullSafe(F.col("n_hi"))
        & F.col("o_lo").eqNullSafe(F.col("n_lo"))
    )
    summary = joined.agg(
        F.coalesce(F.sum("o_rows"), F.lit(0)).alias("old_rows"),
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("new_rows"),
        F.coalesce(F.sum(F.when(~complete_key, F.col("o_rows"))), F.lit(0)).alias("null_key_rows_old"),
        F.coalesce(F.sum(F.when(~complete_key, F.col("n_rows"))), F.lit(0)).alias("null_key_rows_new"),
        F.count(F.when(complete_key & has_o, 1)).alias("old_keys"),
        F.count(F.when(complete_key & has_n, 1)).alias("new_keys"),
        F.count(F.when(complete_key & has_o & has_n, 1)).alias("shared_keys"),
        F.count(F.when(complete_key & has_n & ~has_o, 1)).alias("added_keys"),
        F.count(F.when(complete_key & has_o & ~has_n, 1)).alias("removed_keys"),
        F.count(F.when(complete_key & has_o & has_n & ~same, 1)).alias("changed_keys"),
    )
    return summary.select(
        *[F.col(c).cast("bigint").alias(c) for c in summary.columns],
        (F.col("shared_keys") - F.col("changed_keys")).cast("bigint").alias("unchanged_keys"),
    )


def cell_label_counts(aligned: Aligned, group: Sequence[Column] = ()) -> DataFrame:
    """Counts of cell-rule records per group, label and column, without unpivoting:
    each aligned row contributes 0/1 per (column, label) and the sums are combined
    map-side. Returns ``group..., column_name, type, records`` for non-zero counts."""
    s = aligned.sides
    sums = []
    for i, c in enumerate(aligned.values):
        label = cell_label("cell", s, c)
        for lbl in (NEW, MISSED, CHANGED):
            sums.append(F.count(F.when(label == lbl, 1)).alias(f"_c{i}_{lbl}"))
    agg = aligned.df.groupBy(*group).agg(*sums) if group else aligned.df.agg(*sums)
    group_names = [g for g in agg.columns if not g.startswith("_c")]
    cells = [
        F.struct(F.lit(c).alias("column_name"), F.lit(lbl).alias("type"), F.col(f"_c{i}_{lbl}").alias("records"))
        for i, c in enumerate(aligned.values)
        for lbl in (NEW, MISSED, CHANGED)
    ]
    return agg.select(*group_names, F.inline(F.array(*cells))).where(F.col("records") > 0)


def cell_counts_by(aligned: Aligned, group: Column, name: str) -> DataFrame:
    """Per group value: the number of New, Missed and Changed cell records."""
    s = aligned.sides
    per_row = {lbl: [] for lbl in (NEW, MISSED, CHANGED)}
    for c in aligned.values:
        label = cell_label("cell", s, c)
        for lbl in per_row:
            per_row[lbl].append(F.when(label == lbl, 1).otherwise(0))
    rows = aligned.df.select(
        group.alias(name), *[reduce(lambda a, b: a + b, v).alias(lbl) for lbl, v in per_row.items()]
    )
    out = rows.groupBy(name).agg(
        F.sum(NEW).cast("bigint").alias("new_cells"),
        F.sum(MISSED).cast("bigint").alias("missed_cells"),
        F.sum(CHANGED).cast("bigint").alias("changed_cells"),
    )
    return out.where((F.col("new_cells") + F.col("missed_cells") + F.col("changed_cells")) > 0)


def control_totals(
    old: DataFrame, new: DataFrame, group: Sequence[str], measure: str
) -> DataFrame:
    """Row counts and exact sums of ``measure`` per group on each side, with the
    difference; a group absent on one side counts zero rows and a null sum.

    Both sides go through one union and one aggregation, so there is no join and a
    hot group is combined map-side.
    """
    def tagged(df: DataFrame, side: str) -> DataFrame:
        other = "new" if side == "old" else "old"
        return df.select(
            *[col(g) for g in group],
            F.lit(1 if side == "old" else 0).alias("_old_row"),
            F.lit(1 if side == "new" else 0).alias("_new_row"),
            col(measure).alias(f"_{side}_m"),
            F.lit(None).cast(df.schema[measure].dataType).alias(f"_{other}_m"),
        )

    both = tagged(old, "old").unionByName(tagged(new, "new"))
    agg = both.groupBy(*[col(g) for g in group]).agg(
        F.sum("_old_row").cast("bigint").alias("old_rows"),
        F.sum("_new_row").cast("bigint").alias("new_rows"),
        F.sum("_old_m").alias(f"old_{measure}"),
        F.sum("_new_m").alias(f"new_{measure}"),
    )
    zero = F.lit(0).cast(agg.schema[f"old_{measure}"].dataType)
    return agg.withColumn(
        "delta", F.coalesce(F.col(f"new_{measure}"), zero) - F.coalesce(F.col(f"old_{measure}"), zero)
    )


def rows_after(df: DataFrame, ts_column: str, cutoff: str) -> DataFrame:
    """Rows stamped strictly after a cut-off; the predicate reaches the parquet scan."""
    return df.where(col(ts_column) > F.lit(cutoff).cast("timestamp_ntz"))


__all__ = [
    "cell_counts_by",
    "cell_label_counts",
    "control_totals",
    "duplicate_keys",
    "key_candidates",
    "key_summary",
    "null_key_counts",
    "rows_after",
    "schema_diff",
    "unequal_row_counts",
    "Sides",
]
