"""Classification of aligned rows and cells, and the long-form difference report.

Every policy is one pass over one alignment: label the cells of each aligned row
with Column expressions, drop the rows that give nothing, then unpivot with a
single ``inline`` generator. There is one join however many columns are
compared, and no Python runs in the plan.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdiff.functions.render import as_text
from snapdiff.functions.rules import (
    CHANGED,
    MISSED,
    NEW,
    Sides,
    cell_label,
    cells_may_be_unlabelled,
    check_policy,
    row_label,
    row_reported,
)
from snapdiff.operators.align import Aligned, align

RECORD_COLUMNS = ("type", "column_name", "old_value", "new_value")
KEY_FORMATS = ("string", "columns")


def _typed_values(aligned: Aligned) -> bool:
    return len({t.simpleString() for t in aligned.value_types}) == 1


def diff_records(
    aligned: Aligned,
    policies: str | Sequence[str],
    *,
    typed: bool = False,
) -> DataFrame:
    """Long-form records of one or more policies over one alignment.

    Columns: the internal ``_b*`` and ``_k*`` keys, ``policy`` (when several
    policies are asked for), ``type``, ``column_name``, ``position`` (index of the
    column in the value list) and ``old_value``, ``new_value``. Values are text
    unless ``typed`` is set and every value column has the same type.
    """
    several = not isinstance(policies, str)
    plist = list(policies) if several else [policies]
    for p in plist:
        check_policy(p)
    s = aligned.sides
    keep_typed = typed and _typed_values(aligned)

    # Row-level labels are computed once per row, not once per cell.
    row_labels = {p: row_label(p, s) for p in plist}
    df = aligned.df.select(
        "*", *[lbl.alias(f"_row_{p}") for p, lbl in row_labels.items() if lbl is not None]
    )
    s = Sides(F.col("_old"), F.col("_new"), aligned.values)
    reported = reduce(
        lambda a, b: a | b,
        [F.col(f"_row_{p}").isNotNull() if row_labels[p] is not None else row_reported(p, s) for p in plist],
    )
    cells: list[Column] = []
    for p in plist:
        for i, c in enumerate(aligned.values):
            dt = aligned.value_types[i]
            o, n = s.o(c), s.n(c)
            if not keep_typed:
                o, n = as_text(o, dt), as_text(n, dt)
            label = cell_label(p, s, c, F.col(f"_row_{p}") if row_labels[p] is not None else None)
            fields = [F.lit(p).alias("policy")] if several else []
            fields += [
                label.alias("type"),
                F.lit(c).alias("column_name"),
                F.lit(i).alias("position"),
                o.alias("old_value"),
                n.alias("new_value"),
            ]
            cells.append(F.struct(*fields))
    out = df.where(reported).select(*aligned.by_cols, *aligned.key_cols, F.inline(F.array(*cells)))
    if any(cells_may_be_unlabelled(p) for p in plist) or several:
        out = out.where(F.col("type").isNotNull())
    return out


def layout(
    records: DataFrame, aligned: Aligned, key_format: str = "string", keep: Sequence[str] = ()
) -> DataFrame:
    """Shape records as a report.

    ``string``: ``[by...], type, key, column_name, old_value, new_value`` where key is
    the key values joined by ', '. ``columns``: ``[by...], keys..., column_name,
    old_value, new_value, type`` with the keys in their own types. Columns named in
    ``keep`` (such as sort helpers) are carried along at the end.
    """
    extra = ["policy"] if "policy" in records.columns else []
    by = [F.col(i).alias(n) for i, n in zip(aligned.by_cols, aligned.by)]
    if key_format == "string":
        return records.select(
            *by, *extra, "type", aligned.key_text().alias("key"), "column_name", "old_value", "new_value", *keep
        )
    if key_format == "columns":
        clash = sorted(set(aligned.keys) & {"type", "column_name", "old_value", "new_value", *extra})
        if clash:
            raise ValueError(f"key columns collide with report columns: {clash}")
        keys = [F.col(i).alias(n) for i, n in zip(aligned.key_cols, aligned.keys)]
        return records.select(*by, *extra, *keys, "column_name", "old_value", "new_value", "type", *keep)
    raise ValueError(f"unknown key format {key_format!r}; expected one of {', '.join(KEY_FORMATS)}")


def diff(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    *,
    policy: str = "cell",
    key_format: str = "string",
    by: Sequence[str] = (),
    null_safe_keys: bool = False,
    skew_safe: bool = True,
    spread_nulls: bool = True,
    check_unique: bool = False,
) -> DataFrame:
    """Compare two snapshots and return their differences in long form.

    ``policy`` is one of cell, row_value, row_key, row_context, full_listing,
    whole_row (see :mod:`snapdiff.functions.rules`). ``by`` lists partition columns
    (such as a batch id) that must be equal for rows to pair and that lead the
    output without being part of the rendered key. ``skew_safe``, ``spread_nulls``
    and ``check_unique`` are passed to :func:`snapdiff.operators.align.align`.
    """
    check_policy(policy)
    if key_format not in KEY_FORMATS:
        raise ValueError(f"unknown key format {key_format!r}; expected one of {', '.join(KEY_FORMATS)}")
    aligned = align(old, new, keys, values, by=by, null_safe_keys=null_safe_keys, skew_safe=skew_safe,
                    spread_nulls=spread_nulls, check_unique=check_unique)
    return layout(diff_records(aligned, policy, typed=key_format == "columns"), aligned, key_format)


def column_status(aligned: Aligned) -> DataFrame:
    """One row per aligned row: its key and, per value column, ``<c>_type`` labelled
    New, Missed or Changed by the cell rule, null when the cell is unchanged."""
    s = aligned.sides
    return aligned.df.select(
        *aligned.named_by_and_keys(),
        *[cell_label("cell", s, c).alias(f"{c}_type") for c in aligned.values],
    )


def rows_with_differences(aligned: Aligned) -> DataFrame:
    """The rows of :func:`column_status` with at least one label. The filter is
    evaluated on the aligned structs, before the labels are projected."""
    s = aligned.sides
    narrowed = Aligned(aligned.df.where(row_reported("cell", s)), *_meta(aligned))
    return column_status(narrowed)


def _meta(a: Aligned) -> tuple:
    return (a.by, a.keys, a.values, a.by_types, a.key_types, a.value_types)


def row_status(aligned: Aligned) -> DataFrame:
    """One row per aligned row with a single row-level label: New, Missed, Changed
    or Unchanged (the full_listing rule)."""
    return aligned.df.select(*aligned.named_by_and_keys(), row_label("full_listing", aligned.sides).alias("type"))


def changed_rows(old: DataFrame, new: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Pairs present on both sides with at least one value column whose values are
    both non-null and differ; the key, then ``<c>_old`` and ``<c>_new`` per column."""
    aligned = align(old, new, keys, values, how="inner")
    s = aligned.sides
    cols: list[Column] = []
    for c in aligned.values:
        cols += [s.o(c).alias(f"{c}_old"), s.n(c).alias(f"{c}_new")]
    return aligned.df.where(s.any_differs).select(*aligned.named_by_and_keys(), *cols)


def unpivot_pairs(aligned: Aligned) -> DataFrame:
    """Every aligned row in long form, nothing filtered: key, column_name, and the
    old and new values as text (null when null or absent)."""
    s = aligned.sides
    cells = [
        F.struct(
            F.lit(c).alias("column_name"),
            as_text(s.o(c), aligned.value_types[i]).alias("old_value"),
            as_text(s.n(c), aligned.value_types[i]).alias("new_value"),
        )
        for i, c in enumerate(aligned.values)
    ]
    return aligned.df.select(*aligned.named_by_and_keys(), F.inline(F.array(*cells)))


def label_counts(records: DataFrame, *group: str) -> DataFrame:
    """Count records per group and label; partial aggregation keeps hot groups cheap."""
    return records.groupBy(*group, "type").count()


__all__ = [
    "CHANGED",
    "MISSED",
    "NEW",
    "RECORD_COLUMNS",
    "changed_rows",
    "column_status",
    "diff",
    "diff_records",
    "label_counts",
    "layout",
    "row_status",
    "rows_with_differences",
    "unpivot_pairs",
]
