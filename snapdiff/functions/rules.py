"""The labelling rules of the six comparison policies, as Column expressions.

An aligned row carries one struct per side. A null struct means the side has no
row for the key; a struct of nulls is a present row whose values are all empty.
For one value column, ``o`` and ``n`` are the old and new values:

- differs: both are non-null and unequal;
- old_empty / new_empty: every value on that side is null (true for an absent side);
- complete: no value is null on either side.

Policies, first matching label wins, unlabelled cells give no record:

============  =====================================  ===============================================  ==================================
policy        New                                    Missed                                           Changed
============  =====================================  ===============================================  ==================================
cell          o null, n not null                     n null, o not null                               differs
row_value     old_empty and not new_empty            new_empty and not old_empty                      complete and differs
row_key       no old row                             no new row                                       differs
row_context   no old row                             no new row                                       differs in any column (all cells)
full_listing  no old row                             no new row, or new_empty and not old_empty       any null-safe difference, else Unchanged
whole_row     no old row, or old_empty, not new      no new row, or new_empty, not old_empty          differs in every column
============  =====================================  ===============================================  ==================================
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

NEW, MISSED, CHANGED, UNCHANGED = "New", "Missed", "Changed", "Unchanged"
POLICIES = ("cell", "row_value", "row_key", "row_context", "full_listing", "whole_row")
LABEL_RANK = {NEW: 0, MISSED: 1, CHANGED: 2, UNCHANGED: 3}


def _all(conds: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds)


def _any(conds: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds)


class Sides:
    """Predicates over one aligned row, given the two side structs and the value names."""

    def __init__(self, old: Column, new: Column, values: Sequence[str]):
        self.old, self.new, self.values = old, new, list(values)

    def o(self, c: str) -> Column:
        return self.old.getField(c)

    def n(self, c: str) -> Column:
        return self.new.getField(c)

    @property
    def no_old(self) -> Column:
        return self.old.isNull()

    @property
    def no_new(self) -> Column:
        return self.new.isNull()

    @property
    def old_empty(self) -> Column:
        return _all([self.o(c).isNull() for c in self.values])

    @property
    def new_empty(self) -> Column:
        return _all([self.n(c).isNull() for c in self.values])

    @property
    def complete(self) -> Column:
        return _all([self.o(c).isNotNull() & self.n(c).isNotNull() for c in self.values])

    def filled(self, c: str) -> Column:
        """Empty in old, present in new."""
        return self.o(c).isNull() & self.n(c).isNotNull()

    def cleared(self, c: str) -> Column:
        """Present in old, empty in new."""
        return self.o(c).isNotNull() & self.n(c).isNull()

    def differs(self, c: str) -> Column:
        """Both present and unequal."""
        return self.o(c).isNotNull() & self.n(c).isNotNull() & (self.o(c) != self.n(c))

    def differs_null_safe(self, c: str) -> Column:
        """Unequal with null equal to null and null unequal to any value."""
        return ~self.o(c).eqNullSafe(self.n(c))

    @property
    def any_differs(self) -> Column:
        return _any([self.differs(c) for c in self.values])

    @property
    def all_differ(self) -> Column:
        return _all([self.differs(c) for c in self.values])

    @property
    def any_differs_null_safe(self) -> Column:
        return _any([self.differs_null_safe(c) for c in self.values])


def check_policy(policy: str) -> str:
    if policy not in POLICIES:
        raise ValueError(f"unknown policy {policy!r}; expected one of {', '.join(POLICIES)}")
    return policy


def row_label(policy: str, s: Sides) -> Column | None:
    """What a policy says of a whole row, to be worked out once per row. Every cell gets that
    label, but in a changed row of row_value only the cells that differ. None for policies
    that judge each cell by itself."""
    if policy == "row_value":
        return (
            F.when(s.old_empty & ~s.new_empty, NEW)
            .when(s.new_empty & ~s.old_empty, MISSED)
            .when(s.complete & s.any_differs, CHANGED)
        )
    if policy == "row_context":
        return F.when(s.no_old, NEW).when(s.no_new, MISSED).when(s.any_differs, CHANGED)
    if policy == "full_listing":
        return (
            F.when(s.no_old, NEW)
            .when(s.no_new | (s.new_empty & ~s.old_empty), MISSED)
            .when(s.any_differs_null_safe, CHANGED)
            .otherwise(UNCHANGED)
        )
    if policy == "whole_row":
        return (
            F.when(s.no_old | (s.old_empty & ~s.new_empty), NEW)
            .when(s.no_new | (s.new_empty & ~s.old_empty), MISSED)
            .when(s.all_differ, CHANGED)
        )
    return None


def cell_label(policy: str, s: Sides, c: str, row: Column | None = None) -> Column:
    """The label of one cell under a policy, null when the cell is not reported. ``row`` is a
    column that already holds the row's :func:`row_label`."""
    if policy == "cell":
        return F.when(s.filled(c), NEW).when(s.cleared(c), MISSED).when(s.differs(c), CHANGED)
    if policy == "row_key":
        return F.when(s.no_old, NEW).when(s.no_new, MISSED).when(s.differs(c), CHANGED)
    label = row_label(policy, s) if row is None else row
    assert label is not None
    return F.when((label != CHANGED) | s.differs(c), label) if policy == "row_value" else label


def row_reported(policy: str, s: Sides) -> Column:
    """True for aligned rows that yield at least one record; applied before unpivoting."""
    if policy == "cell":
        return s.any_differs_null_safe
    if policy in ("row_key", "row_context"):
        return s.no_old | s.no_new | s.any_differs
    if policy == "full_listing":
        return F.lit(True)
    return row_label(policy, s).isNotNull()


def cells_may_be_unlabelled(policy: str) -> bool:
    """Whether a reported row can still hold cells without a label."""
    return policy in ("cell", "row_value", "row_key")
