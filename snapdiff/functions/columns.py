"""Column naming, quoting and type reconciliation between two snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def quote(name: str) -> str:
    """Quote a column or table name so dots, spaces and reserved words survive SQL."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """Reference a top-level column by its exact name, whatever characters it holds."""
    return F.col(quote(name))


def field_types(df: DataFrame) -> dict[str, T.DataType]:
    return {f.name: f.dataType for f in df.schema.fields}


_INTEGRAL_ORDER = [T.ByteType, T.ShortType, T.IntegerType, T.LongType]


def _integral_rank(dt: T.DataType) -> int | None:
    for i, cls in enumerate(_INTEGRAL_ORDER):
        if isinstance(dt, cls):
            return i
    return None


def common_type(a: T.DataType, b: T.DataType) -> T.DataType:
    """The type both sides of a compared column are cast to before comparing.

    Equal types stay as they are; integers widen to the wider integer, decimals to
    a decimal holding both, other numeric pairs to double. Anything else that
    differs is compared as text.
    """
    if a == b:
        return a
    ra, rb = _integral_rank(a), _integral_rank(b)
    if ra is not None and rb is not None:
        return _INTEGRAL_ORDER[max(ra, rb)]()
    if isinstance(a, T.DecimalType) and isinstance(b, T.DecimalType):
        scale = max(a.scale, b.scale)
        whole = max(a.precision - a.scale, b.precision - b.scale)
        return T.DecimalType(min(38, whole + scale), scale)
    if isinstance(a, T.DecimalType) and rb is not None:
        return common_type(a, T.DecimalType(20, 0))
    if isinstance(b, T.DecimalType) and ra is not None:
        return common_type(T.DecimalType(20, 0), b)
    if isinstance(a, T.NumericType) and isinstance(b, T.NumericType):
        return T.DoubleType()
    return T.StringType()


def check_columns(
    old: DataFrame, new: DataFrame, keys: Sequence[str], values: Sequence[str], by: Sequence[str] = ()
) -> None:
    """Reject column lists that cannot describe a comparison."""
    if not keys:
        raise ValueError("at least one key column is required")
    if not values:
        raise ValueError("at least one value column is required")
    names = [*by, *keys, *values]
    repeated = sorted({n for n in names if names.count(n) > 1})
    if repeated:
        raise ValueError(f"columns listed more than once: {repeated}")
    for side, df in (("old", old), ("new", new)):
        have = set(df.columns)
        missing = [n for n in names if n not in have]
        if missing:
            raise ValueError(f"columns missing from the {side} side: {missing}")
    old_t, new_t = field_types(old), field_types(new)
    for k in [*by, *keys]:
        a, b = old_t[k], new_t[k]
        if a != b and isinstance(common_type(a, b), T.StringType) and not (
            isinstance(a, T.StringType) and isinstance(b, T.StringType)
        ):
            raise ValueError(f"key column {k!r} has incompatible types {a.simpleString()} and {b.simpleString()}")


def comparable(c: Column, dt: T.DataType) -> Column:
    """Make a column comparable with `=`: maps become entry arrays sorted by key."""
    if isinstance(dt, T.MapType):
        if isinstance(dt.valueType, (T.MapType, T.ArrayType, T.StructType)) and _has_map(dt.valueType):
            raise ValueError("nested maps cannot be compared")
        return F.array_sort(F.map_entries(c))
    if _has_map(dt):
        raise ValueError("maps nested in arrays or structs cannot be compared")
    return c


def _has_map(dt: T.DataType) -> bool:
    if isinstance(dt, T.MapType):
        return True
    if isinstance(dt, T.ArrayType):
        return _has_map(dt.elementType)
    if isinstance(dt, T.StructType):
        return any(_has_map(f.dataType) for f in dt.fields)
    return False
