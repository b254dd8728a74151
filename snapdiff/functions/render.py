"""Rendering of keys and values as report text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEY_SEPARATOR = ", "
#: Nested values keep null fields and microseconds, so that unequal values differ as text.
JSON_TEXT = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
             "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def as_text(c: Column, dt: T.DataType) -> Column:
    """Value as text: decimals keep their scale (-5.00), integers are digits,
    text is unchanged, nested values become JSON; null stays null."""
    if isinstance(dt, T.StringType):
        return c
    if isinstance(dt, (T.ArrayType, T.StructType, T.MapType)):
        return F.to_json(c, JSON_TEXT)
    return c.cast("string")


def key_text(parts: Sequence[Column]) -> Column:
    """The key parts joined with ', '; null parts are skipped."""
    return F.concat_ws(KEY_SEPARATOR, *[p.cast("string") for p in parts])
