"""Helpers for tables of embeddings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: neither null nor empty, all components finite and
    at least one of them not zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def dimension(vectors: DataFrame, col: str) -> int:
    """The length of all vectors; those of another length cannot be compared with them."""
    low, high = vectors.agg(F.min(F.size(col)), F.max(F.size(col))).first()
    if low != high:
        raise ValueError(f"vectors have between {low} and {high} components")
    return low or 0
