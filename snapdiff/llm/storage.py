"""Intermediate tables of the operators, kept where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdiff.session import run_dir


def stored(df: DataFrame) -> DataFrame:
    """Write a frame once under the shared checkpoint folder and read it back, so that
    what follows neither repeats the work nor depends on the executors that did it."""
    path = run_dir(df.sparkSession, "llm")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sent_if_small(table: DataFrame, most: int = 10_000) -> DataFrame:
    """``table`` for a join by a key that may be very common on the other side: sent to every
    task if it has at most ``most`` rows, else joined as Spark sees fit."""
    return F.broadcast(table) if table.limit(most + 1).count() <= most else table


def free_name(table: DataFrame, name: str) -> str:
    """``name``, with underscores behind it as long as ``table`` has such a column."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name += "_"
    return name
