"""Comparing snapshots stored as CSV files or registered tables.

``read_snapshot`` reads a headed CSV file or folder, every column as text by
default (``007`` stays ``007``) or with inferred types. ``diff_files`` compares
two such snapshots and optionally writes the report as a folder of part files or
as one ordered file. ``diff_views`` compares two registered tables by name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapdiff.functions.columns import quote
from snapdiff.operators.align import align
from snapdiff.operators.diff import KEY_FORMATS, diff, diff_records, layout
from snapdiff.operators.reshape import label_rank
from snapdiff.sources.reports import write_csv_folder, write_single_csv

CSV_READ = {"header": "true", "quote": '"', "escape": '"', "enforceSchema": "false"}


def read_snapshot(
    spark: SparkSession,
    path: str,
    *,
    infer: bool = False,
    schema: T.StructType | str | None = None,
    null_value: str = "",
    multi_line: bool = False,
) -> DataFrame:
    """A headed CSV file or folder: all text unless ``infer`` or ``schema`` is given.
    With a schema the header is checked against it by name, so a reordered header
    is reported instead of silently swapping columns. A large file is read by many
    tasks; ``multi_line`` lets quoted fields hold line breaks, but then one task reads
    each file."""
    reader = spark.read.options(**CSV_READ).option("nullValue", null_value).option("multiLine", multi_line)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def diff_files(
    spark: SparkSession,
    old_path: str,
    new_path: str,
    keys: Sequence[str],
    values: Sequence[str],
    *,
    policy: str = "cell",
    key_format: str = "string",
    infer: bool = False,
    schema: T.StructType | str | None = None,
    multi_line: bool = False,
    result_path: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Compare two CSV snapshots. With ``result_path`` the report is written as a
    headed CSV folder, or with ``single_file`` as one headed file ordered New,
    Missed, Changed, then by key parts, then by the column's position; the report is
    returned as read back from the files."""
    old = read_snapshot(spark, old_path, infer=infer, schema=schema, multi_line=multi_line)
    new = read_snapshot(spark, new_path, infer=infer, schema=schema, multi_line=multi_line)
    if key_format not in KEY_FORMATS:
        raise ValueError(f"unknown key format {key_format!r}")
    if not result_path:
        return diff(old, new, keys, values, policy=policy, key_format=key_format)
    if not single_file:
        return write_csv_folder(diff(old, new, keys, values, policy=policy, key_format=key_format), result_path)
    aligned = align(old, new, keys, values)
    records = diff_records(aligned, policy, typed=key_format == "columns")
    order = [label_rank(F.col("type")), *[F.col(k) for k in aligned.key_cols], F.col("position")]
    order_cols = [f"_o{i}" for i in range(len(order))]
    records = records.select("*", *[o.alias(c) for o, c in zip(order, order_cols)])
    report = layout(records, aligned, key_format, keep=order_cols)
    columns = [c for c in report.columns if c not in order_cols]
    return write_single_csv(report, result_path, order_cols, columns=columns)


def diff_views(
    spark: SparkSession,
    old_name: str,
    new_name: str,
    keys: Sequence[str],
    values: Sequence[str],
    *,
    policy: str = "row_key",
    key_format: str = "string",
) -> DataFrame:
    """Compare two registered tables or views given by name. A name with dots, spaces or
    reserved words is taken whole if there is such a table, else its dots part catalog,
    schema and table."""
    return diff(_named(spark, old_name), _named(spark, new_name), keys, values, policy=policy, key_format=key_format)


def _named(spark: SparkSession, name: str) -> DataFrame:
    whole = quote(name)
    return spark.table(whole if "." not in name or spark.catalog.tableExists(whole) else name)
