"""The delivered CSV exports compared as files, read by Spark's CSV reader.

The ``csv_exports`` table holds every delivered file as text. These jobs first
write each file (one per export id, byte-order mark removed) under the shared
folder, grouped by header line, because Spark's reader maps columns by position
within one read and some files order their columns differently. Each header
group is then read with ``spark.read.csv``, every column as text or with
inferred types, and each batch's old files are compared with its new files.
Records are taken as Spark's reader takes them (a record with missing fields is
padded with nulls, extra fields are dropped).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.functions.columns import common_type
from snapdiff.operators.diff import diff
from snapdiff.plans.csv_exports import EXPORT_COLUMNS, KEYS, VALUES, delivered_files
from snapdiff.session import run_dir
from snapdiff.sources.csv_bodies import BOM


def write_delivered_files(spark: SparkSession, tables: str, root: str) -> int:
    """Write every delivered file as ``root/variant=<i>/side=<s>/batch_id=<b>/part-*``
    and return the number of header variants. The list of distinct header lines is
    all that reaches the Spark driver."""
    files = delivered_files(spark, tables)
    body = F.regexp_replace(F.col("body"), f"^{BOM}", "")
    header = F.regexp_replace(F.substring_index(body, "\n", 1), "\r$", "")
    headers = [r["h"] for r in files.select(header.alias("h")).distinct().orderBy("h").collect()]
    variant = reduce(lambda acc, ih: acc.when(header == ih[1], F.lit(ih[0])), enumerate(headers[1:], start=1),
                     F.when(header == headers[0], F.lit(0))) if headers else F.lit(0)
    out = files.select(variant.alias("variant"), "side", "batch_id", body.alias("value"))
    out.repartition("variant", "side", "batch_id").write.mode("overwrite").partitionBy(
        "variant", "side", "batch_id").text(root)
    return len(headers)


def read_delivered_files(spark: SparkSession, root: str, variants: int, infer: bool) -> DataFrame:
    """All written files as one table with ``side`` and ``batch_id`` from the folders."""
    if not variants:
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in EXPORT_COLUMNS) + ", side string, batch_id int")
    parts = []
    for i in range(variants):
        folder = f"{root}/variant={i}"
        df = spark.read.option("basePath", folder).options(header="true", quote='"', escape='"', multiLine="true")
        df = df.option("inferSchema", "true" if infer else "false").csv(folder)
        parts.append(df)
    cols = [c for c in parts[0].columns]
    types = {c: parts[0].schema[c].dataType for c in cols}
    for p in parts[1:]:
        for c in cols:
            if c in p.columns:
                types[c] = common_type(types[c], p.schema[c].dataType)
    aligned = [p.select(*[F.col(c).cast(types[c]).alias(c) if c in p.columns else F.lit(None).cast(types[c]).alias(c)
                          for c in cols]) for p in parts]
    return reduce(lambda a, b: a.unionByName(b), aligned)


def _compare(spark: SparkSession, tables: str, infer: bool, job: str) -> DataFrame:
    root = run_dir(spark, job)
    variants = write_delivered_files(spark, tables, root)
    records = read_delivered_files(spark, root, variants, infer)
    old = records.where(F.col("side") == "old")
    new = records.where(F.col("side") == "new")
    return diff(old, new, KEYS, VALUES, by=["batch_id"], policy="cell")


def csv_diff_text(spark: SparkSession, tables: str) -> DataFrame:
    """Each batch's old files against its new files, every column read as text."""
    return _compare(spark, tables, infer=False, job="csv_diff_text")


def csv_diff_inferred(spark: SparkSession, tables: str) -> DataFrame:
    """Each batch's old files against its new files, with types inferred by Spark."""
    return _compare(spark, tables, infer=True, job="csv_diff_inferred")
