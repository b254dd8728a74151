"""Comparison requests (``compare_specs``): validation and execution.

A request names a pair (``docs``: the two export tables; ``csv_exports``: each
batch's old file against its new file, fields as text), key and value columns, a
policy, a key format and where the result goes.
"""

from __future__ import annotations

import posixpath
import uuid
from collections import Counter, defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapdiff.functions.rules import POLICIES
from snapdiff.operators.align import Aligned, align, with_values
from snapdiff.operators.diff import KEY_FORMATS, diff_records, layout
from snapdiff.plans.csv_exports import batch_sides
from snapdiff.plans.exports import exports
from snapdiff.session import read_table, run_dir
from snapdiff.sources.csv_bodies import EXPORT_COLUMNS

PAIRS = ("docs", "csv_exports")
RUN_SCHEMA = T.StructType(
    [
        T.StructField("spec_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("records", T.LongType()),
    ]
)


def _lit_array(names: list[str]) -> Column:
    return F.array(*[F.lit(n) for n in names]).cast("array<string>")


def spec_problems(specs: DataFrame, docs_columns: list[str], csv_columns: list[str]) -> DataFrame:
    """Per request, the sorted problem codes and whether it is valid.

    Codes: unknown_pair, no_keys, no_values, repeated_column, missing_column (a
    listed name absent from either side of a known pair), unknown_policy,
    unknown_format, no_result_name. Names, policies and formats match exactly.
    """
    empty = F.array().cast("array<string>")
    keys = F.coalesce(F.col("key_columns"), empty)
    vals = F.coalesce(F.col("value_columns"), empty)
    names = F.concat(keys, vals)
    pair = F.col("pair_name")
    known_pair = pair.isin(*PAIRS)
    allowed = F.when(pair == "docs", _lit_array(docs_columns)).otherwise(_lit_array(csv_columns))
    missing = known_pair & F.exists(names, lambda n: ~F.coalesce(F.array_contains(allowed, n), F.lit(False)))
    codes = F.array(
        F.when(~known_pair, F.lit("unknown_pair")),
        F.when(F.size(keys) == 0, F.lit("no_keys")),
        F.when(F.size(vals) == 0, F.lit("no_values")),
        F.when(F.size(names) != F.size(F.array_distinct(names)), F.lit("repeated_column")),
        F.when(missing, F.lit("missing_column")),
        F.when(~F.coalesce(F.col("policy").isin(*POLICIES), F.lit(False)), F.lit("unknown_policy")),
        F.when(~F.coalesce(F.col("key_format").isin(*KEY_FORMATS), F.lit(False)), F.lit("unknown_format")),
        F.when(F.col("result_name").isNull(), F.lit("no_result_name")),
    )
    problems = F.array_sort(F.array_distinct(F.filter(codes, lambda x: x.isNotNull())))
    return specs.select("spec_id", (F.size(problems) == 0).alias("valid"), problems.alias("problems"))


def _docs_columns(spark: SparkSession, tables: str) -> list[str]:
    old, new = exports(spark, tables)
    shared = set(new.columns)
    return [c for c in old.columns if c in shared]


def spec_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Every comparison request with its problems."""
    specs = read_table(spark, tables, "compare_specs")
    return spec_problems(specs, _docs_columns(spark, tables), EXPORT_COLUMNS)


def requested_alignment(spark: SparkSession, tables: str, spec) -> Aligned:
    """The alignment a valid request compares on."""
    keys, values = list(spec["key_columns"]), list(spec["value_columns"])
    if spec["pair_name"] == "docs":
        old, new = exports(spark, tables)
        return align(old, new, keys, values)
    old, new = batch_sides(spark, tables)
    return align(old, new, keys, values, by=["batch_id"], skew_safe=False)


def requested_report(spark: SparkSession, tables: str, spec, shared: Aligned | None = None) -> DataFrame:
    """The report one valid request asks for, from an alignment that holds its columns or
    from one of its own."""
    aligned = with_values(shared, spec["value_columns"]) if shared else requested_alignment(spark, tables, spec)
    records = diff_records(aligned, spec["policy"], typed=spec["key_format"] == "columns")
    return layout(records, aligned, spec["key_format"])


def result_folders(specs: Sequence[Row], out_root: str) -> dict[int, str]:
    """Where each request's result goes: the folder of its name under ``out_root``. Parts
    of a name that would lead elsewhere (a leading slash, ``.``, ``..``, empty) are
    escaped, and requests that share a name get a folder each below it."""
    def escaped(part: str) -> str:
        return part.replace(".", "%2E") if part.strip(".") == "" and part else part or "%2F"

    named = {s["spec_id"]: posixpath.join(out_root, *map(escaped, s["result_name"].split("/"))) for s in specs}
    uses = Counter(named.values())
    return {k: f"{p}/spec_id={k}" if uses[p] > 1 else p for k, p in named.items()}


def spec_runner(
    spark: SparkSession, tables: str, out_root: str | None = None, parallel_jobs: int = 8
) -> DataFrame:
    """Validate every request, run the valid ones and write each result under its
    result name; one outcome row per request. A rejected or failing request does
    not stop the others.

    Requests are a small control table, so they are read to the Spark driver. Valid
    requests that compare the same pair on the same keys share one alignment;
    the groups run as Spark jobs, ``parallel_jobs`` at a time (Spark schedules jobs
    from separate threads concurrently); the data itself never leaves the cluster.
    """
    out_root = out_root or run_dir(spark, "spec_runner")
    specs = read_table(spark, tables, "compare_specs")
    checked = spec_problems(specs, _docs_columns(spark, tables), EXPORT_COLUMNS)
    requests = specs.join(checked, "spec_id").orderBy("spec_id").collect()
    outcomes: dict[int, tuple] = {}
    groups: dict[tuple, list] = defaultdict(list)
    for spec in requests:
        if not spec["valid"]:
            outcomes[spec["spec_id"]] = (spec["spec_id"], "rejected", ", ".join(spec["problems"]), None)
        else:
            groups[_shared_work(spec)].append(spec)
    folders = result_folders([s for group in groups.values() for s in group], out_root)
    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        for done in pool.map(lambda g: _run_group(spark, tables, out_root, folders, g), groups.values()):
            outcomes.update({o[0]: o for o in done})
    return spark.createDataFrame([outcomes[r["spec_id"]] for r in requests], RUN_SCHEMA)


def _run_request(spark: SparkSession, tables: str, target: str, spec, shared: Aligned | None = None) -> tuple:
    """Run one request and write its result."""
    try:
        requested_report(spark, tables, spec, shared).write.mode("overwrite").parquet(target)
        return (spec["spec_id"], "ok", None, spark.read.parquet(target).count())
    except Exception as err:
        return (spec["spec_id"], "rejected", f"failed: {type(err).__name__}: {err}", None)


def _shared_work(spec) -> tuple:
    """Requests with equal pair and keys share one alignment."""
    return (spec["pair_name"], tuple(spec["key_columns"]))


def _run_group(spark: SparkSession, tables: str, out_root: str, folders: dict[int, str], specs: list) -> list[tuple]:
    """Run requests that compare on the same keys: one alignment of all their value columns,
    written once, from which each request takes its own columns. If that fails, perhaps for
    the columns of one request, each runs on its own."""
    if len(specs) == 1:
        return [_run_request(spark, tables, folders[specs[0]["spec_id"]], specs[0])]
    values = list(dict.fromkeys(c for s in specs for c in s["value_columns"]))
    try:
        aligned = requested_alignment(spark, tables, {**specs[0].asDict(), "value_columns": values})
        staging = posixpath.join(out_root, "_staging", uuid.uuid4().hex)
        aligned.df.write.parquet(staging)
        aligned = replace(aligned, df=spark.read.schema(aligned.df.schema).parquet(staging))
    except Exception:
        aligned = None
    return [_run_request(spark, tables, folders[s["spec_id"]], s, aligned) for s in specs]
