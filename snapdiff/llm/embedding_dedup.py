"""Near-duplicate embeddings by sorted projection passes.

In every pass the vectors of a label are ordered by the signs of their projections on
random directions, one after the other, so that similar vectors come to lie close
together. Each is compared with the next ``WINDOW`` in that order, and further for as long
as such comparisons find links: a dense group is compared whole, however large. A pair
missed in one pass, where an early sign or the border of a partition parts it, meets in
another. Spark sorts by range, so a label with most of the rows is spread like any other.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.llm.components import connected_components
from snapdiff.llm.storage import stored
from snapdiff.llm.vectors import dimension, usable
from snapdiff.session import read_table

MIN_COSINE = 0.98
PASSES = 12
WINDOW = 32
SIGNS = 62
#: Rows that one task sorts and compares.
TASK_ROWS = 50_000
SEED = 11


def window_links(unit: np.ndarray, labels: np.ndarray, min_cosine: float, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j), i before j, of rows with one label and a cosine of at least
    ``min_cosine``, from comparing each row with those after it. ``window`` comparisons
    without a link end a row's search."""
    found, step = [], 1
    active, last = np.arange(len(unit)), np.zeros(len(unit), np.int64)
    while True:
        active = active[(active + step < len(unit)) & (step - last[active] <= window)]
        active = active[labels[active] == labels[np.minimum(active + step, len(unit) - 1)]]
        if not len(active):
            break
        near = np.einsum("ij,ij->i", unit[active], unit[active + step]) >= min_cosine
        found.append((active[near], active[near] + step))
        last[active[near]] = step
        step += 1
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64),) * 2


def cosine_links(distinct: DataFrame, min_cosine: float = MIN_COSINE, passes: int = PASSES,
                 window: int = WINDOW) -> DataFrame:
    """Pairs ``a`` < ``b`` of ids with equal label and a cosine of at least ``min_cosine``,
    each once. ``distinct`` (id, label, vector) holds usable vectors without repeats."""
    size = dimension(distinct, "vector")
    weights = 2 ** np.arange(SIGNS - 1, -1, -1, dtype=np.int64)

    @F.pandas_udf("array<long>")
    def projected(vectors: pd.Series) -> pd.Series:
        directions = np.random.default_rng(SEED).standard_normal((size, passes * SIGNS))
        signs = np.stack(vectors.to_numpy()).astype(float) @ directions > 0
        return pd.Series(list(signs.reshape(len(vectors), passes, SIGNS) @ weights))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [b for b in batches if len(b)]
        if not parts:
            return
        part = pd.concat(parts, ignore_index=True)
        vectors = np.stack(part["vector"].to_numpy()).astype(float)
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        group = part.groupby(["turn", "label"], sort=False).ngroup().to_numpy()
        i, j = window_links(unit, group, min_cosine, window)
        ids = part["id"].to_numpy()
        yield pd.DataFrame({"a": np.minimum(ids[i], ids[j]), "b": np.maximum(ids[i], ids[j])})

    rows = distinct.select("id", "label", "vector", F.posexplode(projected("vector")).alias("turn", "place"))
    parts = max(1, -(-distinct.count() * passes // TASK_ROWS))
    return (rows.repartitionByRange(parts, "turn", "label", "place").sortWithinPartitions("turn", "label", "place")
            .mapInPandas(compare, "a long, b long").distinct())


def near_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                    min_cosine: float = MIN_COSINE) -> DataFrame:
    """For every row: its id, ``n_links`` (other rows with the same label and a cosine of at
    least ``min_cosine`` that were found), ``component_id`` (smallest id reachable over
    links, itself included) and ``kept`` (whether that is the row itself).

    Equal vectors are compared once and count as often as they occur. A row whose id or
    label is null, or whose vector is null, zero or holds null or infinite components, links
    with nothing. Other columns are ignored, whatever their names."""
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).alias("vector"))
    rows = stored(rows.withColumn("vector", F.when(F.col("id").isNotNull() & F.col("label").isNotNull()
                                                   & usable(F.col("vector")), F.col("vector"))))
    classes = stored(rows.where("vector is not null").groupBy("label", "vector").agg(
        F.min("id").alias("first"), F.count("*").alias("copies")))
    links = stored(cosine_links(classes.select(F.col("first").alias("id"), "label", "vector"), min_cosine))
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    sizes = classes.select(F.col("first").alias("b"), "copies")
    partners = both.join(sizes, "b").groupBy("a").agg(F.sum("copies").alias("partners"))
    reached = connected_components(links)
    classes = (classes.join(partners, F.col("first") == F.col("a"), "left")
               .join(reached, F.col("first") == F.col("node"), "left")
               .select("label", "vector", (F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias("n_links"),
                       F.coalesce("component", "first").alias("component_id")))
    return rows.join(classes, ["label", "vector"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("id"), F.lit(True)).alias("kept"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicates among all embeddings."""
    return near_duplicates(read_table(spark, folder, "embeddings"))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
