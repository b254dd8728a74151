"""Score documents by cross-entropy difference between two language models.

A target model is counted on chosen documents and a background model on all of them. Both
are character models of order ``ORDER`` over one vocabulary, the hashed character sequences
of the corpus, and the background's counts are scaled to the target's total, so that the
two are smoothed alike. A document's score is the mean over its characters of the loss
under the target model less the loss under the background model: the lower, the more the
document resembles the target.

Counts are summed up in each task before they are shuffled. The vocabulary has
``ORDER << CELL_BITS`` cells, so the models can be sent to every task whatever the corpus.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.llm.storage import sent_if_small
from snapdiff.session import read_table

ORDER = 4
CELL_BITS = 19
#: Weight of the shorter sequence's estimate, in observations.
BACKOFF = 4.0
#: Characters handled at once.
PIECE = 4_000_000
#: Ids of up to so many target documents are sent to every task, so that texts stay where they are.
MOST_SENT = 1_000_000


def _sequences(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cells of the sequences of 1 to ORDER characters that end at each position, whether
    the position is a character, and its text. A gap of ORDER characters precedes a text."""
    gap = "\0" * ORDER
    codes = np.frombuffer((gap + gap.join(texts)).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    lengths = np.array([len(t) + ORDER for t in texts])
    text = np.repeat(np.arange(len(texts)), lengths)
    real = np.arange(len(codes)) - (np.cumsum(lengths) - lengths)[text] >= ORDER
    cells, mixed = np.empty((ORDER, len(codes)), np.int64), np.zeros(len(codes), np.uint64)
    for order in range(ORDER):
        mixed = mixed * np.uint64(0x100000001B3) + np.roll(codes, order) + np.uint64(1)
        spread = (mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - CELL_BITS)
        cells[order] = spread.astype(np.int64) + (order << CELL_BITS)
    return cells, real, text


def _pieces(texts: pd.Series) -> Iterator[slice]:
    """Slices of about PIECE characters, one text at least."""
    ends = texts.str.len().to_numpy().cumsum() if len(texts) else np.empty(0)
    at = 0
    while at < len(texts):
        past = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, past + PIECE)))
        yield slice(at, stop)
        at = stop


def count_sequences(docs: DataFrame, text_col: str, target_col: str) -> np.ndarray:
    """How often each cell occurs in all documents and in those with ``target_col``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((2, ORDER << CELL_BITS), np.int64)
        for batch in batches:
            texts = batch["text"].fillna("")
            for part in _pieces(texts):
                cells, real, text = _sequences(texts.iloc[part].tolist())
                chosen = batch["target"].iloc[part].to_numpy(bool)[text]
                counts[0] += np.bincount(cells[:, real].ravel(), minlength=counts.shape[1])
                counts[1] += np.bincount(cells[:, real & chosen].ravel(), minlength=counts.shape[1])
        seen = np.flatnonzero(counts[0])
        for at in range(0, len(seen), 100_000):
            part = seen[at:at + 100_000]
            yield pd.DataFrame({"cell": part, "everywhere": counts[0, part], "target": counts[1, part]})

    rows = docs.select(F.col(text_col).alias("text"), F.coalesce(F.col(target_col), F.lit(False)).alias("target"))
    found = rows.mapInPandas(count, "cell int, everywhere long, target long").groupBy("cell").agg(
        F.sum("everywhere").alias("everywhere"), F.sum("target").alias("target")).toArrow()
    counts = np.zeros((2, ORDER << CELL_BITS), np.int64)
    cells = found["cell"].to_numpy()
    counts[0, cells], counts[1, cells] = found["everywhere"].to_numpy(), found["target"].to_numpy()
    return counts


def matched_models(counts: np.ndarray) -> np.ndarray:
    """The counts of the background and the target, with equal totals."""
    totals = counts[:, : 1 << CELL_BITS].sum(1)
    return np.stack([counts[0] * (totals[1] / max(1, totals[0])), counts[1]], axis=1).astype(np.float32)


def mean_losses(texts: list[str], models: np.ndarray) -> np.ndarray:
    """Mean loss per character in bits under background and target; NaN for empty texts."""
    cells, real, text = _sequences(texts)
    vocabulary = max(1, np.count_nonzero(models[: 1 << CELL_BITS, 0]))
    chance = np.full((len(text), 2), 1 / vocabulary, np.float32)
    context = np.broadcast_to(models[: 1 << CELL_BITS].sum(0), chance.shape)
    for order in range(ORDER):
        counted = models[cells[order]]
        chance = (counted + BACKOFF * chance) / (np.maximum(context, counted) + BACKOFF)
        context = np.roll(counted, 1, axis=0)
    sums = [np.bincount(text[real], -np.log2(chance[real, k]), len(texts)) for k in (0, 1)]
    with np.errstate(invalid="ignore", divide="ignore"):
        return np.stack(sums, axis=1) / np.bincount(text[real], minlength=len(texts))[:, None]


def score_documents(docs: DataFrame, in_target: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row of ``docs``: its id, ``n_chars``, ``background_loss`` and ``target_loss``
    (bits per character) and ``score``, target less background. ``in_target`` holds the ids
    of the documents that the target model is counted on.

    A null or empty text has 0 characters and null losses. Without target documents both
    models know nothing and every score is 0. Null and repeated ids are scored like others;
    a null id is in no target. Other columns are ignored, whatever their names."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    chosen = in_target.select(F.col(id_col).alias("id")).where("id is not null").distinct().withColumn("chosen", F.lit(True))
    marked = rows.join(sent_if_small(chosen, MOST_SENT), "id", "left")
    models = matched_models(count_sequences(marked, "text", "chosen"))
    shared = docs.sparkSession.sparkContext.broadcast(models)

    @F.pandas_udf("background double, target double")
    def losses(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            texts = texts.fillna("")
            found = [mean_losses(texts.iloc[part].tolist(), shared.value) for part in _pieces(texts)]
            yield pd.DataFrame(np.concatenate(found) if found else np.empty((0, 2)), columns=["background", "target"])

    def known(name: str) -> Column:
        return F.when(~F.isnan(f"loss.{name}"), F.col(f"loss.{name}"))

    return rows.withColumn("loss", losses("text")).select(
        F.col("id").alias(id_col), F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"),
        known("background").alias("background_loss"), known("target").alias("target_loss"),
        (known("target") - known("background")).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much every document resembles those labelled as good."""
    good = read_table(spark, folder, "labels").where(F.col("quality") == 1)
    return score_documents(read_table(spark, folder, "documents"), good)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
