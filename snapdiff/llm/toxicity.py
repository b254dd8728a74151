"""Toxicity scores for whole texts from a convolutional classifier trained on labels.

The classifier (:mod:`snapdiff.llm.text_cnn`) learns from every labelled text. In each of a
few rounds all tasks train on their own texts from common weights, and the means of their
weights are the common ones of the next round. Three quarters of the texts set the weights,
the others the thresholds. Only weights and counts reach the Spark driver, a few megabytes
whatever the corpus. The only input of a score is the text; the threshold for the language
follows from the text's own function words.
"""

from __future__ import annotations

import math
import pickle
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.llm.storage import stored
from snapdiff.llm.text_cnn import TextClassifier, Words, thresholds, train
from snapdiff.session import read_table

#: Texts that one task learns from in a round, about.
TEXTS_PER_TASK = 8_000
ROUNDS = 2
#: Weights that are added up at once.
SLICE = 1 << 14
#: One in so many labelled documents is held out.
FOLDS = 5
#: Texts scored at once.
TEXTS = 250


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0


def labelled_texts(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str) -> DataFrame:
    """``id``, ``text`` and ``label`` of the documents that have a label and are not held out.
    ``weighs`` marks those that set weights. Of repeated labels the highest counts. The join
    deals documents by a hash of the id, so that every task gets a mixture of them."""
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where(
        F.col("id").isNotNull() & F.col("label").isin(0, 1) & ~held_out(F.col("id"))).groupBy("id").agg(F.max("label").alias("label"))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).where(~held_out(F.col("id")))
    joined = texts.join(known.hint("merge"), "id").sortWithinPartitions("id", "text")
    return joined.withColumn("weighs", F.pmod(F.xxhash64("id"), F.lit(4)) > 0)


def next_weights(model: TextClassifier, examples: DataFrame, positive_share: float) -> None:
    """One round: every partition of ``examples`` trains from the weights of ``model``, which
    then gets the means."""
    shared = examples.sparkSession.sparkContext.broadcast(cloudpickle.dumps(model))

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for turn, rows in enumerate(batches):
            learned = train(rows["text"].tolist(), rows["label"].to_numpy(), positive_share, pickle.loads(shared.value)).sums()
            slices = [learned[at:at + SLICE].tobytes() for at in range(0, len(learned), SLICE)]
            yield pd.DataFrame({"task": TaskContext.get().partitionId(), "turn": turn, "slice": range(len(slices)), "sums": slices})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        ordered = rows.sort_values(["task", "turn"])
        total = sum(np.frombuffer(s, np.float32).astype(float) for s in ordered["sums"])
        return pd.DataFrame({"slice": ordered["slice"].iloc[:1], "sums": [total.astype(np.float32).tobytes()]})

    learned = examples.mapInPandas(learn, "task int, turn int, slice int, sums binary")
    added = learned.groupBy("slice").applyInPandas(add, "slice int, sums binary").collect()
    model.take(np.frombuffer(b"".join(r["sums"] for r in sorted(added)), np.float32))


def fitted_thresholds(model: TextClassifier, examples: DataFrame, positive_share: float) -> np.ndarray:
    """The thresholds of the languages from counts of all ``examples`` by language, label and
    logit (in hundredths)."""
    shared = examples.sparkSession.sparkContext.broadcast(cloudpickle.dumps(model))

    @F.pandas_udf("language int, logit double")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        classifier = pickle.loads(shared.value)
        for texts in batches:
            said = np.empty((len(texts), 2))
            for at in range(0, len(texts), TEXTS):
                words = Words(texts.iloc[at:at + TEXTS].tolist())
                said[at:at + TEXTS] = np.stack([words.languages(), np.clip(classifier.logits(words), -30, 30)], 1)
            yield pd.DataFrame({"language": said[:, 0].astype("int32"), "logit": said[:, 1]})

    judged = examples.select("label", judge("text").alias("said"))
    counts = judged.groupBy("label", "said.language", F.round("said.logit", 2).alias("logit")).count().toPandas()
    if counts.empty:
        return model.thresholds
    return thresholds(*(counts[c].to_numpy() for c in ("logit", "label", "language", "count")), positive_share)


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic") -> TextClassifier:
    """Train on all documents that ``labels`` (id, 0 or 1) covers and that are not held out.
    Rows without id or label are left out. Without examples of both labels every text gets the
    score of the one there is (of 0 if there is none)."""
    examples = stored(labelled_texts(docs, labels, id_col, text_col, label_col))
    totals = {(r["label"], r["weighs"]): r["count"] for r in examples.groupBy("label", "weighs").count().collect()}
    share = sum(n for (label, _), n in totals.items() if label) / max(1, sum(totals.values()))
    weighing = [totals.get((label, True), 0) for label in (0, 1)]
    if not all(weighing):
        return train([], np.array([], int), share)
    model, tasks = TextClassifier.untrained(), math.ceil(sum(weighing) / TEXTS_PER_TASK)
    for _ in range(ROUNDS):
        next_weights(model, examples.where("weighs").select("text", "label").coalesce(tasks), share)
    model.thresholds = fitted_thresholds(model, examples.where("NOT weighs"), share)
    return model


def toxicity(model: TextClassifier, text: Column, docs: DataFrame) -> Column:
    """The score of every whole text as a column, for use on ``docs``. Null and empty
    texts get the score of a text without words. The model travels with its own code, so
    workers need not have this package."""
    shared = docs.sparkSession.sparkContext.broadcast(cloudpickle.dumps(model))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        classifier = pickle.loads(shared.value)
        for texts in batches:
            parts = [classifier.scores(texts.iloc[at:at + TEXTS].tolist()) for at in range(0, len(texts), TEXTS)]
            yield pd.Series(np.concatenate(parts) if parts else [], dtype="float64")

    return score(text)


def without_toxic(docs: DataFrame, model: TextClassifier, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores below 0.5."""
    return docs.where(toxicity(model, F.col(text_col), docs) < 0.5)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of all documents."""
    docs = read_table(spark, folder, "documents")
    model = fit(docs, read_table(spark, folder, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         toxicity(model, F.col("text"), docs).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
