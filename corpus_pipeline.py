"""Prepare a corpus for training: from raw documents to token ids.

Every stage takes ``(spark, docs, folder of tables)`` and returns a DataFrame that is
written before the next stage reads it. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.llm.bpe import encode_texts, load_vocabulary
from snapdiff.llm.line_dedup import without_repeated_lines
from snapdiff.llm.mixing import mixed_documents
from snapdiff.llm.simhash import one_per_group
from snapdiff.llm.storage import stored
from snapdiff.llm.toxicity import fit, without_toxic
from snapdiff.session import read_table


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that a classifier trained on the folder's labels calls toxic."""
    model = fit(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return without_toxic(docs, model)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep each line of the corpus, small changes aside, only where it comes first."""
    return without_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return one_per_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take every source's documents as often as its target weight asks."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as token ids."""
    encoded = encode_texts(docs, load_vocabulary())
    return encoded.select("doc_id", "lang", "source", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("reject toxic documents", reject_toxic),
    ("drop repeated lines", drop_repeated_lines),
    ("drop near-duplicates", drop_near_duplicates),
    ("mix sources", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in turn over the documents of a folder of tables."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
