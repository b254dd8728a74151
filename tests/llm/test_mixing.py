"""Quotas of a mix for corpora of any size."""

import pytest
from pyspark.sql import functions as F

from snapdiff.llm import mixing


@pytest.mark.parametrize("large", [10**4, 10**10])
def test_small_sources_keep_their_words(spark, large):
    sizes = [("a", large), ("b", large), (None, 20), *[(f"s{k:03}", 7 + k) for k in range(200)]]
    total = sum(s for _, s in sizes)
    targets = mixing.source_targets(spark.createDataFrame(sizes, "source string, source_size long"))
    rows = mixing.word_quotas(targets, total).collect()
    assert sum(r["quota"] for r in rows) == total
    assert all(abs(r["quota"] - r["target"]) <= 1 for r in rows)


def test_quotas_are_those_of_the_highest_quotients(spark):
    targets = [("a", 10.5), ("b", 6.5), ("c", 2.5), ("d", 0.5), ("e", 0.0)]
    quotients = sorted(((-t / (2 * k + 1), s) for s, t in targets for k in range(20) if t), key=lambda q: q)[:20]
    rows = mixing.word_quotas(spark.createDataFrame(targets, "source string, target double"), 20).select("source", F.col("quota")).collect()
    assert dict(map(tuple, rows)) == {s: sum(q[1] == s for q in quotients) for s, _ in targets}


def test_documents_are_taken_as_often_as_the_mix_says(spark):
    """Also where ids are null or repeat, with the same text or another."""
    rows = [(None if k % 3 == 0 else k % 7, f"word {k % 5} " * (1 + k % 4), "abc"[k % 3] if k % 11 else None, k) for k in range(90)]
    docs = spark.createDataFrame(rows + rows[:9], "doc_id long, text string, source string, place int")
    due = mixing.mix(docs).groupBy("doc_id", "source", "size").agg(F.sum("copies").alias("n")).where("n > 0").collect()
    taken = mixing.mixed_documents(docs)
    assert taken.columns == docs.columns
    sizes = taken.withColumn("size", F.regexp_count("text", F.lit(mixing.WORD)).cast("long"))
    found = sizes.groupBy("doc_id", "source", "size").agg(F.count("*").alias("n")).collect()
    assert sorted(map(str, found)) == sorted(map(str, due))
