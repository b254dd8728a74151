"""One document for each group of near-duplicates."""

from snapdiff.llm import simhash


def test_different_texts_under_one_id_stay(spark):
    first, second = (" ".join(f"{w}{k}" for k in range(50)) for w in "ab")
    rows = [(1, first), (1, second), (1, second), (2, first), (None, first)]
    left = simhash.one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, left), key=str) == sorted([(1, first), (1, second), (None, first)], key=str)
