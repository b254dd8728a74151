"""Quality rules on small tables made up for the test, against direct versions."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from snapdiff.llm import quality_rules as rules

ODD = [None, "", " \n\t ", "one", "a b c d e a b c d e", "x " * 3000, "same line\nsame line\n\nother\nsame line ", "Ünï 日本 #|<> $5",
       "a b c d e f a b c d e f g h", "a a a a a a", "a\x1cb c"]


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(5)}
    lines = text.split("\n")
    same = sum(bool(re.search(r"[^\x20\x09-\x0D]", x)) and x in lines[:k] for k, x in enumerate(lines))
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), same, len(repeated)


def test_measures_equal_a_direct_count():
    rng = np.random.default_rng(3)
    texts = [*ODD, *[" ".join(rng.choice(list("abc"), rng.integers(1, 60))) for _ in range(300)]]
    for text in texts:
        assert rules.measures_of(text) == plain_measures(text)


def test_binomial_tail_equals_the_sum():
    for trials, rate in ((50, 0.1), (400, 0.01), (3000, 0.02)):
        for found in range(int(trials * rate)):
            exact = math.fsum(math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k) for k in range(found + 1))
            assert rules.binomial_tail(found, trials, rate) == pytest.approx(exact, rel=1e-9)


def test_ranges_spare_good_documents_and_need_enough_of_them(spark):
    rng = np.random.default_rng(5)
    rows = [(lang, int(k), float(v)) for lang, n in (("en", 6000), ("fr", 4000), ("rare", 50), (None, 900)) for k, v in enumerate(rng.normal(5, 1, n))]
    good = spark.createDataFrame(rows, "lang string, k int, value double")
    found = {r["lang"]: r for r in rules.certified_ranges(good, {"value": F.col("value")}, "lang", F.col("k") % 2 == 0).collect()}
    assert set(found) == {"en", "fr"}
    fresh = rng.normal(5, 1, 200_000)
    for r in found.values():
        low, high = r["ranges"]["value_low"], r["ranges"]["value_high"]
        assert r["step"] > len(rules.MARGINS)
        assert np.mean((fresh < low) | (fresh > high)) <= rules.MAX_FALSE_REJECTION


def test_verdicts(spark):
    good = [f"plain words of text number {k} that say something new each time" for k in range(2400)]
    bad = [f"*** $$$ plain ### words &&& of ||| junk {k} *** $$$ ###" for k in range(20)]
    texts = [*good, *bad, *ODD]
    docs = spark.createDataFrame([(k, "en", t, "clash") for k, t in enumerate(texts)] + [(None, None, good[0], ""), (0, "en", bad[0], "")],
                                 "doc_id long, lang string, text string, n_words string")
    labels = spark.createDataFrame([(k, 1) for k in range(len(good))] + [(1, None), (None, 1)], "doc_id long, quality int")
    rows = rules.judged_documents(docs, labels).collect()
    assert len(rows) == len(texts) + 2
    once = {r["doc_id"]: r for r in rows if r["doc_id"]}
    assert sum(once[k]["kept"] for k in range(1, len(good))) >= (1 - rules.MAX_FALSE_REJECTION) * len(good) - 1
    assert not any(once[len(good) + k]["kept"] for k in range(len(bad)))
    for k, text in enumerate(ODD, len(good) + len(bad)):
        n = plain_measures(text)
        assert tuple(once[k])[1:6] == n
        assert once[k]["base_failed"] == (n[0] < 10 or 100 * n[4] > 20 * n[0])
    assert [r["kept"] for r in rows if r["doc_id"] is None] == [True]
    assert rules.judged_documents(docs.limit(0), labels.limit(0)).count() == 0
