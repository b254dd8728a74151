"""Phrase mining on small tables made up for the test, against direct versions."""

import re
from collections import Counter, defaultdict

import numpy as np

from snapdiff.llm import phrases


def plain_collocations(rows, threshold, most):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[k:k + n]) for n in range(1, 6) for k in range(len(words) - n + 1))
    result = []
    for lang, found in counts.items():
        often = {p: n for p, n in found.items() if n >= threshold and len(p) > 1}
        covered = {p[i:j] for p, n in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                   if j - i < len(p) and n >= found[p[i:j]]}
        ranked = []
        for p, a in often.items():
            cuts = [(1000 * a * totals[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            if p not in covered:
                ranked.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:most], 1):
            result.append((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return sorted(result)


def test_collocations_equal_a_direct_count(spark, monkeypatch):
    monkeypatch.setattr(phrases, "TEXT", 2_000)
    monkeypatch.setattr(phrases, "PARTITION", 4_000)
    monkeypatch.setattr(phrases, "BUFFER", 50)
    monkeypatch.setattr(phrases, "HELD", 70)
    rng = np.random.default_rng(4)
    words = [*"abcdefg", "New", "york", "É", "日本", "x\x1cy"]
    texts = ["".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n"]) for w in rng.choice(words, rng.integers(0, 60), p=np.arange(12, 0, -1) / 78))
             for _ in range(900)]
    rows = [("en" if k % 3 else ("und", None, "fr")[k // 3 % 3], t) for k, t in enumerate(texts)]
    rows += [("en", None), (None, ""), ("en", "to be or not to be " * 400), ("en", "new york " * 30), ("de", "rare words only")]
    docs = spark.createDataFrame([(*r, 1, "clash") for r in rows], "lang string, text string, n int, phrase string").repartition(5)
    for most in (7, 5000):
        got = sorted(tuple(r) for r in phrases.collocations(docs, threshold=20, most=most).collect())
        assert got == plain_collocations(rows, 20, most)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_summaries_never_lose_a_frequent_key():
    rng = np.random.default_rng(6)
    keys = np.minimum(rng.zipf(1.2, 200_000), 2**31).astype(np.uint32)
    total = Counter(keys.tolist())
    threshold = 100
    summary = phrases.Summary(len(keys) // threshold + 1, threshold)
    for part in np.array_split(keys, 50):
        one = phrases.Summary(300, threshold // 100)
        one.add(*np.unique(part, return_counts=True))
        summary.add(*one.condense(), one.lowered)
        summary.condense()
    kept, counts = summary.condense()
    assert summary.lowered < threshold
    assert len(kept) <= summary.capacity
    found = dict(zip(kept.tolist(), counts.tolist()))
    for key, n in total.items():
        assert n - summary.lowered <= found.get(key, 0) <= n
