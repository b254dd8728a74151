"""The text operators on small tables made up for the test, against direct versions."""

import hashlib
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from snapdiff.llm import bpe, lm_scoring, mixing, sharding, simhash, surrogates, text_cnn, toxicity
from snapdiff.llm.components import connected_components

ODD = [None, "", "  \n ", "one", "word " * 4000, "Ünï 日本語 text\n\nmore", "a b c d e", "A B C D E", "a b c d e"]
SCHEMA = "doc_id long, text string, id string, source string, n_replaced int"


def table(spark, texts):
    rows = [(None if k == 3 else k, t, "clash", f"s{k % 3}" if k % 4 else None, 7) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    votes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in votes) > len(votes))


def test_fingerprint_groups(spark):
    base = [f"w{k}" for k in range(400)]
    texts = [*ODD, *[" ".join(base[:k] + ["new"] + base[k + 1:]) for k in range(0, 400, 10)], " ".join(base)]
    rows = [(k, t) for k, t in enumerate(texts)]
    got = {r[0]: (r[1], r[2]) for r in simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    parent = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(prints):
            parent[a] = min(parent[b] for b, y in enumerate(prints) if (x ^ y).bit_count() <= 4)
            parent[a] = parent[parent[a]]
    assert got == {k: (f"{p:016x}", parent[k]) for k, p in enumerate(prints)}


def test_trie_walk_finds_all_pairs_also_in_chunks(spark):
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 2**63, 20)
    values = np.unique([int(c) ^ sum(1 << int(b) for b in rng.integers(0, 63, k)) for c in centres for k in range(6) for _ in range(5)])
    df = spark.createDataFrame([(k, int(v)) for k, v in enumerate(values)], "id long, bits long")
    def groups(cell):
        return {r["node"]: r["component"] for r in connected_components(simhash.close_links(df, cell=cell)).collect()}

    expected = list(range(len(values)))
    near = [[b for b, y in enumerate(values) if (int(x) ^ int(y)).bit_count() <= 4] for x in values]
    for _ in values:
        expected = [min(expected[b] for b in n) for n in near]
    assert groups(1_000_000) == groups(7) == {k: c for k, c in enumerate(expected) if k != c}


def test_encoding_equals_the_library(spark):
    texts = [*ODD, "It's ΣΑΣ é <|endoftext|>x", "x" * 500, "12 ½ 🙂🙂 '''s don't"]
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    vocabulary = bpe.load_vocabulary()
    df = bpe.decode_tokens(bpe.encode_texts(table(spark, texts), vocabulary), vocabulary)
    for row in df.where("doc_id is not null").collect():
        ids = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["token_ids"] == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_shards_are_level_and_keep_equal_texts_together(spark):
    texts = [*ODD, *[f"text {k} " * (k % 50) for k in range(600)], *["copy " * 30] * 40]
    rows = sharding.deal_by_bytes(table(spark, texts), shards=4).collect()
    assert len(rows) == len(texts)
    shards, slots, by_text = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in rows:
        shards[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        text = texts[3 if r["doc_id"] is None else r["doc_id"]] or ""
        assert (r["size"], r["text_crc32"]) == (len(text.encode()) + 8, zlib.crc32(text.encode()))
        by_text[text].add(r["shard"])
    assert all(len(s) == 1 for s in by_text.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(shards.values()) - min(shards.values()) < 0.01 * sum(shards.values())


def test_mix_comes_near_its_targets(spark):
    texts = [*ODD, *["w " * (k % 40) for k in range(500)]]
    rows = mixing.mix(table(spark, texts)).collect()
    taken, target = defaultdict(int), {}
    for r in rows:
        assert 0 <= r["taken"] <= 3 * r["size"] and r["size"] == len((texts[3 if r["doc_id"] is None else r["doc_id"]] or "").split())
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    total = sum(r["size"] for r in rows)
    assert sum(target.values()) == pytest.approx(total)
    assert all(abs(taken[s] - t) <= 2 for s, t in target.items())
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mixing.mix(table(spark, texts).repartition(5)).collect()), key=str)


def test_surrogates_keep_kind_format_and_identity(spark):
    # All personal data below is made up for the test.
    text = ("Mail BOB@X.ORG or bob@x.org, +1 (202) 555-1015, 4111-1111-1111-1111, 4111111111111111, 10.1.2.3, "
            "Frau Miller, Herr Miller, password=abc123 v1.2.3.4.5")
    new = surrogates.replace_personal_data(table(spark, [text, None, "", text]), "key").orderBy("doc_id").collect()
    by_id = {r["doc_id"]: r for r in new}
    words = by_id[0]["text"].split()
    assert by_id[None]["text"] == by_id[0]["text"] and by_id[1]["text"] is None and by_id[2]["text"] == ""
    assert by_id[0]["n_replaced"] == 9 and by_id[1]["n_replaced"] == 0
    assert words[1].lower() == words[3].rstrip(",") != "bob@x.org" and words[1].isupper()
    assert words[7].replace("-", "") == words[8] and sum(
        int(d) if k % 2 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(words[8].rstrip(","))) % 10 == 0
    assert words[-1] == "v1.2.3.4.5" and "abc123" not in by_id[0]["text"]


def test_colliding_surrogates_are_drawn_again(spark):
    known = spark.createDataFrame([("woman", f"Name{k}") for k in range(800)], "kind string, entity string")
    drawn = [r["surrogate"] for r in surrogates.distinct_surrogates(known, "key").collect()]
    assert len(set(drawn)) == len(drawn) == 800


def test_scores_prefer_texts_like_the_target(spark):
    texts = [*ODD, *["abab " * 20] * 10, *["xyz xyz " * 20] * 10]
    target = spark.createDataFrame([(k,) for k in range(9, 15)], "doc_id long")
    rows = {r["doc_id"]: r for r in lm_scoring.score_documents(table(spark, texts), target).collect()}
    assert rows[0]["score"] is None and rows[1]["n_chars"] == 0
    assert max(rows[k]["score"] for k in range(9, 19)) < 0 < min(rows[k]["score"] for k in range(19, 29))


def test_toxicity_is_learned(spark):
    rng = np.random.default_rng(0)
    texts = [" ".join(rng.choice(["the", "cat", "sat", "on", "of", "mat"], 30)) for _ in range(400)]
    texts = [t + " beastly" if k % 4 == 0 else t for k, t in enumerate(texts)]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate([*texts, None, ""])], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(400)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    rows = docs.select("doc_id", toxicity.toxicity(model, F.col("text"), docs).alias("score")).collect()
    assert np.mean([(r["score"] >= 0.5) == (r["doc_id"] % 4 == 0) for r in rows if r["doc_id"] < 400]) > 0.97
    assert toxicity.fit(docs, labels.limit(0)).scores(["any"])[0] < 0.5
    assert len(text_cnn.train(["a"], np.array([1]), 1.0).scores([None, ""])) == 2


def test_every_labelled_text_is_learned_from(spark, monkeypatch):
    """Made-up texts, more than one task learns from."""
    monkeypatch.setattr(toxicity, "TEXTS_PER_TASK", 2000)
    docs = spark.range(9000).selectExpr("id AS doc_id", "concat('the cat sat on a mat ', id % 90, if(id % 3 = 0, ' beastly', '')) AS text")
    labels = docs.selectExpr("doc_id", "int(doc_id % 3 = 0) AS toxic")
    model = toxicity.fit(docs, labels)
    assert model.texts == toxicity.labelled_texts(docs, labels, "doc_id", "text", "toxic").where("weighs").count() > 5000
    assert model.seen[text_cnn.word_rows("cat")[0]] == model.texts
    wrong = docs.where((toxicity.toxicity(model, F.col("text"), docs) >= 0.5) != (F.col("doc_id") % 3 == 0))
    assert wrong.count() == 0
    assert (toxicity.fit(docs, labels).embeddings == model.embeddings).all()


def test_digests_of_documents(spark, tmp_path):
    table(spark, ["A cat", None]).write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r["doc_id"]: r for r in bpe.token_digests(spark, str(tmp_path)).collect()}
    assert rows[1]["n_tokens"] == 0 and rows[1]["ids_sha256"] == rows[1]["decoded_sha256"] == hashlib.sha256(b"").hexdigest()
    assert rows[0]["decoded_sha256"] == hashlib.sha256(b"a</w> cat</w>").hexdigest()


def test_texts_stay_where_they_are_when_few_documents_are_targets(spark, monkeypatch):
    marked, count = [], lm_scoring.count_sequences
    monkeypatch.setattr(lm_scoring, "count_sequences", lambda docs, *rest: marked.append(docs) or count(docs, *rest))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        docs = table(spark, ["one text", "another text", None])
        assert lm_scoring.score_documents(docs, docs.limit(1)).count() == 3
        plan = marked[0]._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
