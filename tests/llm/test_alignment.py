"""Token alignment on small tables made up for the test, against a direct version."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from snapdiff.llm import token_alignment as alignment
from snapdiff.llm.bpe import byte_alphabet

TEXTS = [None, "", " ", "one", "  two  blanks \n and\n lines\t x ", "word " * 3000, "Ünï 日本語 text 🙂🙂🙂 ½ ﬁ é", "a▁b", "<|endoftext|> </s> <unk>",
         "x" * 3000, "-" * 200 + "=" * 77, "it's 12345,678.90 don't", "plain words", "plain words", "\r\n;\r a  b  c", "日本" * 400]


@pytest.fixture(scope="module")
def libraries():
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, alignment.BYTE_LEVEL))
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(model_file=os.path.join(folder, alignment.PIECES))


def plain_groups(text, a, b):
    """The groups as lists of ids, from encodings of the whole text."""
    letters = {c: k for k, c in enumerate(byte_alphabet())}
    ours = a.encode(" " + text, add_special_tokens=False).ids if text else []
    theirs = b.encode(text) if text else []
    ours_bytes = [bytes(letters[c] for c in a.id_to_token(k)) for k in ours]
    theirs_bytes = [bytes([int(b.id_to_piece(k)[3:5], 16)]) if b.is_byte(k) else b.id_to_piece(k).replace("▁", " ").encode() for k in theirs]
    if not text or b"".join(ours_bytes) != (" " + text).encode() or b"".join(theirs_bytes) != (" " + text).encode():
        return []
    ends = [np.cumsum([len(x) for x in side]).tolist() for side in (ours_bytes, theirs_bytes)]
    groups, starts = [], [0, 0]
    for cut in sorted(set(ends[0]) & set(ends[1])):
        stops = [side.index(cut) + 1 for side in ends]
        groups.append((ours[starts[0]:stops[0]], theirs[starts[1]:stops[1]]))
        starts = stops
    return groups


def test_alignment_equals_a_direct_version(spark, libraries, monkeypatch):
    rng = np.random.default_rng(2)
    alphabet = [*"ab é\n .,'1-", "the", " a", "日"]
    texts = [*TEXTS, *["".join(rng.choice(alphabet, rng.integers(1, 80))) for _ in range(150)]]
    monkeypatch.setattr(alignment, "CHARACTERS", 4000)
    monkeypatch.setattr(alignment, "RUN", 7)
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "doc_id long, text string, chunk string").repartition(3)
    groups = [plain_groups(t, *libraries) for t in texts]
    links = [Counter((x, y) for ours, theirs in g for x in ours for y in theirs) for g in groups]
    common = Counter(pair for found in links for pair in found)
    most = defaultdict(int)
    for (x, _), n in common.items():
        most[x] = max(most[x], n)
    rows = {r["doc_id"]: r for r in alignment.link_strength(docs).collect()}
    assert len(rows) == len(texts)
    for k, (g, found) in enumerate(zip(groups, links)):
        spelled = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in g)
        assert rows[k].asDict() == {
            "doc_id": k, "n_a": sum(len(x) for x, _ in g), "n_b": sum(len(y) for _, y in g), "n_groups": len(g),
            "n_links": sum(found.values()), "n_best": sum(m for (x, y), m in found.items() if common[x, y] == most[x]),
            "count_sum": sum(m * common[pair] for pair, m in found.items()),
            "groups_sha256": hashlib.sha256(spelled.encode()).hexdigest() if g else ""}, texts[k]
    for r in alignment.aligned_tokens(docs).collect():
        g = groups[r["doc_id"]]
        assert r["a_ids"] == [i for x, _ in g for i in x] and r["b_ids"] == [i for _, y in g for i in y]
        assert r["a_cuts"] == np.cumsum([len(x) for x, _ in g]).tolist() and r["b_cuts"] == np.cumsum([len(y) for _, y in g]).tolist()


def test_alignment_without_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.link_strength(docs).count() == alignment.aligned_tokens(docs).count() == 0
    assert alignment.link_strength(spark.createDataFrame([(None, None)], "doc_id long, text string")).first()["n_links"] == 0


def test_no_stored_row_holds_more_than_a_document(spark, monkeypatch):
    """Rows that grow with the number of documents would fill the memory of a task."""
    kept = []
    monkeypatch.setattr(alignment, "stored", lambda table, keep=alignment.stored: kept.append(keep(table)) or kept[-1])
    docs = spark.createDataFrame([(k, f"text {k} of many") for k in range(300)], "doc_id long, text string").repartition(2)
    assert alignment.link_strength(docs).count() == 300
    assert kept[0].count() == 300
    assert "collect_list" not in alignment.link_strength(docs)._jdf.queryExecution().toString()
