"""Byte-pair encoding and decoding of whole texts with a published vocabulary.

An encoding by ranked merges has a property that makes it incremental: a sequence of
tokens is the encoding of its text exactly when every two neighbours are the encoding of
theirs. So the encoding of a prefix is known by its last token and where that starts,
and a longer prefix only needs the one token that ends it and fits the state it meets.

The distinct words of a batch of texts are inserted into a trie in sorted order and
walked depth first: the states along the current path are kept, so a prefix shared by
many words is encoded once. Texts are then put together from their words' encodings.
There is no shuffle; memory is bounded by the batch and by ``MEMO`` remembered words.
"""

from __future__ import annotations

import json
import os
import sys
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapdiff.session import read_table

VOCABULARY = "word_bpe_49k.json"
#: Encoded parts of texts that a worker remembers, up to twice as many.
MEMO = 250_000
#: Texts handled at once.
TEXTS = 500


def byte_alphabet() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies: printable
    Latin-1 characters stand for themselves, the other bytes for characters from 256 on."""
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class WordEncoder:
    """Encodes words with a vocabulary file of the ``tokenizers`` library that holds a BPE
    model with a word-end suffix, byte-level symbols and a split into words by pattern."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(self.pairs)}
        self.made = {a + b: rank for rank, (a, b) in enumerate(self.pairs)}
        self.endings = {t[k:] for t in self.ids for k in range(len(t.removesuffix(self.suffix)))}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.splits = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.letters = byte_alphabet()
        self.fits: dict[tuple[str, str], bool] = {}
        self.recent: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}

    def follows(self, left: str, right: str) -> bool:
        """Whether ``right`` may stand after ``left`` in an encoding. The merges that made the
        two are undone, latest first; one that joins what then meets at the border would
        have come before, unless it ranks behind what has been undone."""
        known = self.fits.get((left, right))
        if known is None:
            a, b, limit, known = left, right, len(self.ranks), True
            while known and limit >= 0:
                known = self.ranks.get((a, b), limit) >= limit
                made_a, made_b = self.made.get(a, -1), self.made.get(b, -1)
                if made_a > made_b:
                    limit, a = made_a, self.pairs[made_a][1]
                else:  # of equal merges the left one comes first
                    limit, b = (made_b + 1, self.pairs[made_b][0]) if made_b >= 0 else (-1, b)
            self.fits[left, right] = known
        return known

    def last_token(self, symbols: str, states: list[str]) -> str:
        """The token that ends the encoding of ``symbols``, given the last tokens of all
        shorter prefixes. Longer and longer ends are tried while some token has them."""
        size = len(symbols) - len(self.suffix) if symbols.endswith(self.suffix) else len(symbols)
        for start in range(size - 1, -1, -1):
            token = symbols[start:]
            if token not in self.endings:
                break
            if token in self.ids and (start == 0 or self.follows(states[start], token)):
                return token
        raise ValueError(f"the vocabulary cannot spell {symbols!r}")

    def learn(self, words: Iterable[str]) -> dict[str, tuple[int, ...]]:
        """The encodings of distinct words, by a depth-first walk of their trie."""
        spelled = sorted(("".join(self.letters[b] for b in w.encode("utf-8", "surrogatepass")), w) for w in words)
        found, states, before = {}, [""], ""  # states[k]: last token of the first k symbols on the path
        for symbols, word in spelled:
            shared, most = 0, min(len(before), len(symbols))
            while shared < most and before[shared] == symbols[shared]:
                shared += 1
            del states[shared + 1:]
            for end in range(len(states), len(symbols)):
                states.append(self.last_token(symbols[:end], states))
            before = symbols[: len(states) - 1]
            token = self.last_token(symbols + self.suffix, states)
            tokens, end = [self.ids[token]], len(symbols) + len(self.suffix) - len(token)
            while end:
                tokens.append(self.ids[states[end]])
                end -= len(states[end])
            found[word] = tuple(reversed(tokens))
        return found

    def pieces(self, text: str) -> list[str]:
        """The words of a text in order; special tokens in it stay whole."""
        found, at = [], 0
        for m in [*self.splits.finditer(text), None]:
            part = text[at:m.start() if m else len(text)]
            if not part.isascii():
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ")  # no final form when lower-casing
            found += self.words.findall(part.lower())
            if m:
                found.append(m[0])
                at = m.end()
        return found

    def encode(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """Token ids of every text. No word crosses a blank or a line end, so what stands
        between them is encoded once and remembered; of more than ``MEMO`` such parts, those
        not met again since the last ``MEMO`` are forgotten."""
        split = [t.replace("\n", " ").split(" ") if t else [] for t in texts]
        if len(self.recent) > MEMO:
            self.older, self.recent = self.recent, {}
        parts = {p for text in split for p in text if p not in self.recent}
        self.recent.update({p: self.older[p] for p in parts if p in self.older})
        parts = {p: self.pieces(p) for p in parts if p not in self.recent}
        words = self.learn({w for found in parts.values() for w in found if w not in self.special})
        words.update({s: (i,) for s, i in self.special.items()})
        self.recent.update({p: tuple(i for w in found for i in words[w]) for p, found in parts.items()})
        return [np.fromiter(chain.from_iterable(map(self.recent.__getitem__, text)), np.int32) for text in split]


def token_names(definition: str) -> np.ndarray:
    """The string of every token id, special tokens included."""
    spec = json.loads(definition)
    names = {**spec["model"]["vocab"], **{t["content"]: t["id"] for t in spec["added_tokens"]}}
    table = np.full(max(names.values()) + 1, "", dtype=object)
    table[list(names.values())] = list(names)
    return table


def _with_column(df: DataFrame, name: str, kind: T.DataType, source: str,
                 prepare: Callable[[], Callable[[pa.Array], pa.Array]]) -> DataFrame:
    """``df`` with column ``name`` computed from ``source``, ``TEXTS`` rows at a time.
    ``prepare`` gives each task the function that does it."""
    df = df.drop(name)

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in batches:
            at = batch.schema.get_field_index(source)
            for start in range(0, batch.num_rows, TEXTS):
                part = batch.slice(start, TEXTS)
                yield pa.RecordBatch.from_arrays([*part.columns, compute(part.column(at))], [*batch.schema.names, name])

    return df.mapInArrow(extend, T.StructType([*df.schema, T.StructField(name, kind)]))


def encode_texts(docs: DataFrame, vocabulary: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each whole text in ``ids_col`` (array of int). A null
    or empty text has no tokens. ``vocabulary`` is the content of the vocabulary file.
    Another column named like ``ids_col`` is replaced; the others stay as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def prepare() -> Callable[[pa.Array], pa.Array]:
        encoder = WordEncoder(shared.value)

        def ids(texts: pa.Array) -> pa.Array:
            encoded = encoder.encode(texts.to_pylist())
            ends = np.cumsum([0, *map(len, encoded)]).astype(np.int32)
            return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(encoded), pa.int32()))

        return ids

    return _with_column(docs, ids_col, T.ArrayType(T.IntegerType()), text_col, prepare)


def decode_tokens(tokens: DataFrame, vocabulary: str, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """``tokens`` with the text that each array of ids stands for in ``text_col``: the tokens'
    strings with blanks between them, as the vocabulary defines no other decoder. Null or no
    ids give an empty text."""
    shared = tokens.sparkSession.sparkContext.broadcast(token_names(vocabulary))

    def text(arrays: pa.Array) -> pa.Array:
        return pa.array([" ".join(shared.value[ids.values.to_numpy()]) if ids.is_valid and len(ids) else "" for ids in arrays],
                        pa.string())

    return _with_column(tokens, text_col, T.StringType(), ids_col, lambda: text)


def load_vocabulary(folder: str | None = None) -> str:
    """The word-level vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def token_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document and decode it again; per document the number of tokens and
    SHA-256 digests of the ids and of the decoded text."""
    vocabulary = load_vocabulary(tokenizer_dir)
    encoded = encode_texts(read_table(spark, folder, "documents").select("doc_id", "text"), vocabulary)
    decoded = decode_tokens(encoded.select("doc_id", "token_ids"), vocabulary)
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("token_ids", " ").cast("binary"), 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
