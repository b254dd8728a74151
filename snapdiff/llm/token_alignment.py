"""Alignment of two tokenizations of the same texts, and how firmly their tokens go together.

Two tokenizers cut a text at different places. Where both cut, a group of tokens ends: the
tokens of one side in it cover the same bytes as those of the other, and every pair of them
is linked. The groups of many documents are found together: one state matrix holds, for
each document, a pointer to its next token on either side; every step moves the pointer
whose token ends first, or both where a group is complete, and finished documents leave the
matrix.

Neither tokenizer forms a token across the border between a character and a blank after it.
So a text is encoded part by part, parts met before are remembered, and long texts enter the
matrix as several runs of parts.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import sys
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, chain, count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapdiff.llm.bpe import byte_alphabet
from snapdiff.llm.storage import stored
from snapdiff.session import read_table

BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: A blank, what follows it, and further blanks that stand behind white space.
PART = re.compile(r" \s*[^ ]*(?:(?<=\s) +[^ ]*)*")
#: How the byte-level tokenizer splits a text before it merges bytes.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: With more parts remembered than this, a worker starts anew.
MEMO = 400_000
#: Parts in one run of a long text.
RUN = 200
#: Characters of text handled at once.
CHARACTERS = 2_000_000
#: Groups with more links are counted by distinct tokens.
WIDE = 64


class PairEncoder:
    """Encodes texts, a blank put before them, with a byte-level tokenizer (A, the content of a
    ``tokenizers`` file, whose vocabulary ``tiktoken`` applies faster; special tokens in a text
    are plain text) and a ``sentencepiece`` model (B, which puts the blank itself)."""

    def __init__(self, byte_level: str, pieces: bytes) -> None:
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        letters = {c: k for k, c in enumerate(byte_alphabet())}
        ranks = {bytes(letters[c] for c in token): k for token, k in json.loads(byte_level)["model"]["vocab"].items()}
        self.a = Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=pieces)
        self.a_bytes = [b""] * (1 + max(ranks.values()))
        for data, k in ranks.items():
            self.a_bytes[k] = data
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(k) else piece.replace("▁", " ").encode()
                        for k, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.widths = [np.fromiter(map(len, spelled), np.int64, len(spelled)) for spelled in (self.a_bytes, self.b_bytes)]
        self.blank = [self.b.piece_to_id("▁")]
        self.forget()

    def forget(self) -> None:
        """Start anew with numbering parts and keeping their tokens."""
        self.numbers: defaultdict[str, int] = defaultdict(count().__next__)
        self.ids = array("i"), array("i")
        self.stops = array("q", [0]), array("q", [0])
        self.spelled = bytearray()

    def encode(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of the parts of all texts in order, and which text each belongs to. A text
        has none if it is null or empty, or if either side's tokens do not spell it."""
        if len(self.numbers) > MEMO:
            self.forget()
        known, split = len(self.numbers), [PART.findall(" " + t) if t else [] for t in texts]
        parts = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(split)), np.int64)
        new = list(islice(self.numbers, known, None))
        ours = [self.a.encode_ordinary(p) for p in new]
        theirs = [b or self.blank for b in self.b.encode([p[1:] for p in new], num_threads=1)] if new else []
        for side, found in enumerate((ours, theirs)):
            self.ids[side].extend(chain.from_iterable(found))
            self.stops[side].extend(accumulate(map(len, found), initial=self.stops[side].pop()))
        for part, a, b in zip(new, ours, theirs):
            same = b"".join([self.a_bytes[k] for k in a]) == part.encode() == b"".join([self.b_bytes[k] for k in b])
            self.spelled.append(same)
        owner = np.repeat(np.arange(len(split)), np.fromiter(map(len, split), np.int64, len(split)))
        wrong = np.bincount(owner[np.frombuffer(bytes(self.spelled), np.bool_)[parts] == 0], minlength=len(split)) > 0
        return parts[~wrong[owner]], owner[~wrong[owner]]

    def tokens(self, side: int, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of the given parts in order, and at which of them each part starts."""
        stops = np.array(self.stops[side])
        size = np.diff(stops)[parts]
        first = np.cumsum(size) - size
        return np.array(self.ids[side])[np.arange(size.sum()) + np.repeat(stops[parts] - first, size)].astype(np.int64), first


@dataclass(frozen=True)
class Groups:
    """The groups of a batch of documents. ``a`` and ``b`` hold the ids of all tokens in order;
    group k has the tokens ``a_start[k]`` to ``a_stop[k]`` and ``b_start[k]`` to ``b_stop[k]``
    and belongs to document ``doc[k]``."""

    a: np.ndarray
    b: np.ndarray
    doc: np.ndarray
    a_start: np.ndarray
    a_stop: np.ndarray
    b_start: np.ndarray
    b_stop: np.ndarray


def merge_in_lockstep(a_ends: np.ndarray, b_ends: np.ndarray, a_first: np.ndarray, b_first: np.ndarray,
                      a_last: np.ndarray) -> np.ndarray:
    """The groups of all runs as columns (first and behind-last token of A, then of B), in
    order. ``a_ends`` and ``b_ends`` are byte offsets at which the tokens end; run k starts at
    the tokens ``a_first[k]`` and ``b_first[k]`` and ends behind ``a_last[k]`` of A, where a
    token of B ends too."""
    # Rows: next token of A and of B, first token of A and of B in the open group, last of A.
    state = np.stack([a_first, b_first, a_first, b_first, a_last])[:, a_first <= a_last]
    closed = [np.empty((4, 0), np.int64)]
    while state.shape[1]:
        a, b = a_ends[state[0]], b_ends[state[1]]
        state[0] += a <= b
        state[1] += b <= a
        cut = np.flatnonzero(a == b)
        if len(cut):
            done = state[:, cut]
            closed.append(done[[2, 0, 3, 1]])
            state[2:4, cut] = done[:2]
            if (done[0] > done[4]).any():
                state = state[:, state[0] <= state[4]]
    groups = np.concatenate(closed, axis=1)
    return groups[:, np.argsort(groups[0])]


def align(encoder: PairEncoder, texts: list[str | None]) -> Groups:
    """Encode a batch of texts on both sides and align the tokens."""
    parts, owner = encoder.encode(texts)
    if not len(parts):
        return Groups(*[np.empty(0, np.int64)] * 7)
    place = np.arange(len(parts)) - np.searchsorted(owner, owner)  # of each part in its text
    starts = np.flatnonzero(place % RUN == 0)
    (a, a_first), (b, b_first) = encoder.tokens(0, parts), encoder.tokens(1, parts)
    firsts = a_first[starts]
    found = merge_in_lockstep(np.cumsum(encoder.widths[0][a]), np.cumsum(encoder.widths[1][b]), firsts, b_first[starts],
                              np.append(firsts[1:], len(a)) - 1)
    return Groups(a, b, owner[starts][np.searchsorted(firsts, found[0], "right") - 1], *found)


def spelled_groups(groups: Groups, docs: int) -> list[str]:
    """Per document its groups as ``a1,a2|b1;a3|b2,b3``: decimal ids of A and B in order."""
    if not len(groups.doc):
        return [""] * docs
    a_size, b_size = groups.a_stop - groups.a_start, groups.b_stop - groups.b_start
    width = 1 + int(max(groups.a.max(), groups.b.max()))
    names = [f"{k}{mark}" for mark in ",|;" for k in range(width)]
    codes = np.empty(len(groups.a) + len(groups.b), np.int64)
    for ids, size, stop, before, mark in ((groups.a, a_size, groups.a_stop, groups.b_start, 1), (groups.b, b_size, groups.b_stop, groups.a_stop, 2)):
        named = ids.copy()
        named[stop - 1] += mark * width  # a group's last id of A is followed by a bar, that of B by a semicolon
        codes[np.arange(len(ids)) + np.repeat(before, size)] = named
    stops = np.cumsum(np.bincount(groups.doc, a_size + b_size, docs).astype(np.int64))
    return ["".join([names[c] for c in part.tolist()])[:-1] for part in np.split(codes, stops[:-1])]


def linked_pairs(groups: Groups, b_size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct linked id pairs of every document: the document, the pair as one number
    (A's id times ``b_size`` plus B's id) and how many links it has there."""
    a_size, b_width = groups.a_stop - groups.a_start, groups.b_stop - groups.b_start
    links = a_size * b_width
    plain = np.flatnonzero(links <= WIDE)
    size, width = links[plain], b_width[plain]
    place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    row, column = np.divmod(place, np.repeat(width, size))
    codes = groups.a[np.repeat(groups.a_start[plain], size) + row] * b_size + groups.b[np.repeat(groups.b_start[plain], size) + column]
    docs, weights = [np.repeat(groups.doc[plain], size)], [np.ones(len(codes), np.int64)]
    pairs = [codes]
    for k in np.flatnonzero(links > WIDE):
        ours, our_count = np.unique(groups.a[groups.a_start[k]:groups.a_stop[k]], return_counts=True)
        theirs, their_count = np.unique(groups.b[groups.b_start[k]:groups.b_stop[k]], return_counts=True)
        pairs.append(np.add.outer(ours * b_size, theirs).ravel())
        weights.append(np.multiply.outer(our_count, their_count).ravel())
        docs.append(np.full(len(pairs[-1]), groups.doc[k]))
    keys = np.concatenate(docs) << 32 | np.concatenate(pairs)
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    counts = np.add.reduceat(np.concatenate(weights)[order], first) if len(first) else first
    return keys[first] >> 32, keys[first] & 0xFFFFFFFF, counts


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[str | None]]]:
    """Ids and texts of the two columns of ``batches``, about ``CHARACTERS`` at a time."""
    for batch in batches:
        ids, texts, start, size = batch.column(0).to_pylist(), batch.column(1).to_pylist(), 0, 0
        for k, text in enumerate(texts, 1):
            size += len(text or "")
            if size >= CHARACTERS or k == len(texts):
                yield ids[start:k], texts[start:k]
                start, size = k, 0


def shared_models(spark: SparkSession, folder: str | None) -> tuple:
    """Both tokenizer files in ``folder`` (by default the one TOKENIZER_DIR names), for the tasks."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_LEVEL), encoding="utf-8") as a, open(os.path.join(folder, PIECES), "rb") as b:
        return spark.sparkContext.broadcast(a.read()), spark.sparkContext.broadcast(b.read())


def aligned_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer_dir: str | None = None) -> DataFrame:
    """Per document the token ids of both sides, ``a_ids`` and ``b_ids``, and its groups:
    ``a_cuts`` and ``b_cuts`` count the tokens of each side up to the end of every group.
    Arrays are empty for null and empty texts and for texts that either side cannot spell.
    Rows with null or repeated ids are aligned like any other."""
    a_model, b_model = shared_models(docs.sparkSession, tokenizer_dir)

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PairEncoder(a_model.value, b_model.value)
        for ids, texts in chunks(batches):
            found = align(encoder, texts)
            rows = np.searchsorted(found.doc, np.arange(len(texts) + 1))
            columns = [[], [], [], []]
            for lo, hi in zip(rows[:-1], rows[1:]):
                for k, (side, start, stop) in enumerate(((found.a, found.a_start, found.a_stop), (found.b, found.b_start, found.b_stop))):
                    at = start[lo] if hi > lo else 0
                    columns[k].append(side[at:stop[hi - 1]] if hi > lo else [])
                    columns[k + 2].append(stop[lo:hi] - at)
            yield pa.RecordBatch.from_arrays([pa.array(ids, arrow_id), *[pa.array(c, pa.list_(pa.int32())) for c in columns]],
                                             ["doc_id", "a_ids", "b_ids", "a_cuts", "b_cuts"])

    kind = docs.schema[id_col].dataType
    arrow_id = _arrow_type(kind)
    names = ("a_ids", "b_ids", "a_cuts", "b_cuts")
    schema = T.StructType([T.StructField("doc_id", kind), *[T.StructField(n, T.ArrayType(T.IntegerType())) for n in names]])
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(tokens, schema)


def _arrow_type(kind: T.DataType) -> pa.DataType:
    return pa.string() if isinstance(kind, T.StringType) else pa.int32() if isinstance(kind, T.IntegerType) else pa.int64()


def link_strength(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer_dir: str | None = None) -> DataFrame:
    """Per document the number of tokens (``n_a``, ``n_b``), groups and links, a digest of the
    groups, and how common its links are in the whole corpus. An id pair counts the documents
    that hold it linked; ``count_sum`` adds up these counts over the document's links, and
    ``n_best`` counts the links whose pair is the most common one of its A id, ties included.

    Documents are aligned in chunks. A chunk keeps its distinct pairs once, each with the first
    document that holds it; the counts are summed over chunks, and each chunk gets back those
    of its own pairs. So a pair that all documents share costs a row for each chunk, not for
    each document. No row holds more than one document, and a task gets the counts of one
    chunk at a time, so memory does not grow with the corpus.
    """
    a_model, b_model = shared_models(docs.sparkSession, tokenizer_dir)
    kind = docs.schema[id_col].dataType
    arrow_id = _arrow_type(kind)
    numbers = ("n_a", "n_b", "n_groups", "n_links")

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = PairEncoder(a_model.value, b_model.value), TaskContext.get().partitionId()
        for number, (ids, texts) in enumerate(chunks(batches)):
            found, n = align(encoder, texts), len(texts)
            owner, codes, links = linked_pairs(found, len(encoder.b_bytes))
            pairs, first, held, holders = np.unique(codes, return_index=True, return_inverse=True, return_counts=True)
            order = np.argsort(first)
            place = np.empty_like(order)
            place[order] = np.arange(len(order))
            a_size, b_size = found.a_stop - found.a_start, found.b_stop - found.b_start
            counts = [np.bincount(found.doc, w, n).astype(np.int64) for w in (a_size, b_size, None, a_size * b_size)]
            digests = [hashlib.sha256(s.encode()).hexdigest() if s else "" for s in spelled_groups(found, n)]
            own, new = (np.concatenate([[0], np.cumsum(np.bincount(d, minlength=n))]) for d in (owner, owner[first]))
            values = [np.full(n, (task << 32) + number), ids, *counts, digests, new[:-1]]
            columns = [pa.array(v, f.type) for v, f in zip(values, layout)]
            for name, stops, v in (("held", own, place[held]), ("links", own, links), ("pairs", new, pairs[order]), ("holders", new, holders[order])):
                columns.append(pa.ListArray.from_arrays(pa.array(stops, pa.int32()), pa.array(v, layout.field(name).type.value_type)))
            yield pa.RecordBatch.from_arrays(columns, schema=layout)

    long = pa.int64()
    layout = pa.schema([("chunk", long), ("id", arrow_id), *[(c, long) for c in numbers], ("digest", pa.string()), ("first", long),
                        ("held", pa.list_(pa.int32())), *[(c, pa.list_(long)) for c in ("links", "pairs", "holders")]])
    schema = f"chunk long, id {kind.simpleString()}, " + ", ".join(f"{c} long" for c in numbers) + (
        ", digest string, first long, held array<int>, links array<long>, pairs array<long>, holders array<long>")
    table = stored(docs.select(F.col(id_col), F.col(text_col)).mapInArrow(summaries, schema))

    counted = table.select(F.inline(F.arrays_zip("pairs", "holders"))).groupBy("pairs").agg(F.sum("holders").alias("n"))
    b_size = len_pieces(b_model.value)
    counted = stored(counted.withColumn("a", F.expr(f"pairs div {b_size}")))
    best = counted.groupBy("a").agg(F.max("n").alias("most"))
    known = counted.join(best, "a").select("pairs", "n", (F.col("n") == F.col("most")).alias("best"))
    places = table.select("chunk", "first", F.posexplode("pairs").alias("place", "pairs"))
    back = places.join(known, "pairs").select(F.col("chunk").alias("of"), (F.col("first") + F.col("place")).alias("place"), "n", "best")

    def sums(chunk: pa.Table, counted: pa.Table) -> pa.Table:
        n, best = np.zeros((2, counted.num_rows), np.int64)
        place = counted["place"].to_numpy()
        n[place], best[place] = counted["n"].to_numpy(), counted["best"].to_numpy()
        held, links = (np.concatenate([part.flatten().to_numpy() for part in chunk[c].chunks]) for c in ("held", "links"))
        stops = np.concatenate([[0], np.cumsum(pc.list_value_length(chunk["held"]).to_numpy())])
        totals = [np.concatenate([[0], np.cumsum(value[held] * links)])[stops] for value in (best, n)]
        return pa.table([chunk["id"], *[chunk[c] for c in numbers], *map(np.diff, totals), chunk["digest"]], names)

    names = ["doc_id", *numbers, "n_best", "count_sum", "groups_sha256"]
    result = f"doc_id {kind.simpleString()}, " + ", ".join(f"{c} long" for c in names[1:-1]) + ", groups_sha256 string"
    return table.drop("pairs", "holders").groupBy("chunk").cogroup(back.groupBy("of")).applyInArrow(sums, result)


def len_pieces(model: bytes) -> int:
    """The number of pieces in a ``sentencepiece`` model."""
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model).get_piece_size()


def document_alignment(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Both tokenizations of every document, aligned and counted."""
    return link_strength(read_table(spark, folder, "documents"), tokenizer_dir=tokenizer_dir)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
