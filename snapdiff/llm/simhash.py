"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join.

Two fingerprints that differ in at most ``max_bits`` bits agree wholly in one of
``max_bits + 1`` blocks of bits. For each block in turn, Spark brings together the
distinct fingerprints that share its value, rotated so that the block leads, and a task
walks each such group as a binary trie against itself, giving up a pair of nodes as
soon as their paths differ in too many bits (:mod:`snapdiff.llm.fingerprint_trie`).
Equal fingerprints are merged first, so copies of one text cost one row, and a task
returns the links of a spanning forest instead of all pairs. A group of more than
``CELL`` fingerprints is cut into chunks that meet pair by pair in tasks of their own.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.llm.components import connected_components
from snapdiff.llm.fingerprint_trie import close_pairs, unite
from snapdiff.llm.storage import stored
from snapdiff.session import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
#: Fingerprints of one trie; 24 bytes each in a task.
CELL = 1_000_000
#: Shingles hashed at once, which bounds the memory a very long text takes.
VOTES = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text as a signed integer: every word shingle votes with
    its hash, and a bit is set when more than half of the votes set it. Upper-case A-Z
    counts as lower case, words end at ASCII white space, a text shorter than a shingle is
    one shingle, and a text without words (or null) has fingerprint 0."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - size + 1].tolist(), ends[size - 1:].tolist()
    votes = np.zeros(64, np.int64)
    for at in range(0, len(starts), VOTES):
        hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], HASH_SEED)
                           for s, e in zip(starts[at:at + VOTES], ends[at:at + VOTES])], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(starts), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id`` and ``bits`` of every row."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select(F.col(id_col).alias("id"), simhash(F.col(text_col)).alias("bits"))


def _blocks(max_bits: int) -> list[tuple[int, int]]:
    """(first bit from the top, width) of max_bits + 1 blocks that cover 64 bits."""
    edges = [round(k * 64 / (max_bits + 1)) for k in range(max_bits + 2)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def close_links(distinct: DataFrame, max_bits: int = MAX_BITS, cell: int = CELL) -> DataFrame:
    """Links ``a``, ``b`` between ids whose fingerprints differ in at most ``max_bits``
    bits, enough of them to connect all that any such pair connects. ``distinct`` holds
    one ``id`` for each distinct ``bits``."""
    blocks = _blocks(max_bits)
    turned = [F.when(F.lit(at == 0), F.col("bits")).otherwise(
        F.shiftleft("bits", at).bitwiseOR(F.shiftrightunsigned("bits", (64 - at) % 64))) for at, _ in blocks]
    rows = distinct.select("id", F.posexplode(F.array(*turned)).alias("turn", "bits"))
    width = F.element_at(F.array(*[F.lit(w) for _, w in blocks]), F.col("turn") + 1)
    rows = rows.withColumn("block", F.call_function("shiftrightunsigned", F.col("bits"), F.lit(64) - width))
    # One row for each value of a block: at most (max_bits + 1) * 2 ** 13 at the default.
    sizes = rows.groupBy("turn", "block").count().select(
        "turn", "block", F.ceil(F.col("count") / cell).cast("int").alias("chunks"))
    own = F.pmod(F.xxhash64("bits"), F.col("chunks")).cast("int")
    met = F.when(F.col("chunks") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("chunks") - 1), F.col("own")))
    rows = (rows.join(F.broadcast(sizes), ["turn", "block"]).withColumn("own", own)
            .withColumn("other", F.explode(met))
            .select("id", "bits", "turn", "block", F.least("own", "other").alias("low"),
                    F.greatest("own", "other").alias("high")))
    widths = np.array([w for _, w in blocks])

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [b for b in batches if len(b)]
        if not parts:
            return
        part = pd.concat(parts, ignore_index=True)
        bits = part["bits"].to_numpy().astype(np.int64).view(np.uint64)
        keys = [part[k].to_numpy() for k in ("turn", "block", "low", "high")]
        order = np.lexsort((bits, *keys[::-1]))
        bits, ids, keys = bits[order], part["id"].to_numpy()[order], [k[order] for k in keys]
        first = np.flatnonzero(np.concatenate(([True], np.any([k[1:] != k[:-1] for k in keys], axis=0))))
        last = np.append(first[1:], len(bits))
        parent = np.arange(len(bits))
        for width in np.unique(widths):
            chosen = widths[keys[0][first]] == width
            for i, j in close_pairs(bits, first[chosen], last[chosen], 63 - int(width), max_bits):
                unite(parent, i, j)
        linked = np.flatnonzero(parent != np.arange(len(bits)))
        yield pd.DataFrame({"a": ids[linked], "b": ids[parent[linked]]})

    kind = distinct.schema["id"].dataType.simpleString()
    return rows.repartition("turn", "block", "low", "high").mapInPandas(walk, f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """For every row of ``docs``: its id, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id that it reaches over fingerprints that differ in at
    most ``max_bits`` bits.

    Texts without words share fingerprint 0 and are linked like any other. Rows that
    repeat an id each get a result. A row whose id is null belongs to the component of its
    fingerprint if a row with an id shares it, else its component is null. Other columns
    are ignored, whatever their names; an empty table gives an empty result."""
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words))
    distinct = stored(prints.where("id is not null").groupBy("bits").agg(F.min("id").alias("id")))
    reached = connected_components(close_links(distinct, max_bits))
    classes = distinct.join(reached, distinct["id"] == reached["node"], "left").select(
        "bits", F.coalesce("component", "id").alias("component_id"))
    return prints.join(classes, "bits", "left").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates: that with the group's smallest
    id. Rows are told apart by id and text, so different texts under one id each count. Rows
    without an id cannot stand for a group and stay."""
    named = docs.where(F.col(id_col).isNotNull()).withColumn("_row", F.xxhash64(F.col(id_col), F.col(text_col)))
    groups = near_duplicates(named, "_row", text_col).select("_row", "component_id").distinct()
    kept = named.select("_row", F.col(id_col).alias("_id")).join(groups, "_row").groupBy("component_id").agg(
        F.min(F.struct("_id", "_row"))["_row"].alias("_row"))
    chosen = named.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)
    return chosen.unionByName(docs.where(F.col(id_col).isNull()))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicates among all documents."""
    return near_duplicates(read_table(spark, folder, "documents"))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
