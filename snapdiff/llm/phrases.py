"""Phrase mining: word sequences that occur together more often than their parts suggest.

Most word sequences of a corpus are rare, so counting all of them exactly would take far more
memory than the frequent ones need. The work is done in two passes over the texts.

The first pass finds candidates. Sequences are hashed, the hashes dealt into partitions, and
every partition keeps a Misra-Gries summary: a table of counters that, when it holds more than
its capacity, lowers all counters alike and drops those that reach zero. Summaries of pieces
of text add up to one of the whole. No counter is ever lowered by as much as the threshold in
all, so every sequence that reaches the threshold still has one at the end.

The second pass counts the candidates' occurrences exactly, by their words. To leave out the
others before any shuffle, it looks the hashes up in a bitmap of bounded size; what passes it
by chance is counted exactly too and then falls below the threshold.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapdiff.llm.storage import sent_if_small, stored
from snapdiff.session import read_table

LONGEST = 5
THRESHOLD = 100
PER_LANGUAGE = 2_000
NO_LANGUAGE = "und"

#: Bytes of text handled at once.
TEXT = 6_000_000
#: Word sequences that a hash partition is meant to see; beyond so many partitions, more.
PARTITION = 1 << 22
MOST_PARTITIONS = 50_000
#: Counters that a summary takes in before it is condensed.
BUFFER = 1_000_000
#: Phrases of which a task adds up the counts before it passes them on.
HELD = 300_000
#: Parts of a language's phrases that are ranked side by side first.
RANKED_APART = 64
#: Bits of the map of candidates: sixteen for each, within these bounds (64 MB at most).
FEWEST_BITS, MOST_BITS = 1 << 20, 1 << 29
#: Bits in one row of a map built by Spark.
ROW_BITS = 32_768

#: What each byte is: part of a word, a blank between words, or the end of a piece of text.
KINDS = np.zeros(256, np.uint8)
KINDS[[0x20, 0x09]] = 1
KINDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = 2


class Words:
    """The words of a chunk of texts in order: ``ids`` into the distinct words ``names``, how many
    words are ``left`` in its piece from each one on, and its ``language``, an index into
    ``languages``."""

    def __init__(self, texts: list[str | None], languages: list[str]) -> None:
        self.languages = sorted(set(languages))
        number = {name: k for k, name in enumerate(self.languages)}
        data = [(t or "").encode("utf-8", "surrogatepass").lower() + b"\n" for t in texts]
        size = np.fromiter(map(len, data), np.int64, len(data))
        raw = np.frombuffer(b"".join(data), np.uint8)
        kind = KINDS[raw]
        inside = kind == 0
        starts = np.flatnonzero(inside & ~np.append(False, inside[:-1]))
        letters = raw[inside]
        before = np.cumsum(inside, dtype=np.int32)
        offsets = np.append(before[starts] - 1, len(letters)).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(letters)]
        coded = pa.Array.from_buffers(pa.binary(), len(starts), buffers).dictionary_encode()
        self.ids = coded.indices.to_numpy().astype(np.int64)
        self.names: list[bytes] = coded.dictionary.to_pylist()
        ends = np.searchsorted(starts, np.flatnonzero(kind == 2))
        self.left = ends[np.searchsorted(ends, np.arange(len(starts)), "right")] - np.arange(len(starts)) if len(starts) else starts
        of_text = np.fromiter(map(number.__getitem__, languages), np.int64, len(languages))
        self.language = of_text[np.searchsorted(np.cumsum(size), starts, "right")]

    def hashes(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For sequences of one word, two words and so on: where they start and their hashes,
        different for each language and length."""
        words, languages = (np.fromiter(map(xxhash.xxh64_intdigest, names), np.uint64, len(names)) for names in (self.names, self.languages))
        at = np.arange(len(self.ids))
        mixed = mix(words[self.ids] ^ languages[self.language])
        yield at, mixed
        for length in range(2, LONGEST + 1):
            keep = self.left[at] >= length
            at = at[keep]
            mixed = mix(mixed[keep] * np.uint64(0x9E3779B97F4A7C15) + words[self.ids[at + length - 1]])
            yield at, mixed


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits depend on each other."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class Summary:
    """A Misra-Gries summary of 32-bit keys. Each time it is condensed to its capacity, all
    counters are lowered by the largest one that has to go; ``lowered`` adds this up. Where that
    would reach the threshold, the table grows instead, so no frequent key is ever lost."""

    def __init__(self, capacity: int, threshold: int) -> None:
        self.capacity, self.allowed, self.lowered = capacity, threshold - 1, 0
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.held = 0

    def add(self, keys: np.ndarray, counts: np.ndarray, lowered: int = 0) -> None:
        """Take in the counters of another summary, or plain counts."""
        self.lowered += lowered
        self.parts.append((keys, counts))
        self.held += len(keys)
        if self.held > BUFFER + self.capacity:
            self.condense()

    def condense(self) -> tuple[np.ndarray, np.ndarray]:
        """The counters, at most as many as the capacity unless that would lose a frequent key."""
        keys, counts = (np.concatenate(x) for x in zip(*self.parts)) if self.parts else (np.empty(0, np.uint32), np.empty(0, np.int64))
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else order
        keys, counts = keys[first], np.add.reduceat(counts[order], first) if len(first) else counts
        if len(keys) > self.capacity:
            least = int(np.partition(counts, -self.capacity - 1)[-self.capacity - 1])
            if self.lowered + least <= self.allowed:
                self.lowered += least
                keys, counts = keys[counts > least], counts[counts > least] - least
        self.parts, self.held = [(keys, counts)], len(keys)
        return keys, counts


def words_by_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    """The words of batches of language and text, about ``TEXT`` bytes at a time."""
    for batch in batches:
        languages, texts = batch.columns
        size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        stops = np.flatnonzero(np.diff(size // TEXT, append=-1)) + 1
        for start, stop in zip([0, *stops[:-1]], stops):
            yield Words(texts.slice(start, stop - start).to_pylist(), languages.slice(start, stop - start).to_pylist())


def place_of(hashes: np.ndarray, partitions: int) -> np.ndarray:
    """The partition of each hash in the upper and its 32-bit key in the lower half."""
    low, half = np.uint64(0xFFFFFFFF), np.uint64(32)
    return ((hashes >> half) * np.uint64(partitions) >> half) << half | hashes & low


def packed(values: np.ndarray) -> bytes:
    """32-bit numbers, all their first bytes together, then all second ones and so on, which
    compresses well where they are small."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def partitions_for(sequences: int) -> int:
    """How many hash partitions so many word sequences are dealt into."""
    return min(MOST_PARTITIONS, 1 + sequences // PARTITION)


def frequent_places(texts: DataFrame, sequences: int, threshold: int) -> DataFrame:
    """First pass: for every word sequence that may occur ``threshold`` times, its place in the
    largest map (``spot``). ``sequences`` is about how many there are, repeats included."""
    partitions = partitions_for(sequences)
    capacity = max(PARTITION, sequences // partitions) // threshold + 1

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in words_by_chunk(batches):
            places = np.sort(np.concatenate([place_of(h, partitions) for _, h in words.hashes()]))
            first = np.flatnonzero(np.append(True, places[1:] != places[:-1])) if len(places) else np.empty(0, np.int64)
            counts, places = np.diff(first, append=len(places)), places[first]
            for chosen in (counts == 1, counts > 1):  # single occurrences, by far the most, need no counts
                some, n = places[chosen], counts[chosen]
                parts, starts = np.unique(some >> np.uint64(32), return_index=True)
                slices = [slice(lo, hi) for lo, hi in zip(starts, [*starts[1:], len(some)])]
                keys = [packed(np.diff(some[s] & np.uint64(0xFFFFFFFF), prepend=np.uint64(0))) for s in slices]
                times = [None if n[s.start] == 1 else packed(n[s]) for s in slices]
                yield pa.RecordBatch.from_arrays([pa.array(parts.astype(np.int32)), pa.array(keys, pa.binary()), pa.array(times, pa.binary())],
                                                 ["part", "keys", "counts"])

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary, part = Summary(capacity, threshold), 0
        for batch in batches:
            part = batch.column(0)[0].as_py()
            for packed_keys, counts in zip(batch.column(1), batch.column(2)):
                keys = np.cumsum(unpacked(packed_keys.as_py()), dtype=np.uint32)
                summary.add(keys, unpacked(counts.as_py()).astype(np.int64) if counts.is_valid else np.ones(len(keys), np.int64))
        keys, counts = summary.condense()
        keys = keys[counts + summary.lowered >= threshold].astype(np.uint64)
        yield pa.RecordBatch.from_arrays([pa.array(spot_of(np.uint64(part << 32) | keys))], ["spot"])

    return texts.mapInArrow(summaries, "part int, keys binary, counts binary").groupBy("part").applyInArrow(merged, "spot long")


def spot_of(places: np.ndarray) -> np.ndarray:
    """Where the largest map has the bit of each place."""
    return (mix(places) % np.uint64(MOST_BITS)).astype(np.int64)


def map_of(spots: DataFrame) -> np.ndarray:
    """The bytes of a map with the bits of all ``spots``, taken modulo its size, set."""
    bits = min(MOST_BITS, max(FEWEST_BITS, 1 << (16 * spots.count()).bit_length()))
    spot = F.pmod("spot", F.lit(bits))
    rows = spots.groupBy(F.floor(spot / ROW_BITS).alias("row")).agg(F.bitmap_construct_agg(F.pmod(spot, F.lit(ROW_BITS))).alias("bits"))
    found = np.zeros((bits // ROW_BITS, ROW_BITS // 8), np.uint8)
    for row in rows.toLocalIterator():
        found[row["row"]] = np.frombuffer(row["bits"], np.uint8)
    return found.ravel()


def counted_phrases(texts: DataFrame, sequences: int, marked: np.ndarray) -> DataFrame:
    """Second pass: exact counts ``n`` of every ``phrase`` of a language whose bit and whose
    parts' bits are set in the map, and of all its words together (an empty phrase)."""
    partitions = partitions_for(sequences)
    shared = texts.sparkSession.sparkContext.broadcast(marked.tobytes())

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, held = np.frombuffer(shared.value, np.uint8), Counter()
        for words in words_by_chunk(batches):
            all_words = np.bincount(words.language, minlength=len(words.languages))
            held.update({(name, ""): n for name, n in zip(words.languages, all_words.tolist())})
            known = np.ones(len(words.ids) + 1, bool)  # whether the sequence one word shorter may be frequent
            same = words.language  # equal for equal sequences
            for length, (at, hashes) in enumerate(words.hashes(), 1):
                spot = spot_of(place_of(hashes, partitions)) % (8 * len(bits))
                at = at[(bits[spot >> 3] >> (spot & 7) & 1).astype(bool) & known[at] & known[at + (length > 1)]]
                _, first, number, n = np.unique(same[at] * len(words.names) + words.ids[at + length - 1],
                                                return_index=True, return_inverse=True, return_counts=True)
                known, same = np.zeros(len(words.ids) + 1, bool), np.zeros(len(words.ids), np.int64)
                known[at], same[at] = True, number
                first = at[first]
                spelled = zip(*[[words.names[i] for i in words.ids[first + k].tolist()] for k in range(length)])
                phrases = zip([words.languages[k] for k in words.language[first].tolist()], [b" ".join(p).decode() for p in spelled])
                held.update(dict(zip(phrases, n.tolist())))
                if len(held) > HELD:
                    yield table(held)
                    held = Counter()
        yield table(held)

    def table(held: Counter) -> pa.RecordBatch:
        columns = [pa.array([key[k] for key in held], pa.string()) for k in (0, 1)]
        return pa.RecordBatch.from_arrays([*columns, pa.array(held.values(), pa.int64())], ["language", "phrase", "n"])

    return texts.mapInArrow(counts, "language string, phrase string, n long").groupBy("language", "phrase").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, threshold: int = THRESHOLD, text_col: str = "text", language_col: str = "lang") -> DataFrame:
    """All sequences of up to ``LONGEST`` words that occur at least ``threshold`` times in a
    language, with their exact count ``n``; the empty phrase counts all words.

    A-Z are lower-cased; pieces end at ``.,;:!?`` and line ends, and words at blanks and tabs.
    Overlapping occurrences all count. Null texts are empty; a null language is ``und``."""
    texts = docs.select(F.coalesce(F.col(language_col), F.lit(NO_LANGUAGE)).alias("language"), F.col(text_col).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    sequences = LONGEST * size // 6  # a word and its blank take about six bytes
    marked = map_of(stored(frequent_places(texts, sequences, threshold)))
    return counted_phrases(texts, sequences, marked).where((F.col("n") >= threshold) | (F.col("phrase") == ""))


def collocations(docs: DataFrame, threshold: int = THRESHOLD, most: int = PER_LANGUAGE, text_col: str = "text", language_col: str = "lang") -> DataFrame:
    """The ``most`` strongest phrases of two to ``LONGEST`` words in each language, by ``rank``.

    A phrase that occurs ``a`` times is cut in two where its parts explain it best: they occur
    ``l`` and ``r`` times among ``n`` words, and the score is 1000 a n / (l r), rounded down.
    Of equal cuts the first counts. A phrase is left out if a longer one holds all its
    occurrences. Ties in rank go to the more frequent, then to the smaller phrase by bytes."""
    found = stored(frequent_phrases(docs, threshold, text_col, language_col))
    total = sent_if_small(found.where("phrase = ''").select("language", "n"))
    counts = found.where("phrase != ''").select("language", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    phrases = counts.where(F.size("words") > 1)

    def words(start: str, length: str) -> str:
        return f"array_join(slice(words, {start}, {length}), ' ')"

    inner = phrases.where(F.size("words") > 2).withColumn("length", F.explode(F.expr("sequence(2, size(words) - 1)")))
    inner = inner.withColumn("start", F.explode(F.expr("sequence(1, size(words) - length + 1)")))
    longer = inner.groupBy("language", F.expr(words("start", "length")).alias("phrase")).agg(F.max("a").alias("within"))
    cuts = phrases.withColumn("k", F.explode(F.expr("sequence(1, size(words) - 1)"))).select(
        "language", "phrase", "a", "k", F.expr(words("1", "k")).alias("first"), F.expr(words("k + 1", "size(words)")).alias("rest"))
    cuts = cuts.join(counts.select("language", F.col("phrase").alias("first"), F.col("a").alias("l")), ["language", "first"])
    cuts = cuts.join(counts.select("language", F.col("phrase").alias("rest"), F.col("a").alias("r")), ["language", "rest"])
    whole = {c: f"cast({c} as decimal(20, 0))" for c in "anlr"}
    score = F.expr(f"(cast(1000 * {whole['a']} as decimal(23, 0)) * {whole['n']}) div ({whole['l']} * {whole['r']})")
    best = cuts.join(total, "language").groupBy("language", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    kept = best.join(longer, ["language", "phrase"], "left").where("within is null or within < a")
    # Most of a common language's phrases drop out before the rest meet in one task.
    ranked = kept.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(RANKED_APART)))
    for group in (("language", "part"), ("language",)):
        order = Window.partitionBy(*group).orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
        ranked = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select(F.col("language").alias("lang"), F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of the documents in each language."""
    return collocations(read_table(spark, folder, "documents"))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
