"""Deal documents into shards of near-equal size, equal texts together.

Groups of equal texts are indivisible. They are packed by best fit decreasing: sorted by
size, each enters the bin whose remaining capacity is the tightest that holds it, found
in a balanced tree of the bins. For a given number of shards the smallest capacity that
needs no more bins is searched.

Any number of documents is packed through a bounded list of items. A group larger than a
small part of a shard is an item of its own, and there can only be so many of those. The
other groups are gathered by a hash of their text into parcels of geometrically falling
size, so that the packing ends with small items that level the bins.
"""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapdiff.llm.storage import stored
from snapdiff.session import read_table

SHARDS = 24
#: Groups above this part of a shard are packed one by one.
LARGE = 1 / 64
#: Parcels: sizes halve from level to level, as many parcels of each size per shard.
LEVELS = 12
PARCELS = 8
#: Pieces of a shard that are numbered independently.
PIECES = 1024
#: What one document takes besides its text.
OVERHEAD_BYTES = 8


class BinTree:
    """Bins ordered by remaining capacity: a balanced tree of two levels, a sorted list of
    sorted blocks that split when they grow, so that each step touches one short block."""

    BLOCK = 512

    def __init__(self) -> None:
        self.blocks: list[list[tuple[int, int]]] = []

    def add(self, remaining: int, number: int) -> None:
        entry = (remaining, number)
        at = bisect_left(self.blocks, entry, key=lambda block: block[-1])
        if at == len(self.blocks):
            at -= 1
        if at < 0:
            self.blocks.append([entry])
            return
        block = self.blocks[at]
        block.insert(bisect_left(block, entry), entry)
        if len(block) > self.BLOCK:
            self.blocks[at:at + 1] = [block[: self.BLOCK // 2], block[self.BLOCK // 2:]]

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least remaining capacity of at least ``size``."""
        at = bisect_left(self.blocks, (size, -1), key=lambda block: block[-1])
        if at == len(self.blocks):
            return None
        block = self.blocks[at]
        entry = block.pop(bisect_left(block, (size, -1)))
        if not block:
            self.blocks.pop(at)
        return entry


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """The bin of every item when items of falling size enter the tightest bin that holds
    them and a new bin opens when none does. An item above the capacity gets its own bin."""
    tree, bins, count = BinTree(), [0] * len(sizes), 0
    for item in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        found = tree.take_tightest(sizes[item])
        if found is None:
            found, count = (max(capacity, sizes[item]), count), count + 1
        bins[item] = found[1]
        tree.add(found[0] - sizes[item], found[1])
    return bins


def pack_into(sizes: list[int], bins: int) -> list[int]:
    """Best fit decreasing into at most ``bins`` bins of the smallest capacity found."""
    low = max([-(-sum(sizes) // bins), *sizes, 0])
    step = 1
    while max(best := best_fit_decreasing(sizes, low + step), default=0) >= bins:
        step *= 2
    low, high = low + step // 2, low + step
    while high - low > 1:
        middle = (low + high) // 2
        packed = best_fit_decreasing(sizes, middle)
        if max(packed, default=0) < bins:
            best, high = packed, middle
        else:
            low = middle
    return best


def _parcel(key: Column, shards: int) -> Column:
    """A parcel number from a hash: level k gets a share of 2 ** -(k + 1) of all keys."""
    share = (F.pmod(key, F.lit(1 << 40)) + 1) / F.lit(float(1 << 40))
    level = F.least(F.floor(-F.log2(share)), F.lit(LEVELS - 1)).cast("long")
    return level * (shards * PARCELS) + F.pmod(F.shiftrightunsigned(key, 40), F.lit(shards * PARCELS))


def deal_by_bytes(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row of ``docs``: its id, ``size`` (UTF-8 bytes of the text plus 8; a null
    text has none), ``text_crc32``, ``shard`` from 0 and ``slot``, its place in the shard,
    counted from 0 without gaps in the order of a hash of the id.

    Equal texts, null and empty alike, share a shard; sizes of shards are as near equal as
    that allows (a group larger than a shard's share makes its shard larger). Null and
    repeated ids are dealt like others. Other columns are ignored, whatever their names."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + OVERHEAD_BYTES).cast("long").alias("size"),
                              F.crc32(text.cast("binary")).alias("crc"), F.xxhash64(text).alias("key")))
    total = rows.agg(F.sum("size")).first()[0] or 0
    groups = rows.groupBy("key").agg(F.sum("size").alias("size"))
    large = F.col("size") > int(total / shards * LARGE)  # at most shards / LARGE groups
    items = groups.select(F.when(large, F.col("key")).alias("key"),
                          F.when(~large, _parcel(F.col("key"), shards)).alias("parcel"), "size")
    items = items.groupBy("key", "parcel").agg(F.sum("size").alias("size")).orderBy("key", "parcel").collect()
    placed = [(i["key"], i["parcel"], s) for i, s in zip(items, pack_into([i["size"] for i in items], shards))]
    spark = docs.sparkSession
    alone = spark.createDataFrame([(k, s) for k, _, s in placed if k is not None], "key long, own int")
    parcels = spark.createDataFrame([(p, s) for k, p, s in placed if k is None], "parcel long, common int")
    dealt = (rows.withColumn("parcel", _parcel(F.col("key"), shards))
             .join(F.broadcast(alone), "key", "left").join(F.broadcast(parcels), "parcel", "left")
             .withColumn("shard", F.coalesce("own", "common")))
    return with_slots(dealt.select("id", "size", "crc", "shard")).select(
        F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"), "shard", "slot")


def with_slots(rows: DataFrame) -> DataFrame:
    """``rows`` (id, size, crc, shard) with ``slot``: every shard is numbered in pieces by a
    hash of the id, each piece from where the pieces before it end."""
    rows = stored(rows.withColumn("piece", F.pmod(F.xxhash64("id", "crc"), F.lit(PIECES)).cast("int")))
    before = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "piece").count().select(
        "shard", "piece", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "piece").orderBy("id", "crc", "size")
    return rows.withColumn("place", F.row_number().over(within)).join(F.broadcast(starts), ["shard", "piece"]).withColumn(
        "slot", F.col("start") + F.col("place") - 1)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of near-equal size."""
    dealt = deal_by_bytes(read_table(spark, folder, "documents"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
