"""Mix documents of several sources to target weights.

Sainte-Laguë apportionment gives each source its number of words, whatever the size of the
corpus: the quotients of its target by 1, 3, 5, ... compete with those of the other sources,
and the highest win a word each. A source then fills its words with its documents in a
seeded order: as often all of them as fits, and of the rest the first in that order. All of it is grouping, joining and window functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapdiff.llm.storage import free_name, stored
from snapdiff.session import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
#: A source gives at most this many times its size.
REPEATS = 3
SEED = 20_240
#: Ranges of the seeded order that are summed up independently.
RANGES = 1024


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = REPEATS) -> DataFrame:
    """``sizes`` (source, source_size) with ``target``: sources in code point order,
    null last, weigh ``weights`` in turn and share the sum of all sizes. A target stops at
    ``repeats`` times its source's size, and the others share the excess by weight.

    Filling up means that a source is full when its limit lies below its share of what
    the sources with a lower limit for their weight leave. One row per source is sorted."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1
    rated = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int")))
    rated = rated.withColumn("limit", F.col("source_size") * repeats).withColumn("fills_at", F.col("limit") / F.col("weight"))
    by_limit = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    earlier, later = (by_limit.rowsBetween(Window.unboundedPreceding, -1),
                      by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0))
    rated = rated.withColumn("level", left / F.sum("weight").over(later))
    rated = rated.withColumn("full", F.col("fills_at") <= F.col("level"))
    level = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)  # that of the first one
    return rated.select("source", "source_size", F.when(F.col("full"), F.col("limit").cast("double")).otherwise(
        F.least(F.col("weight") * level, F.col("limit").cast("double"))).alias("target"))


def word_quotas(targets: DataFrame, total: int) -> DataFrame:
    """``targets`` (summing up to ``total``) with ``quota``: how many of ``total`` words each
    source gets.

    A divisor a little above 1 gives the words that a source wins in any case, one a little
    below 1 those that it can win at most. Only the quotients between compete for what is
    left, about two per source."""
    sources = targets.where("target > 0").count()
    spread = (sources + 1) / 2 / max(total, 1)
    bounds = targets.withColumn("sure", F.floor(F.col("target") * max(0.0, 1 - spread) + 0.5)).withColumn(
        "most", F.floor(F.col("target") * (1 + spread) + 0.5))
    left = total - (bounds.agg(F.sum("sure")).first()[0] or 0)
    quotients = bounds.where("most > sure").select("source", "target", F.explode(F.sequence("sure", F.col("most") - 1)).alias("won"))
    highest = quotients.withColumn("quotient", F.col("target") / (2 * F.col("won") + 1)).orderBy(
        F.desc("quotient"), F.asc_nulls_last("source"), "won").limit(left)
    more = highest.groupBy("source").agg(F.count("*").alias("more"))
    return _with(bounds, more, ["source"]).withColumn("quota", F.col("sure") + F.coalesce("more", F.lit(0))).drop("sure", "most", "more")


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        seed: int = SEED) -> DataFrame:
    """For every row of ``docs``: its id, ``source``, ``size`` (words; none in a null text),
    ``source_size``, the source's ``target``, ``taken`` (words the mix takes, repeats
    counted) and ``copies``, the number of times the whole document goes into a mix that
    does not cut any.

    The words of a source may end within a document: at most one document of a source is taken in part. Null is a source of its own;
    documents without words are taken with 0 words. Null and repeated ids are rows like
    others. The same rows and seed give the same mix, in any order and partitioning."""
    return _shares(docs, id_col, text_col, source_col, seed).drop("place").withColumnRenamed("id", id_col)


def _place(id_col: str, text_col: str, seed: int) -> Column:
    """Where a document stands in the seeded order of its source."""
    return F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))


def _shares(docs: DataFrame, id_col: str, text_col: str, source_col: str, seed: int) -> DataFrame:
    """The mix with ``place``, the document's place in the seeded order."""
    place = _place(id_col, text_col, seed)
    rows = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                              F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                              place.alias("place"), F.shiftrightunsigned(place, 54).alias("range")))
    ranges = stored(rows.groupBy("source", "range").agg(F.sum("size").alias("words")))
    sizes = ranges.groupBy("source").agg(F.sum("words").alias("source_size"))
    total = sizes.agg(F.sum("source_size")).first()[0] or 0
    quotas = word_quotas(stored(source_targets(sizes)), total)
    words = F.least(F.col("quota"), F.col("source_size") * REPEATS)
    quotas = quotas.withColumn("rounds", F.coalesce(F.floor(words / F.col("source_size")), F.lit(0))).withColumn(
        "rest", words - F.col("rounds") * F.col("source_size"))
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("start", F.coalesce(F.sum("words").over(before), F.lit(0)))
    plan = stored(_with(ranges, quotas, ["source"]).drop("words"))
    within = Window.partitionBy("source", "range").orderBy("place", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("ahead", F.coalesce(F.sum("size").over(within), F.lit(0)))
    rows = _with(rows, plan, ["source", "range"])
    ahead = F.col("start") + F.col("ahead")
    part = F.greatest(F.lit(0), F.least(F.col("size"), F.col("rest") - ahead))
    copies = F.col("rounds") + F.when((part * 2 >= F.col("size")) & (ahead < F.col("rest")), 1).otherwise(0)
    return rows.select("id", "place", "source", "size", "source_size", "target",
                       (F.col("rounds") * F.col("size") + part).alias("taken"), copies.cast("int").alias("copies"))


def _with(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on keys in which null equals null."""
    right = right.withColumnsRenamed({k: f"_{k}" for k in keys})
    match: Column = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    return left.join(right, match, "left").drop(*[f"_{k}" for k in keys])


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    source_col: str = "source", seed: int = SEED) -> DataFrame:
    """``docs`` as the mix takes them: whole documents, each as often as it is due.

    Rows equal in id, text and source are due together; their copies are dealt out evenly
    among them."""
    place, source, total, rows, turn = (free_name(docs, c) for c in ("place", "from", "total", "rows", "turn"))
    due = _shares(docs, id_col, text_col, source_col, seed).groupBy("place", "source").agg(
        F.sum("copies").alias(total), F.count("*").alias(rows)).where(F.col(total) > 0)
    due = due.withColumnsRenamed({"place": place, "source": source})
    placed = docs.withColumn(place, _place(id_col, text_col, seed)).join(
        due.withColumnRenamed(source, f"{source}_due").withColumnRenamed(place, f"{place}_due"),
        (F.col(place) == F.col(f"{place}_due")) & F.col(source_col).eqNullSafe(F.col(f"{source}_due")))
    equal = Window.partitionBy(place, source_col).orderBy(id_col)
    placed = placed.withColumn(turn, F.row_number().over(equal))
    copies = F.floor((F.col(total) + F.col(rows) - F.col(turn)) / F.col(rows)).cast("int")
    return placed.withColumn(turn, F.explode(F.array_repeat(F.lit(1), copies))).select(*docs.columns)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """All documents mixed to the weights of their sources."""
    return mix(read_table(spark, folder, "documents")).drop("source", "copies")
