"""Quality rules whose cutoffs provably spare good documents.

A rule rejects a document when one of its measures, such as symbols per word, leaves the
range usual among good documents. How far the range may be narrowed is decided by labelled
documents, separately in each stratum (language). Half of the good ones, the tuning half,
place a ladder of cutoffs, from the outermost value seen inwards. The other half, the
holdout, tests the steps of the ladder in that order, all rules together: a step holds if
the exact binomial bound on its rate of false rejections stays within the limit. The first
step that fails ends the search, so the order of testing pays for the number of steps; the
error probability is divided among the strata. A stratum with too few labels to prove
anything rejects nothing.
"""

from __future__ import annotations

import math
import sys
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.llm.storage import stored
from snapdiff.session import read_table

SYMBOLS = b"#*$%&|<>"
BLANKS = b" \t\n\v\f\r"
#: Words in a window that counts as repeated when it is found twice in a text.
WINDOW = 5
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"

#: Step by step, how far a range reaches beyond the tuning documents, as a share of their
#: spread, and then which share of them it may lose on either side.
MARGINS = (1.0, 0.5, 0.2)
LOSSES = (0.0, 0.0005, 0.001, 0.002, 0.003, 0.005, 0.0075, 0.01)
LADDER = [*((0.0, m) for m in MARGINS), *((loss, 0.0) for loss in LOSSES)]
#: Most good documents that may be rejected in a stratum, and the certainty of that.
MAX_FALSE_REJECTION = 0.01
CONFIDENCE = 0.95
#: The ranges of up to so many strata (about a kilobyte each) are sent to every task; more are
#: joined by stratum.
SENT_STRATA = 10_000


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """How many words lie in a window of words that occurs at least twice, the first
    occurrence included. Windows are told apart exactly, by numbering ever longer ones."""
    starts = len(words) - window + 1
    if starts < 2:
        return 0
    numbers: dict[bytes, int] = {}
    codes = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    same = codes[:starts]
    for k in range(1, window):
        same = np.unique(same * len(numbers) + codes[k:k + starts], return_inverse=True)[1]
    first = np.flatnonzero(np.bincount(same)[same] > 1)
    edges = np.bincount(first, minlength=len(words) + 1) - np.bincount(first + window, minlength=len(words) + 1)
    return int(np.count_nonzero(np.cumsum(edges)))


def measures_of(text: str | None) -> tuple[int, int, int, int, int]:
    """The counts named in ``MEASURES`` for one whole text."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (len(words), len(text or "") - (len(data) - len(data.translate(None, BLANKS))),
            len(data) - len(data.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words))


def text_measures(text: Column) -> Column:
    """The counts of ``MEASURES`` as a struct: words (cut at ASCII white space), code points
    in them, symbol characters, lines with a word that equal an earlier line, and words in
    repeated windows. A null text counts like an empty one: all zero."""

    @F.pandas_udf(MEASURES)
    def measure(texts: pd.Series) -> pd.DataFrame:
        names = [part.split()[0] for part in MEASURES.split(", ")]
        return pd.DataFrame([measures_of(t) for t in texts], columns=names, dtype="int64")

    return measure(text)


def standard_rules() -> dict[str, Column]:
    """The measures that are judged, as shares, from the columns of ``MEASURES``."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {name: F.col(column) / words for name, column in (
        ("word_length", "word_chars"), ("symbols", "n_symbols"), ("repeated_lines", "n_dup_lines"),
        ("repeated_words", "n_repeat_words"))}


def binomial_tail(found: int, trials: int, rate: float) -> float:
    """The probability of at most ``found`` hits in ``trials`` at a given rate, summed from the
    largest term downwards until further terms no longer count."""
    if found >= trials * rate:
        return 1.0  # never evidence that the rate is lower
    term = math.exp(math.lgamma(trials + 1) - math.lgamma(found + 1) - math.lgamma(trials - found + 1)
                    + found * math.log(rate) + (trials - found) * math.log1p(-rate))
    total = term
    for hits in range(found, 0, -1):
        term *= hits * (1 - rate) / ((trials - hits + 1) * rate)
        total += term
        if term < total * 1e-17:
            break
    return total


def outside(ranges: Column, rules: dict[str, Column]) -> Column:
    """Whether a measure lies outside its range, given a struct of the ranges of one step."""
    return reduce(lambda a, b: a | b, [(m < ranges[f"{r}_low"]) | (m > ranges[f"{r}_high"]) for r, m in rules.items()])


def certified_ranges(good: DataFrame, rules: dict[str, Column], stratum: str, holdout: Column,
                     limit: float = MAX_FALSE_REJECTION, confidence: float = CONFIDENCE) -> DataFrame:
    """Per stratum the narrowest certified ranges, as struct ``ranges``, and the evidence:
    ``step`` of the ladder, ``trials`` and ``false_rejections`` on the holdout.

    ``good`` holds the measures of documents known to be good; ``holdout`` marks those that
    test the cutoffs, which the others place. Strata without a certified step are left out,
    as is a null stratum. With probability ``confidence`` no stratum loses more than ``limit``
    of the good documents like these."""
    good = good.where(F.col(stratum).isNotNull()).select(stratum, holdout.alias("held"), *[m.alias(r) for r, m in rules.items()])
    shares = {"low": F.array(*[F.lit(loss) for loss, _ in LADDER]), "high": F.array(*[F.lit(1 - loss) for loss, _ in LADDER])}
    tuned = good.where(~F.col("held")).groupBy(stratum).agg(*[
        F.percentile_approx(r, at, F.lit(100_000)).alias(f"{r}_{side}") for r in rules for side, at in shares.items()])
    ladder = []
    for k, (_, margin) in enumerate(LADDER):
        ends = {r: (F.col(f"{r}_low")[k], F.col(f"{r}_high")[k]) for r in rules}
        ladder.append(F.struct(*[end.alias(f"{r}_{side}") for r, (low, high) in ends.items() for side, end in (
            ("low", low - margin * (high - low)), ("high", high + margin * (high - low)))]))
    strata = good.select(stratum).distinct().count()
    sent = F.broadcast if strata <= SENT_STRATA else lambda table: table  # a common language would fill one task
    steps = sent(tuned.select(stratum, F.array(*ladder).alias("ladder")))
    tests = good.where("held").join(steps, stratum)
    named = {r: F.col(r) for r in rules}
    counted = tests.groupBy(stratum).agg(
        F.count("*").alias("trials"), F.first("ladder").alias("ladder"),
        F.array(*[F.count_if(outside(F.col("ladder")[k], named)) for k in range(len(LADDER))]).alias("lost"))
    risk = (1 - confidence) / max(1, strata)

    @F.udf("int")
    def last_step(lost: list[int], trials: int) -> int:
        return [*(binomial_tail(k, trials, limit) <= risk for k in lost), False].index(False)

    chosen = counted.withColumn("step", last_step("lost", "trials"))
    at = F.col("step") - 1
    return sent(chosen.where("step > 0").select(stratum, "step", "trials", F.col("lost")[at].alias("false_rejections"),
                                                F.col("ladder")[at].alias("ranges")))


def judged_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     stratum_col: str = "lang", label_col: str = "quality") -> DataFrame:
    """One row per document: its id, the columns of ``MEASURES``, ``base_failed`` and ``kept``.

    A document fails the base if it has fewer than ten words or more than a fifth of them in
    repeated windows. The others are kept unless a measure leaves the certified range of
    their stratum; documents of a null or uncertified stratum are kept. ``labels`` (id, 1 for
    good) teach the ranges; of repeated labels the lowest counts, and null ones are ignored.
    Rows with a null or repeated id are judged like any other."""
    measured = docs.select(F.col(id_col).alias("doc_id"), F.col(stratum_col).alias("stratum"), text_measures(F.col(text_col)).alias("m"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    measured = stored(measured.select("doc_id", "stratum", "m.*").withColumn("base_failed", failed))
    known = labels.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("doc_id")).agg(F.min(label_col).alias("label"))
    good = measured.where(~F.col("base_failed")).join(known.where("label = 1"), "doc_id")
    rules = standard_rules()
    ranges = certified_ranges(good, rules, "stratum", F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0)
    judged = measured.join(ranges.select("stratum", "ranges"), "stratum", "left")
    rejected = F.coalesce(outside(F.col("ranges"), rules), F.lit(False))
    return judged.select("doc_id", *[c for c in measured.columns if c not in ("doc_id", "stratum")],
                         (~F.col("base_failed") & ~rejected).alias("kept"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every document, with the measures behind it."""
    return judged_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
