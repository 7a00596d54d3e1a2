"""Rules on text statistics, with thresholds whose harm to good texts is bounded.

A ladder of ever stricter thresholds is fixed beforehand. Per stratum, documents that people rated good are the
holdout: each rung of the ladder rejects some of them, and an exact binomial test asks whether its true share of
false rejections stays below the allowed risk. Rungs are tested from the mildest on, and the strictest one before the
first that fails is used. Testing in this order needs no correction within a stratum; between strata, the error level is
divided by their number. With too few rated documents no rung passes, and the stratum loses nothing to these rules.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskcohort.operators.sizing import ScratchTables, broadcast_if_small

SPACE = " \\t-\\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
# Texts of fewer words, or with a larger percentage of repeated ones, always go.
MIN_WORDS, MAX_REPEATED = 20, 30
# Largest share of good documents that a stratum may lose to the ladder, and the chance that any stratum loses more.
RISK, ERROR_LEVEL = 0.03, 0.05
# Per statistic, the largest value that each rung accepts, from the mildest rung to the strictest.
LADDER = {
    "symbol_share": [0.4, 0.3, 0.2, 0.15, 0.1, 0.08, 0.05, 0.03],
    "word_length": [20.0, 17.0, 15.0, 13.0, 12.0, 11.0, 10.0, 9.0],
    "duplicate_line_share": [0.9, 0.85, 0.8, 0.75, 0.7, 0.65, 0.6, 0.5],
}


def bound_to(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` applied to a value that is computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def repeated_words(words: Column) -> Column:
    """How many words stand in a window of eight words that occurs twice or more in the same text."""

    def windows(codes: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(codes) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(codes, i, WINDOW)))

    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
        return bound_to(placed, lambda p: _length_of_union(F.array_sort(F.transform(F.filter(p, _has_twin(p)), lambda x: x["place"]))))

    def count(codes: Column) -> Column:
        # Most texts repeat no window; only the others are sorted.
        found = bound_to(windows(codes), lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
        return F.when(F.size(codes) > WINDOW, found).otherwise(0)

    return bound_to(F.transform(words, lambda w: F.xxhash64(w)), count)


def _has_twin(placed: Column) -> Callable[[Column, Column], Column]:
    """Whether a neighbour in the sorted list has the same hash."""

    def same(x: Column, i: Column) -> Column:
        return F.coalesce(F.get(placed, i - 1)["hash"] == x["hash"], F.lit(False)) | F.coalesce(F.get(placed, i + 1)["hash"] == x["hash"], F.lit(False))

    return same


def _length_of_union(starts: Column) -> Column:
    """Words covered by windows that start at the given places, in ascending order."""
    zero = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("total"))
    return F.aggregate(starts, zero, lambda a, s: F.struct(s.alias("last"), (a["total"] + F.least(s - a["last"], F.lit(WINDOW))).alias("total")), lambda a: a["total"])


def text_statistics(documents: DataFrame) -> DataFrame:
    """`documents` without its text, plus n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words.

    Words are runs of anything but blanks and control spaces; lines count if they hold a word. Null texts have no words.
    """
    text = F.coalesce("text", F.lit(""))
    words, lines = F.array_remove(F.split("_text", f"[{SPACE}]+"), ""), F.filter(F.split("_text", "\n"), lambda x: x.rlike(f"[^{SPACE}]"))
    split = documents.withColumn("_text", text).withColumns({"_words": words, "_lines": lines})
    return split.select(
        *(c for c in documents.columns if c != "text"),
        F.size("_words").cast("bigint").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
        (F.length("_text") - F.length(F.regexp_replace("_text", f"[{SYMBOLS}]+", ""))).cast("bigint").alias("n_symbols"),
        F.size("_lines").cast("bigint").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        repeated_words(F.col("_words")).cast("bigint").alias("n_repeat_words"),
    )


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))


def rungs_passed(ladder: dict[str, list[float]]) -> Column:
    """How many rungs, from the mildest on, accept a document with these statistics; documents without words pass all."""
    shares = {
        "symbol_share": F.try_divide("n_symbols", "word_chars"),
        "word_length": F.try_divide("word_chars", "n_words"),
        "duplicate_line_share": F.try_divide("n_dup_lines", "n_lines"),
    }

    def passed(name: str, limits: list[float]) -> Column:
        return F.size(F.filter(F.array(*map(F.lit, limits)), lambda limit: F.coalesce(shares[name], F.lit(0.0)) <= limit))

    return F.least(*(passed(name, limits) for name, limits in ladder.items()), F.lit(len(next(iter(ladder.values())))))


def binomial_tail(hits: Column, draws: Column, chance: float) -> Column:
    """P(at most `hits` hits in `draws` draws), summed term by term in logarithms."""
    first = F.struct((draws * log(1 - chance)).alias("term"), F.exp(draws * log(1 - chance)).alias("sum"))

    def add(a: Column, i: Column) -> Column:
        term = a["term"] + F.log((draws - i + 1) / i) + log(chance / (1 - chance))
        return F.struct(term.alias("term"), (a["sum"] + F.exp(term)).alias("sum"))

    steps = F.when(hits > 0, F.sequence(F.lit(1).cast("bigint"), hits.cast("bigint"))).otherwise(F.array().cast("array<bigint>"))
    return F.aggregate(steps, first, add, lambda a: a["sum"])


def safe_rungs(rated: DataFrame, n_rungs: int, risk: float = RISK, error_level: float = ERROR_LEVEL) -> DataFrame:
    """(stratum, rung): the strictest rung of each stratum whose false rejections are proven to stay within `risk`.

    `rated` has one row per good document: its stratum, and the rungs that it passed. Rung 0 rejects nothing.
    """
    passed = [F.count_if(F.col("passed") < rung).alias(f"lost{rung}") for rung in range(1, n_rungs + 1)]
    counts = rated.groupBy("stratum").agg(F.count("*").alias("n"), *passed)
    share = F.lit(error_level) / F.count("*").over(Window.partitionBy())
    # Above the expected number of losses at the allowed risk, the test can't succeed at any usual level.
    holds = [(F.col(f"lost{rung}") <= risk * F.col("n")) & (binomial_tail(F.col(f"lost{rung}"), F.col("n"), risk) <= F.col("level")) for rung in range(1, n_rungs + 1)]
    first_failure = F.array_position(F.array(*holds, F.lit(False)), False)
    return counts.withColumn("level", share).select("stratum", (first_failure - 1).cast("int").alias("rung"))


def apply_quality_rules(documents: DataFrame, ratings: DataFrame, stratum: str, risk: float = RISK, error_level: float = ERROR_LEVEL) -> DataFrame:
    """One row per document: doc_id, its stratum, the statistics, base_failed, passed, rung and kept.

    `documents` has doc_id, text and the column that `stratum` names; `ratings` has doc_id and good (boolean). Null
    strata form a stratum of their own. Documents without a rating, or with a null one, aren't part of the holdout; of
    several ratings, one bad one counts. Null and empty texts have no words and fail the base rules. `kept` is false if
    those fail, or if the document does not pass the rung that is safe in its stratum. No documents give no rows.
    """
    scratch = ScratchTables(documents.sparkSession)
    named = documents.select("doc_id", F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"), "text")
    measured = text_statistics(named).withColumns({"base_failed": base_failed(), "passed": rungs_passed(LADDER)})
    measured = scratch.put(measured)
    good = ratings.groupBy("doc_id").agg(F.min("good").alias("good")).where("good")
    holdout = measured.where("not base_failed").join(good, "doc_id", "left_semi")
    rungs = scratch.put(safe_rungs(holdout, len(LADDER["symbol_share"]), risk, error_level))
    rung = F.coalesce("rung", F.lit(0))
    judged = measured.join(broadcast_if_small(rungs), "stratum", "left")
    return judged.withColumns({"rung": rung, "kept": ~F.col("base_failed") & (F.col("passed") >= rung)})
