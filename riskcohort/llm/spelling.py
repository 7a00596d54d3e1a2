"""Spelling variants: words one letter apart, found by a set-similarity join on their letters.

A word's letters, with repeats, are a binary vector. Words that differ by a replaced letter are equally long and their
vectors differ in two places; words that differ by an inserted one differ in one place. The alphabet is cut into
parts, so those places lie in two parts, or in one, and the letters outside these are the same in both words. Besides,
one of a word's halves stays as it is. Each word gets a signature for every choice of parts to leave out and of a half:
its other letters, that half and the length. Near words share a signature; words that do are joined on it and verified.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcohort.llm.text_batches import text_slices, texts_of
from riskcohort.operators.sizing import ScratchTables

# Letters after lower-casing A to Z.
RUN = re.compile("[a-zÀ-ÿ]+")
PLAIN_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
# Words need this many letters and occurrences.
MIN_LETTERS, MIN_COUNT = 5, 3
# Parts that the alphabet is cut into.
PARTS = 4
# A word is a variant of a near one that is this many times as frequent.
DOMINANCE = 2


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        counts = [Counter(RUN.findall(t.encode().translate(PLAIN_LOWER).decode())) for t in texts_of(batch).to_pylist()]
        owners = pa.array([i for i, c in enumerate(counts) for _ in c], pa.int64())
        words, times = pa.array([w for c in counts for w in c], pa.string()), pa.array([n for c in counts for n in c.values()], pa.int64())
        yield pa.RecordBatch.from_arrays([batch["doc_id"].take(owners), words, times], ["doc_id", "word", "times"])


def letter_runs(documents: DataFrame) -> DataFrame:
    """(doc_id, word, times): each different maximal run of letters of a text, A to Z in lower case, and how often it occurs there.

    Letters are A to Z and the range from À to ÿ. Null texts have none.
    """
    return documents.select("doc_id", "text").mapInArrow(_runs, "doc_id bigint, word string, times bigint")


def count_words(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n) for words that are long and frequent enough."""
    return words.where(F.length("word") >= min_letters).groupBy("word").agg(F.sum("times").alias("n")).where(F.col("n") >= min_count)


def alphabet_parts(words: DataFrame) -> list[str]:
    """The letters of all words, dealt to parts by falling frequency so that each part tells words apart about as well."""
    letters = words.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).where("letter != ''")
    ranked = [r["letter"] for r in letters.groupBy("letter").count().orderBy(F.desc("count"), "letter").collect()]
    there_and_back = [*range(PARTS), *reversed(range(PARTS))]
    return ["".join(x for i, x in enumerate(ranked) if there_and_back[i % (2 * PARTS)] == part) for part in range(PARTS)]


def signatures(words: DataFrame, parts: list[str]) -> DataFrame:
    """The words with one row for each of their signatures, as 64-bit hashes."""
    size, word = F.length("word"), F.col("word")
    pairs = ["".join(two) for two in combinations(parts, 2)]
    # What to leave out, and the longer word's length. The shorter word looks for a longer one with an inserted letter,
    # which lies in one of the two pairs that have no part in common.
    kinds = [*((pair, size) for pair in pairs), (pairs[0], size + 1), (pairs[-1], size + 1)]
    hashes = []
    for left_out, length in kinds:
        letters, start = F.translate("letters", left_out, ""), (length / 2).cast("int")
        hashes.append(F.xxhash64(F.lit(f"first {left_out}"), length, word.substr(F.lit(1), start), letters))
        hashes.append(F.xxhash64(F.lit(f"last {left_out}"), length, F.right(word, length - start), letters))
    spelled = words.withColumn("letters", F.array_join(F.array_sort(F.split("word", "")), ""))
    return spelled.select(*words.columns, F.explode(F.array(*hashes)).alias("signature"))


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for all words of a table (word, n) that differ by exactly one letter, in both directions."""
    signed = signatures(words, alphabet_parts(words))
    left, right = signed.alias("a"), signed.alias("b")
    same = (F.col("a.signature") == F.col("b.signature")) & (F.col("a.word") < F.col("b.word")) & (F.levenshtein("a.word", "b.word", 1) == 1)
    pairs = left.join(right, same).select(F.col("a.word").alias("a"), F.col("a.n").alias("a_n"), F.col("b.word").alias("b"), F.col("b.n").alias("b_n")).distinct()
    return pairs.select(F.inline(F.expr("array(struct(a as word, b as near, b_n as near_n), struct(b as word, a as near, a_n as near_n))")))


def follow_forms(words: DataFrame, scratch: ScratchTables) -> DataFrame:
    """(word, root): the last word reached from each word by its form, that one's form, and so on.

    Every round doubles the number of steps that a row has followed, so a few rounds do: counts double at each step.
    """
    roots, moved = scratch.put(words.select("word", F.coalesce("form", "word").alias("root"))), True
    while moved:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = scratch.put(roots.join(ahead, "root").select("word", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved")))
        moved = bool(further.where("moved").limit(1).count())
        scratch.drop(roots)
        roots = further
    return roots.select("word", "root")


def spelling_variants(words: DataFrame, dominance: int = DOMINANCE) -> DataFrame:
    """One row per word: word, n, n_near, form, form_n and root.

    `words` has a word and how many `times` it occurs, in one row or several; other columns are dropped, and so are
    null words. Rare and short words are left out.
    `form` is the most frequent near word, the first in code-point order among equals, if it is at least `dominance`
    times as frequent; `root` is where the forms lead in the end, or the word itself. An empty table gives no rows.
    """
    scratch = ScratchTables(words.sparkSession)
    counted = scratch.put(count_words(words))
    best = near_words(counted).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    joined = counted.join(best, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), "best.near", (-F.col("best.col1")).alias("near_n"))
    dominant = F.col("near_n") >= dominance * F.col("n")
    formed = scratch.put(joined.select("word", "n", "n_near", F.when(dominant, F.col("near")).alias("form"), F.when(dominant, F.col("near_n")).alias("form_n")))
    result = scratch.put(formed.join(follow_forms(formed, scratch), "word").select("word", "form", "root", "n", "n_near", "form_n"))
    scratch.drop(*(t for t, _ in scratch.tables if t is not result))
    return result
