"""Language identification by interpolated Kneser-Ney character models.

A text is scored word by word: every letter, and the word's end, given up to
three characters before it in the same word. Character n-grams are packed into
integers and kept in sorted arrays with one column of log-probabilities per
language, so a lookup is a binary search. The language with the lowest
cross-entropy per character wins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskcohort.llm.text_batches import split_words, text_slices, texts_of

ORDER, BITS = 4, 12
SPACE = 0x20
# The models are fitted on about this many documents per language.
SAMPLE_PER_LANGUAGE = 3_000
UNDETERMINED = "und"
# Characters after which more text no longer makes a prediction surer.
SURE_LENGTH = 60


@cache
def _symbols() -> np.ndarray:
    """Symbol of each code point: letters in lower case, folded to 12 bits above U+0800; everything else is a space."""
    table = np.full(0x110000, SPACE, np.uint16)
    for cp in range(0x110000):
        if chr(cp).isalpha():
            low = ord(chr(cp).lower()[0])
            table[cp] = low if low < 0x800 else 0x800 | (low * 2654435761 >> 16) & 0x7FF
    return table


def _word_grams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The packed n-gram that ends at each letter or word end, and the word it belongs to."""
    pad = " " * (ORDER - 1)
    points = np.frombuffer((pad + pad.join(words.to_pylist()) + pad).encode("utf-32-le", "surrogatepass"), np.uint32)
    word = np.cumsum(points == SPACE) // (ORDER - 1) - 1
    symbols = _symbols()[points].astype(np.int64)
    grams = symbols.copy()
    for back in range(1, ORDER):
        grams[back:] |= symbols[:-back] << (BITS * back)
    before = np.concatenate([[SPACE], symbols[:-1]])
    inside = (symbols != SPACE) | (before != SPACE)
    return grams[inside], word[inside]


class Level(NamedTuple):
    """One n-gram order: sorted grams with log-probabilities, sorted contexts with log-weights of the shorter order."""

    grams: np.ndarray
    log_p: np.ndarray
    contexts: np.ndarray
    log_rest: np.ndarray


class LanguageModels(NamedTuple):
    languages: list[str]
    levels: list[Level]  # by order, from 1
    max_entropy: np.ndarray | None = None  # per language, for rejection

    def log_p(self, grams: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Log-probability of each gram's last symbol per language."""
        level = self.levels[order - 1]
        at = np.minimum(np.searchsorted(level.grams, grams), len(level.grams) - 1)
        out, missing = level.log_p[at], np.flatnonzero(level.grams[at] != grams)
        if len(missing):
            if order == 1:
                out[missing] = level.log_rest[0]
            else:
                context = grams[missing] >> BITS
                at = np.minimum(np.searchsorted(level.contexts, context), len(level.contexts) - 1)
                rest = np.where((level.contexts[at] == context)[:, None], level.log_rest[at], 0)
                out[missing] = rest + self.log_p(grams[missing] & ((1 << BITS * (order - 1)) - 1), order - 1)
        return out


def kneser_ney(languages: list[str], grams: np.ndarray, counts: np.ndarray) -> LanguageModels:
    """Models from the sorted distinct n-grams of the longest order and their counts, one column per language."""
    tables = [(grams, counts)]
    for order in range(ORDER - 1, 0, -1):  # shorter orders count distinct symbols to the left, not occurrences
        longer, seen = tables[0]
        shorter, at = np.unique(longer & ((1 << BITS * order) - 1), return_inverse=True)
        tables.insert(0, (shorter, np.stack([np.bincount(at, col > 0, len(shorter)) for col in seen.T], 1)))
    levels, lower = [], None
    for order, (keys, seen) in enumerate(tables, 1):
        contexts, at = np.unique(keys >> BITS, return_inverse=True)
        once, twice = (seen == 1).sum(0), (seen == 2).sum(0)
        discount = np.clip(once / np.maximum(once + 2 * twice, 1), 0.1, 0.9)
        total = np.stack([np.bincount(at, c, len(contexts)) for c in seen.T], 1)
        kinds = np.stack([np.bincount(at, c > 0, len(contexts)) for c in seen.T], 1)
        rest = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
        if lower is None:
            below = np.full(seen.shape, 1 / (1 << BITS))
        else:
            below = np.exp(lower.log_p[np.searchsorted(lower.grams, keys & ((1 << BITS * (order - 1)) - 1))])
        p = np.maximum(seen - discount, 0) / np.maximum(total, 1)[at] + rest[at] * below
        log_rest = np.log(rest) + (np.log(1 / (1 << BITS)) if order == 1 else 0)
        lower = Level(keys, np.log(p).astype(np.float32), contexts, log_rest.astype(np.float32))
        levels.append(lower)
    return LanguageModels(languages, levels)


def _count_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        texts, langs = texts_of(batch), batch["lang"]
        for lang in langs.unique().to_pylist():
            words = split_words(texts.filter(pc.equal(langs, lang)))
            grams, word = _word_grams(words.distinct)
            times = np.bincount(words.codes, minlength=len(words.distinct))
            distinct, at = np.unique(grams, return_inverse=True)
            counts = np.bincount(at, times[word], len(distinct)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(distinct), pa.string()), pa.array(distinct), pa.array(counts)], ["lang", "gram", "n"])


def fit_languages(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, reject_share: float = 0.0) -> LanguageModels | None:
    """Fit one model per value of lang on about `per_language` of its documents (doc_id, text, lang), chosen by hash.

    Rows without text or lang are left out; None if no row is left. With `reject_share`, texts whose cross-entropy
    is one that only this share of the language's own documents exceeds are later marked as rejected.
    """
    rows = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return None
    share = F.element_at(F.create_map(*(F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, per_language / n)))), F.col("lang"))
    sample = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    found = sample.mapInArrow(_count_grams, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(found["lang"].to_pylist()))
    if not languages:
        return None
    grams, at = np.unique(found["gram"].to_numpy(), return_inverse=True)
    counts = np.zeros((len(grams), len(languages)))
    counts[at, np.searchsorted(languages, found["lang"].to_pylist())] = found["n"].to_numpy()
    models = kneser_ney(languages, grams, counts)
    if reject_share > 0:
        scored = sample.join(identify_language(sample, models).select("doc_id", "entropy"), "doc_id").where("entropy is not null")
        limits = {r["lang"]: r["most"] for r in scored.groupBy("lang").agg(F.percentile_approx("entropy", 1 - reject_share).alias("most")).collect()}
        models = models._replace(max_entropy=np.array([limits.get(x, np.inf) for x in languages]))
    return models


def _identify(batches: Iterable[pa.RecordBatch], models: LanguageModels | None) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        n = batch.num_rows
        lang, score, entropy, rejected = np.full(n, UNDETERMINED, object), np.zeros(n), np.full(n, np.nan), np.zeros(n, bool)
        if models:
            words = split_words(texts_of(batch))
            grams, word = _word_grams(words.distinct)
            log_p, size, owner = models.log_p(grams), len(words.distinct), words.owner()
            per_word = np.stack([np.bincount(word, col, size) for col in log_p.T], 1)
            total = np.stack([np.bincount(owner, col[words.codes], n) for col in per_word.T], 1)
            length = np.bincount(owner, np.bincount(word, minlength=size)[words.codes], n)
            has = length > 0
            mean = total / np.maximum(length, 1)[:, None]
            best = mean.argmax(1)
            odds = np.exp((mean - mean.max(1, keepdims=True)) * np.minimum(length, SURE_LENGTH)[:, None])
            entropy[has] = -mean.max(1)[has]
            if models.max_entropy is not None:
                rejected = has & (entropy > models.max_entropy[best])
            lang[has] = np.array(models.languages, object)[best[has]]
            score[has] = (1 / odds.sum(1))[has]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(lang, pa.string()), pa.array(score), pa.array(entropy, from_pandas=True), pa.array(rejected)], ["doc_id", "lang_pred", "score", "entropy", "rejected"])


def identify_language(documents: DataFrame, models: LanguageModels | None) -> DataFrame:
    """doc_id, lang_pred, score (0 to 1), entropy (nats per character) and rejected for every document, from its whole text alone.

    A rejected text is too unlike all languages that were learned; lang_pred is the nearest of them.
    Null texts and texts without a letter are `und` with score 0 and no entropy, as are all texts without a model.
    Repeated rows give repeated results; other columns are dropped.
    """
    return documents.select("doc_id", "text").mapInArrow(partial(_identify, models=models), "doc_id bigint, lang_pred string, score double, entropy double, rejected boolean")


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents that models must not learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2
