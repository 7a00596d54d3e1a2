"""Quality rules, spelling variants and whitening against brute force. All texts, words and vectors here are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskcohort.llm.quality_rules import LADDER, apply_quality_rules, binomial_tail, safe_rungs, text_statistics
from riskcohort.llm.spelling import count_words, letter_runs, near_words, spelling_variants
from riskcohort.llm.whitening import Spectrum, count_above, leading_spectrum, whiten_vectors

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def statistics_by_hand(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words, seen = WORD.findall(text), defaultdict(list)
    for i in range(len(words) - 7):
        seen[tuple(words[i : i + 8])].append(i)
    repeated = {i + k for places in seen.values() if len(places) > 1 for i in places for k in range(8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_text_statistics_match_brute_force(spark):
    rng = random.Random(1)
    texts = [None, "", " \n\t\x0b\x0c\r ", "one", "a b c d e f g h", "a b c d e f g h a b c d e f g h", "x " * 9, "x " * 5000, "Ünï 東京 \U0001f600 b <|#*$%&>", "same\n\nsame\n same\nsame"]
    texts += [rng.choice(["", " "]).join(rng.choice(["a", "b", " ", "\n", "c#", "a b a b a b a b a"]) for _ in range(rng.randrange(60))) for _ in range(150)]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    got = text_statistics(spark.createDataFrame(rows, "doc_id long, text string, n_lines_before string"))
    found = {r["doc_id"]: tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) for r in got.collect()}
    assert found == {i: statistics_by_hand(t) for i, t in enumerate(texts)}


def test_binomial_tail_is_exact(spark):
    cases = [(k, n) for n in (1, 10, 500, 3000) for k in (0, 1, 7, 30) if k <= n]
    got = spark.createDataFrame(cases, "k long, n long").select("k", "n", binomial_tail(F.col("k"), F.col("n"), 0.03).alias("p")).collect()
    for r in got:
        exact = sum(math.comb(r["n"], i) * 0.03**i * 0.97 ** (r["n"] - i) for i in range(r["k"] + 1))
        assert r["p"] == pytest.approx(exact, rel=1e-9)


def test_rungs_stop_before_the_first_that_may_harm_too_many(spark):
    """In 'plain' nothing good is lost; in 'marked' one good text in ten fails rung 3 and rung 4 alike; 'few' proves nothing."""
    rows = [("plain", 4)] * 400 + [("marked", 4)] * 360 + [("marked", 2)] * 40 + [("few", 4)] * 30
    got = safe_rungs(spark.createDataFrame(rows, "stratum string, passed int"), 4, risk=0.03, error_level=0.05)
    assert {r["stratum"]: r["rung"] for r in got.collect()} == {"plain": 4, "marked": 2, "few": 0}


def test_rules_reject_poor_texts_and_bound_false_rejections(spark):
    """Texts of the language 'xx' carry marks although they are good; in 'en' only the poor ones do."""
    rng = random.Random(3)

    def text(marked: bool) -> str:
        return " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) + ("#$" if marked else "") for _ in range(40))

    rows, rated = [], []
    for i in range(900):
        lang, poor = ("xx", i % 5 == 0) if i % 3 == 0 else ("en", i % 5 == 0)
        rows.append((i, text(poor or lang == "xx"), lang))
        rated.append((i, not poor))
    rows += [(1000, None, None), (1001, "", "en"), (1002, "word " * 200, "en"), (1003, text(False), None), (1003, text(False), None)]
    docs, ratings = spark.createDataFrame(rows, "doc_id long, text string, lang string"), spark.createDataFrame([*rated, (1003, None)], "doc_id long, good boolean")
    got = apply_quality_rules(docs, ratings, "lang").toPandas()
    assert len(got) == len(rows)
    kept = got.set_index("doc_id").kept
    assert not kept[[1000, 1001, 1002]].any() and kept[1003].all()
    assert [bool(kept[i]) for i, _, lang in rows[:900] if lang == "en"] == [i % 5 != 0 for i, _, lang in rows[:900] if lang == "en"]
    assert kept[[i for i, _, lang in rows[:900] if lang == "xx"]].all()
    assert apply_quality_rules(docs.limit(0), ratings, "lang").count() == 0
    assert apply_quality_rules(docs, ratings.limit(0), "lang").where("kept = base_failed").count() == 0
    assert all(len(limits) == 8 and limits == sorted(limits, reverse=True) for limits in LADDER.values())


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_near_words_match_brute_force(spark):
    rng = random.Random(5)
    words = sorted({"".join(rng.choice("abcé") for _ in range(rng.randrange(4, 8))) for _ in range(400)} | {"aaaaa", "aaaaaa", "zzzzz"})
    table = spark.createDataFrame([(w, 3) for w in words], "word string, n long")
    got = {(r["word"], r["near"]) for r in near_words(table).collect()}
    assert got == {(a, b) for a, b in product(words, words) if a != b and one_letter_apart(a, b)}


def test_spelling_forms_lead_to_roots(spark):
    counts = {"colour": 40, "colur": 9, "colr": 50, "colurs": 4, "coluur": 20, "alone": 3, "rarely": 2, "tiedab": 3, "tiedaa": 6, "tiedac": 6}
    words = spark.createDataFrame([(w, "x", 1) for w in counts] + [(w, "x", n - 1) for w, n in counts.items()] + [(None, "x", 9)], "word string, form string, times long")
    got = {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in spelling_variants(words).collect()}
    assert got == {
        "colour": (None, "colour", 40, 2, None),
        "colur": ("colour", "colour", 9, 3, 40),
        "colurs": ("colur", "colour", 4, 1, 9),
        "coluur": ("colour", "colour", 20, 2, 40),
        "alone": (None, "alone", 3, 0, None),
        "tiedab": ("tiedaa", "tiedaa", 3, 2, 6),
        "tiedaa": (None, "tiedaa", 6, 2, None),
        "tiedac": (None, "tiedac", 6, 2, None),
    }
    assert spelling_variants(words.limit(0)).count() == 0


def test_letter_runs_lower_only_plain_capitals(spark):
    texts = [None, "", "ÉTÉ Straße--L'Été ab1CD", "9 _ -", "ÀÿŁx" + "Q" * 30_000]
    got = letter_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    plain = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    want = Counter((i, run.translate(plain)) for i, t in enumerate(texts) for run in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    assert {(r["doc_id"], r["word"]): r["times"] for r in got.collect()} == want
    assert {r["word"] for r in count_words(got, 3, 1).collect()} == {w for _, w in want if len(w) >= 3}


def test_inertia_counts_and_leading_eigenvalues():
    rng = np.random.default_rng(2)
    turn = np.linalg.qr(rng.normal(size=(30, 30)))[0]
    # Equal, nearly equal, tiny and zero eigenvalues.
    values = np.array([9, 5, 5, 5, 4.0001, 4, 3, 1e-3, 1e-3, *[0.5] * 5, *[0.0] * 16])
    matrix = turn @ np.diag(values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    for shift in (-1.0, 1e-6, 0.1, 0.7, 4.00005, 4.5, 6, 10):
        assert count_above(matrix, shift) == (values > shift).sum()
    assert count_above(np.array([[0.0, 2.0], [2.0, 0.0]]), 0.0) == 1 and count_above(np.zeros((3, 3)), 0.0) == 0
    found: Spectrum = leading_spectrum(matrix, 20)
    assert found.values == pytest.approx(np.sort(values)[::-1][:14], abs=1e-9)
    assert np.abs(found.vectors.T @ found.vectors - np.eye(14)).max() < 1e-9
    assert np.abs(matrix @ found.vectors - found.vectors * found.values).max() < 1e-9


def test_whitening_matches_plain_linear_algebra(spark):
    rng = np.random.default_rng(4)
    x = np.round(rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * 50).astype(int) + 10**12
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900 + i, x[0].tolist()) for i in range(50)]
    odd = [(2000, None), (2001, [1, None, 3, 4, 5, 6]), (2002, []), (2003, [7])]
    got = whiten_vectors(spark.createDataFrame(rows + odd, "vec_id long, vector array<long>"), 4).toPandas().sort_values(["vec_id", "component"])
    assert len(got) == 350 * 4 and set(got.component) == {1, 2, 3, 4} and (got.n == len(np.unique(x, axis=0))).all()
    distinct = np.unique(x, axis=0)
    y = distinct - distinct[0]
    centred = y - y.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(y))
    order = values.argsort()[::-1][:4]
    want = (np.array([v for _, v in rows]) - distinct[0] - y.mean(0)) @ vectors[:, order] / np.sqrt(values[order])
    have = got.whitened.to_numpy().reshape(-1, 4)
    assert np.abs(np.abs(have) - np.abs(want)).max() < 1e-8
    assert got.identity_error.nunique() == 1 and got.identity_error.max() < 1e-9
    assert got.explained.to_numpy()[:4] == pytest.approx(values[order] / values.sum())
    sums, n = [sum(int(v) for v in c) for c in distinct.T], len(distinct)
    assert got.deviation.to_list()[::4] == [sum((n * int(v) - s) ** 2 for v, s in zip(row, sums)) for _, row in rows]


def test_whitening_of_nothing_and_of_equal_vectors(spark):
    kind = "vec_id long, vector array<long>, component int"
    assert whiten_vectors(spark.createDataFrame([], kind)).count() == 0
    assert whiten_vectors(spark.createDataFrame([(1, [5, 5], 1), (2, [5, 5], 1)], kind)).count() == 0
    line = whiten_vectors(spark.createDataFrame([(1, [0, 5], 1), (2, [2, 5], 1), (3, [4, 5], 1)], kind)).toPandas()
    assert set(line.component) == {1} and line.explained.iloc[0] == pytest.approx(1)
