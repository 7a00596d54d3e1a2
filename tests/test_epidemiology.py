"""Follow-up statistics on small made-up patients, and validation over time against labels derived in SQL."""

from __future__ import annotations

import math
import os
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

import frames
from riskcohort.operators.epidemiology import adjusted_associations, free_of_outcome, matched_histories, treatment_paths


def test_survival_of_five_patients(spark):
    rows = [("g", 1, True), ("g", 1, False), ("g", 2, False), ("g", 3, True), ("g", 3, True), ("none left", 1, True)]
    got = free_of_outcome(spark.createDataFrame(rows, "k string, time int, event boolean"), ["k"], 5).orderBy("k", "year").collect()
    assert [tuple(r)[:5] for r in got] == [("g", 1, 5, 1, 1), ("g", 2, 3, 0, 1), ("g", 3, 2, 2, 0), ("none left", 1, 1, 1, 0)]
    assert [r["survival"] for r in got] == pytest.approx([0.8, 0.8, 0, 0])
    assert [r["std_error"] for r in got[:2]] == pytest.approx([0.8 * math.sqrt(1 / 20)] * 2) and got[2]["std_error"] is got[3]["std_error"] is None


def test_cases_are_compared_with_all_their_controls(spark):
    people = "o string, patient_id long, y int, index_year int, sex int, birthyear int"
    labels = [("a", 1, 1, 2010, 0, 1950), ("a", 2, 0, None, 0, 1952), ("a", 3, 0, None, 0, 1948), ("a", 4, 0, None, 0, 1953), ("a", 5, 0, None, 1, 1950), ("a", 6, 0, None, None, 1950), ("a", 7, 1, 2010, 0, 1990)]
    values = [(1, 2010, 5.0), (1, 2009, 6.0), (1, 2004, 9.0), (2, 2010, 1.0), (3, 2010, 2.0), (4, 2010, 50.0), (5, 2010, 60.0), (6, 2010, 70.0), (7, 2010, 8.0), (2, 2009, None)]
    values = spark.createDataFrame([(p, y, "bmi", v) for p, y, v in values], "patient_id long, year int, measure string, value double")
    got = matched_histories(spark.createDataFrame(labels, people), values, ["o"], 5, 2).collect()
    assert [tuple(r) for r in got] == [("a", "bmi", 0, 1, 5.0, 1.5, None)]


def test_associations_equal_sums_over_strata(spark):
    rng = np.random.default_rng(7)
    people = [(g, i, int(rng.random() < 0.4), int(rng.integers(2)), int(rng.integers(3))) for g in "ab" for i in range(150)] + [("a", 999, 1, 0, 9)]
    seen = [(i, f"f{k}") for i in range(150) for k in range(6) if rng.random() < (0.02, 0.2, 0.3, 0.5, 0.8, 1.0)[k]] + [(999, "alone"), (5, "f1"), (5, "f1")]
    schema = "o string, patient_id long, y int, sex int, decade int"
    got = adjusted_associations(spark.createDataFrame(people, schema), spark.createDataFrame(seen, "patient_id long, feature string"), ["o"], ["sex", "decade"]).collect()

    strata, want = defaultdict(list), {}
    for g, i, y, sex, decade in people:
        strata[g, sex, decade].append((i, y))
    exposed = set(seen)
    for g, f in product("ab", sorted({f for _, f in seen})):
        total, cases, expected, with_, against, spread = np.zeros(6)
        for (group, *_), members in strata.items():
            n, k = len(members), sum(y for _, y in members)
            x, a = sum((i, f) in exposed for i, _ in members), sum(y for i, y in members if (i, f) in exposed)
            if group == g:
                total, cases, expected = total + x, cases + a, expected + x * k / n
                with_, against = with_ + a * (n - x - k + a) / n, against + (x - a) * (k - a) / n
                spread += x * k * (n - x) * (n - k) / (n * n * (n - 1)) if n > 1 else 0
        if total:
            p = math.erfc(math.sqrt((cases - expected) ** 2 / spread / 2)) if spread and expected >= 5 else None
            want[g, f] = (total, cases, expected, with_ / against if against else None, p)
    assert len(got) == len(want)
    for r in got:
        assert tuple(r)[2:7] == pytest.approx(want[r["o"], r["feature"]])
        tests = sorted(w[4] for (g, _), w in want.items() if g == r["o"] and w[4] is not None)
        q = r["p_value"] and min(p * len(tests) / (j + 1) for j, p in enumerate(tests) if p >= r["p_value"] - 1e-12)
        assert r["q_value"] == pytest.approx(q)
    assert any(r["p_value"] is None for r in got) and any(r["p_value"] is not None for r in got)


def test_paths_follow_first_dates(spark):
    members = spark.createDataFrame([(1,), (2,), (3,), (4,)], "patient_id long")
    taken = [(1, 20, "2005-01-01"), (1, 20, "2006-01-01"), (1, 3, "2005-01-11"), (1, 100, "2005-01-11"), (2, 20, "2007-01-01"), (2, 100, "2007-01-05"), (3, 20, "2004-01-01"), (9, 20, "2004-01-01")]
    got = treatment_paths(members, spark.createDataFrame(taken, "patient_id long, drug_id int, date string").selectExpr("patient_id", "drug_id", "date(date) as date"))
    assert {tuple(r) for r in got.collect()} == {("", 4, 1, None), ("20", 3, 1, None), ("20>3+100", 1, 1, 10.0), ("20>100", 1, 1, 4.0)}
