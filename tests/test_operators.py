"""Operators checked on small rows built here, including odd ones (nulls, junk
dates, malformed codes, ties), against brute-force or hand-computed answers.
All patients, codes, drug texts and readings here are made up for the tests."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskcohort.functions import clinical as C
from riskcohort.operators import validation as VAL
from riskcohort.operators.merge import merge_changes
from riskcohort.operators.stats import exact_quantiles


def test_date_and_code_cleaning(spark):
    rows = [("20080115",), ("20080115 0930",), ("2008-01-15",), ("",), (" ",), ("00000000",), ("UNKNOWN",), (None,)]
    df = spark.createDataFrame(rows, "d string")
    got = [tuple(r) for r in df.select(C.period_year("d"), C.period_date("d")).collect()]
    assert got == [(2008, 20080115), (2008, 20080115), (2008, None), (None, None), (None, None), (0, 0), (None, None), (None, None)]
    codes = spark.createDataFrame([("250. 40",), ("907.O",), ("V15.82",), ("E880",), ("",), (None,), ("724412",)], "c string")
    out = codes.select(C.icd9_is_numeric("c").alias("ok"), C.icd9_clean("c").alias("clean"))
    out = out.select("ok", "clean", C.icd9_prefix("clean").alias("prefix"), C.icd9_chapter(C.icd9_prefix("clean")).alias("ch"))
    got = [tuple(r) for r in out.collect()]
    assert got[0] == (True, "250.40", 250, 3)
    assert got[1] == (True, "907.0", 907, 17)
    assert [g[0] for g in got[2:6]] == [False, False, False, False]
    assert got[6][2] == 724412 and got[6][3] == 0


def test_drug_word(spark):
    rows = [("ZORVASTIN 20MG TAB.",), ("5 zorvastin 20mg",), ("500MG",), ("CAFÉ 10MG",), ("LOSEC.",), (None,), ("  glucomin  x",)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(C.drug_word("t")).collect()]
    assert got == ["zorvastin", "zorvastin", None, None, "losec", None, "glucomin"]


def test_hba1c_and_egfr(spark):
    df = spark.createDataFrame([(6.5,), (2.9,), (18.0,), (None,)], "x double")
    got = [r[0] for r in df.select(C.hba1c_mmol_mol("x")).collect()]
    assert got == [48, None, None, None]
    e = spark.createDataFrame([(0.7, 50, True), (1.2, 60, False), (None, 60, False)], "s double, a int, f boolean")
    vals = [r[0] for r in e.select(C.egfr_ckd_epi("s", "a", "f")).collect()]
    assert vals[0] == pytest.approx(141 * 1.0 * 1.0 * 0.993**50 * 1.018)
    assert vals[1] == pytest.approx(141 * (1.2 / 0.9) ** -1.209 * 0.993**60)
    assert vals[2] is None


def _brute_auroc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def _brute_auprc(scores, labels):
    P = sum(labels)
    thresholds = sorted(set(scores), reverse=True)
    pts = [(0.0, 1.0)]
    for t in thresholds:
        tp = sum(1 for s, y in zip(scores, labels) if s >= t and y == 1)
        fp = sum(1 for s, y in zip(scores, labels) if s >= t and y == 0)
        pts.append((tp / P, tp / (tp + fp)))
    return sum((r1 - r0) * (p0 + p1) / 2 for (r0, p0), (r1, p1) in zip(pts, pts[1:]))


def test_exact_quantiles_match_numpy_on_both_paths(spark):
    rng = np.random.default_rng(3)
    values = np.round(rng.normal(size=3000), 2)
    rows = [("a", float(v)) for v in values] + [("b", None), ("b", 1.0), ("b", 2.0), ("b", 10.0), ("b", 20.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    probs = [0.001, 0.25, 0.5, 0.999]
    for accuracy in (100, 100_000):  # bracketed path and whole-group path
        got = {r["k"]: r for r in exact_quantiles(df, ["k"], "v", probs, accuracy=accuracy).collect()}
        for i, p in enumerate(probs):
            assert got["a"][f"q{i}"] == pytest.approx(float(np.quantile(values, p)))
        assert got["b"]["q2"] == pytest.approx(6.0)


def test_folds_are_balanced_and_repeatable(spark):
    rows = [(i, int(i % 7 == 0)) for i in range(1, 501)]
    df = spark.createDataFrame(rows, "patient_id long, y int")
    a = VAL.assign_folds(df, [], 5, seed=23).toPandas()
    b = VAL.assign_folds(df.repartition(3), [], 5, seed=23).toPandas()
    assert a.sort_values("patient_id")["fold"].tolist() == b.sort_values("patient_id")["fold"].tolist()
    sizes = a.groupby(["y", "fold"]).size().unstack()
    assert (sizes.max(axis=1) - sizes.min(axis=1)).max() <= 1


def test_bootstrap_keeps_exact_class_sizes(spark):
    rows = [(i, int(i % 4 == 0), i % 2) for i in range(1, 201)]
    df = spark.createDataFrame(rows, "patient_id long, y int, fold int")
    out = VAL.stratified_bootstrap(df, ["fold"], 3, seed=5).toPandas()
    want = df.toPandas().groupby(["fold", "y"]).size()
    for r in range(3):
        got = out[out.replicate == r].groupby(["fold", "y"]).size()
        assert got.to_dict() == want.to_dict()


def test_imputation_uses_training_folds_only(spark):
    rows = [(1, 0, "t", 1.0), (2, 0, "t", None), (3, 1, "t", 10.0), (4, 1, "t", 20.0), (5, 2, "t", 100.0)]
    df = spark.createDataFrame(rows, "patient_id long, fold int, test string, value double")
    out = {r["patient_id"]: r["value"] for r in VAL.impute_folds(df, "test", 3, "median").collect()}
    # Patient 2 is in fold 0: the training folds 1 and 2 hold 10, 20 and 100.
    assert out[2] == 20.0 and out[1] == 1.0
    changed = df.union(spark.createDataFrame([(6, 0, "t", 1000.0)], df.schema))
    again = {r["patient_id"]: r["value"] for r in VAL.impute_folds(changed, "test", 3, "median").collect()}
    assert again[2] == 20.0


def test_scaling_leaves_values_where_they_are(spark):
    """Held-out values meet broadcast statistics of the other folds; no join sorts or shuffles the values."""
    import numpy as np

    values = {i: float((i * 37) % 101) if i % 6 else None for i in range(60)}
    rows = spark.createDataFrame([(i, i % 3, "a", v) for i, v in values.items()], "patient_id long, fold int, test string, value double")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        scaled = VAL.standardize_folds(rows, "test", 3)
        plan = scaled._jdf.queryExecution().executedPlan().toString()
        assert "LeftOuter" in plan and not [line for line in plan.splitlines() if "SortMergeJoin" in line and "LeftOuter" in line]
        got = {r["patient_id"]: r["z"] for r in scaled.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    for fold in range(3):
        train = [v for i, v in values.items() if i % 3 != fold]
        fill = np.median([v for v in train if v is not None])
        filled = np.array([fill if v is None else v for v in train])
        for i in range(fold, 60, 3):
            assert abs(got[i] - ((fill if values[i] is None else values[i]) - filled.mean()) / filled.std()) < 1e-9


def test_merge_is_order_free_and_idempotent(spark):
    import datetime as dt

    t = [dt.datetime(2010, 1, d) for d in range(1, 5)]
    rows = [(1, 1, "19500101", t[0]), (1, None, "19510101", t[1]), (1, 2, None, t[2]), (2, None, None, t[0]), (2, 1, "1960", t[0]), (2, 2, "1961", t[0])]
    df = spark.createDataFrame(rows, "patient_id long, sex_code int, birth_date string, updated_at timestamp")
    first, second = df.where(F.col("updated_at") <= t[1]), df.where(F.col("updated_at") > t[1])
    once = merge_changes(merge_changes(None, first, "patient_id", ["sex_code", "birth_date"], "updated_at"), second, "patient_id", ["sex_code", "birth_date"], "updated_at")
    twice = merge_changes(once, second, "patient_id", ["sex_code", "birth_date"], "updated_at")
    reverse = merge_changes(merge_changes(None, second, "patient_id", ["sex_code", "birth_date"], "updated_at"), first, "patient_id", ["sex_code", "birth_date"], "updated_at")
    want = {1: (2, "19510101", t[2]), 2: (2, "1961", t[0])}
    for out in (once, twice, reverse):
        assert {r[0]: tuple(r[1:4]) for r in out.collect()} == want


def test_merge_keeps_the_time_of_each_value(spark):
    import datetime as dt

    t = [dt.datetime(2010, 1, d) for d in range(1, 5)]
    schema = "patient_id long, sex_code int, updated_at timestamp"
    early = spark.createDataFrame([(1, 1, t[0]), (1, None, t[3])], schema)
    late = spark.createDataFrame([(1, 2, t[2])], schema)
    for batches in ((early, late), (late, early)):
        out = None
        for batch in batches:
            out = merge_changes(out, batch, "patient_id", ["sex_code"], "updated_at")
        assert [r[:3] for r in out.collect()] == [(1, 2, t[3])]


def test_quantiles_of_large_groups_rank_only_narrow_brackets(spark):
    import numpy as np

    from riskcohort.operators.stats import exact_quantiles

    df = spark.range(5000).select((F.col("id") % 2).alias("g"), (F.pmod(F.xxhash64("id"), F.lit(100_003)) / 7).alias("v"))
    probs = [0.001, 0.3, 0.999]
    rows = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", probs, accuracy=1000).collect()}
    for g, part in df.toPandas().groupby("g"):
        assert np.allclose([rows[g][f"q{i}"] for i in range(3)], np.quantile(part["v"], probs))
