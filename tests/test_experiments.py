"""Experiments, label revisions and as-of lookups: reference SQL run twice, small hand-made rows, and whole runs on the smallest tables."""

from __future__ import annotations

import os

import numpy as np
import pytest

import frames
from riskcohort.operators.dated import latest_by_year, latest_values, number_dates
from riskcohort.operators.modeling import auroc
from riskcohort.plans import experiment_jobs, model_jobs
from riskcohort.plans.experiment_jobs import auroc_summary, rank_by_score
from riskcohort.plans.study import Study


def test_latest_values_reach_the_next_one(spark):
    dates = number_dates([spark.createDataFrame([(1, d) for d in (20080105, 20080301, 20080301, 20090101)] + [(2, 20080101)], "patient_id long, date int")])
    values = spark.createDataFrame([(1, 20080105, "a", 1.0), (1, 20090101, "a", 2.0), (1, 20080301, "b", 3.0)], "patient_id long, date int, feature string, value double")
    got = {(r["patient_id"], r["date"], r["feature"]): r["value"] for r in latest_values(dates, values).collect()}
    assert got == {(1, 20080105, "a"): 1.0, (1, 20080301, "a"): 1.0, (1, 20090101, "a"): 2.0, (1, 20080301, "b"): 3.0, (1, 20090101, "b"): 3.0}


def test_each_case_is_seen_in_its_own_year(spark):
    cases = spark.createDataFrame([("x", 1, 2010), ("y", 1, 2008), ("x", 2, 2010)], "outcome string, patient_id long, onset_year int")
    yearly = spark.createDataFrame([(1, 2007, "a", 5.0), (1, 2009, "a", 7.0), (1, 2010, "a", None), (1, 2011, "a", 9.0), (2, 2011, "a", 1.0)], "patient_id long, year int, feature string, value double")
    got = {(r["outcome"], r["patient_id"]): r["value"] for r in latest_by_year(cases, yearly, "onset_year").collect()}
    assert got == {("x", 1): 7.0, ("y", 1): 5.0}


def test_ranks_go_by_score_then_patient(spark):
    rng = np.random.default_rng(2)
    rows = [("a", i, float(s)) for i, s in enumerate(rng.integers(0, 40, 500) / 40)] + [("none", i, None) for i in range(9, 0, -1)]
    got = {(r["outcome"], r["patient_id"]): r["rank"] for r in rank_by_score(spark.createDataFrame(rows, "outcome string, patient_id long, score double"), ["outcome"]).collect()}
    order = sorted((r for r in rows if r[0] == "a"), key=lambda r: (-r[2], r[1]))
    assert [got["a", i] for _, i, _ in order] == list(range(1, 501)) and [got["none", i] for i in range(1, 10)] == list(range(1, 10))


def test_auroc_summary_leaves_out_one_label_folds(spark):
    rng = np.random.default_rng(4)
    rows = [("g", i, i % 3, int(rng.random() < 0.4) if i % 3 else 0, float(rng.integers(0, 9))) for i in range(90)]
    got = auroc_summary(spark.createDataFrame(rows, "k string, patient_id long, fold int, y int, score double"), ["k"]).first()
    folds = [[(y, s) for _, _, f, y, s in rows if f == k] for k in (1, 2)]
    areas = [auroc(np.array([s for _, s in f]), np.array([y for y, _ in f])) for f in folds]
    assert (got["n_patients"], got["n_cases"]) == (90, sum(r[3] for r in rows))
    assert (got["mean_auroc"], got["std_auroc"]) == pytest.approx((np.mean(areas), np.std(areas)))


def test_comparisons_score_every_patient_in_every_run(spark, data_root, scratch_dir):
    """All runs with few settings each; the stored predictions hold each patient once per run."""
    folder, study = os.path.join(data_root, "sf0.001"), Study(spark, os.path.join(data_root, "sf0.001"))
    sizes = {(r["population"], r["outcome"]): r["count"] for r in study.labels.groupBy("population", "outcome").count().collect()}
    sets = experiment_jobs.predictor_set_comparison(spark, folder, f"{scratch_dir}/sets", candidates=2).collect()
    assert len(sets) == 6 * len(sizes) and all(r["n_patients"] == sizes[r["population"], r["outcome"]] for r in sets)
    stored = spark.read.parquet(f"{scratch_dir}/sets")
    assert stored.count() == 6 * sum(sizes.values()) == stored.select("population", "model", "predictor_set", "outcome", "patient_id").distinct().count()
    free = {r["population"]: r["count"] for r in study.complication_free.groupBy("population").count().collect()}
    joint = experiment_jobs.joint_label_comparison(spark, folder, f"{scratch_dir}/labels", candidates=2).collect()
    assert len(joint) == 19 * len(free) and all(r["n_patients"] == free[r["population"]] for r in joint)
    assert {r["outcome"] for r in joint if r["variant"] == "joint"} == set(model_jobs.TASKS)
