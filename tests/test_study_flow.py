"""Study flow, score deciles and bootstrap intervals on small made-up patients."""

from __future__ import annotations

import numpy as np
import pytest
from riskcohort.operators.cohorts import attrition
from riskcohort.operators.modeling import auroc
from riskcohort.plans.evaluation_jobs import bootstrap_intervals


def test_attrition_counts_each_rule_once_per_patient(spark):
    onset = spark.createDataFrame([(1, 2005), (2, 2007), (3, 2010), (4, 2008), (5, 2001)], "patient_id long, onset_year int")
    measured = spark.createDataFrame([(1,), (1,), (2,), (3,), (5,)], "patient_id long")
    excluded = spark.createDataFrame([(5,), (9,)], "patient_id long")
    labels = spark.createDataFrame([(1, "eyes"), (2, "eyes"), (2, "renal")], "patient_id long, outcome string")
    rules = {"vitals": (measured, True), "excluded": (excluded, False)}
    found = attrition(onset, 2008, rules, labels, ["eyes", "renal", "heart"]).collect()
    assert [tuple(r) for r in found] == [
        (1, "criteria", 5, None),
        (2, "baseline", 4, 1),
        (3, "vitals", 3, 1),
        (4, "excluded", 2, 1),
        (5, "at_risk_eyes", 2, 0),
        (5, "at_risk_renal", 1, 1),
        (5, "at_risk_heart", 0, 2),
    ]
    nobody = attrition(onset.limit(0), 2008, rules, labels.limit(0), ["eyes"]).collect()
    assert [r["n_patients"] for r in nobody] == [0] * 5


def test_bootstrap_intervals_hold_the_replicates(spark):
    rows = [("a", i, i % 2, float(i % 7)) for i in range(40)] + [("one label", i, 0, 1.0) for i in range(4)]
    scored = spark.createDataFrame(rows, "g string, patient_id long, y int, score double")
    found = bootstrap_intervals(scored, ["g"], 20, 23).toPandas()
    assert len(found) == 40 and found[found["g"] == "one label"]["auroc"].isna().all()
    full = found[found["g"] == "a"]
    assert full["auroc_low"].nunique() == 1 and full["auroc"].nunique() > 5
    assert full["auroc"].quantile(0.025) == pytest.approx(full["auroc_low"].iloc[0])
