"""Physical plans: scans read only the needed columns with filters pushed down,
and the cleaning and cohort jobs run without Python UDFs."""

from __future__ import annotations

import os

from riskcohort.operators.dated import latest_values, number_dates
from riskcohort.plans import cohort_jobs, feature_jobs
from riskcohort.plans.evaluation_jobs import baseline_lab_rows
from riskcohort.plans.study import Study, StudyConfig


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lab_scan_prunes_columns_and_pushes_filters(spark, data_root):
    plan = _plan(Study(spark, os.path.join(data_root, "sf0.001")).labs)
    pushed = plan.split("PushedFilters:")[1].split("ReadSchema:")[0]
    assert "IsNotNull(result_value)" in pushed and "Not(EqualTo(result_value,0" in pushed
    read = plan.split("ReadSchema:")[1].split("\n")[0]
    assert "unit" not in read and "loaded_at" not in read


def test_cohort_jobs_stay_in_the_jvm(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for job in (cohort_jobs.clean_medications, cohort_jobs.training_labels, cohort_jobs.outcome_onset):
        plan = _plan(job(spark, folder))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_baseline_grid_is_expanded_once(spark, data_root):
    rows = baseline_lab_rows(spark, os.path.join(data_root, "sf0.001"))
    assert "Generate" not in _plan(rows.where("value is not null"))


def test_carried_values_are_copied_after_all_shuffles(spark):
    values = spark.createDataFrame([(1, 20080105, "a", 1.0)], "patient_id long, date int, feature string, value double")
    plan = _plan(latest_values(number_dates([values]), values))
    assert "Generate" in plan and "Exchange" not in plan.split("Generate")[0]


def test_cohorts_read_events_that_were_cleaned_once(spark, data_root):
    study = Study(spark, os.path.join(data_root, "sf0.001"))
    for events in (study.diagnoses, study.med_classes, study.panel().lab_values):
        plan = _plan(events)
        assert not any(raw in plan for raw in ("diagnosis_events", "medication_orders", "lab_results"))


def test_a_study_of_other_years_shares_cleaned_events(spark, data_root):
    folder, years = os.path.join(data_root, "sf0.001"), {"baseline": 2005, "horizon": 3, "follow_up_year": 2008, "last_event_year": 2008}
    shared, alone = Study(spark, folder).of_years(**years), Study(spark, folder, StudyConfig(**years))
    assert "diagnosis_events" not in _plan(shared.diagnoses)
    assert sorted(shared.labels.collect()) == sorted(alone.labels.collect())


def test_sequences_use_the_study_that_they_are_given(spark, data_root, monkeypatch):
    study = Study(spark, os.path.join(data_root, "sf0.001"))
    monkeypatch.setattr(feature_jobs, "Study", None)
    assert feature_jobs.vitals_sequences(study).count() == study.population_labels("diabetes").where("outcome = 'eyes'").count()
