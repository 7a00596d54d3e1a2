"""Cohort selection, outcome onsets and horizon labels.

Criteria are unioned as long (patient_id, year) rows and reduced with one
aggregate, so no many-to-many join ever forms; membership filters are semi and
anti joins that AQE may turn into broadcasts from measured sizes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskcohort.functions import clinical as C
from riskcohort.functions.vocab import OUTCOME_PATTERNS


def repeated_threshold_onset(labs: DataFrame, test: str, threshold: float, min_readings: int = 2) -> DataFrame:
    """Patients with at least `min_readings` readings of `test` at or above `threshold`.

    onset_year is the earliest such year; readings after any baseline count.
    """
    return (
        labs.where((F.col("test") == test) & (F.col("test_outcome") >= threshold))
        .groupBy("patient_id")
        .agg(F.min("year").alias("onset_year"), F.count(F.lit(1)).alias("n_readings"))
        .where(F.col("n_readings") >= min_readings)
    )


def complete_follow_up(diagnoses: DataFrame, follow_up_year: int) -> DataFrame:
    """Patients whose last diagnosis year equals the follow-up year exactly."""
    return (
        diagnoses.groupBy("patient_id")
        .agg(F.max("year").alias("last_year"))
        .where(F.col("last_year") == follow_up_year)
    )


def first_onset(*criteria: DataFrame) -> DataFrame:
    """Earliest year per patient over several (patient_id, year) criteria tables."""
    rows = reduce(lambda a, b: a.unionByName(b), [c.select("patient_id", F.col("year").cast("int")) for c in criteria])
    return rows.groupBy("patient_id").agg(F.min("year").alias("onset_year"))


def restrict_cohort(onset: DataFrame, baseline: int, vitals: DataFrame, follow_up: DataFrame) -> DataFrame:
    """Keep onsets by baseline of patients with vitals and complete follow-up."""
    with_vitals = vitals.select("patient_id")
    return (
        onset.where(F.col("onset_year") <= baseline)
        .join(with_vitals, "patient_id", "left_semi")
        .join(follow_up.select("patient_id"), "patient_id", "left_semi")
    )


def diabetes_onset(
    labs: DataFrame,
    diagnoses: DataFrame,
    med_classes: DataFrame,
    *,
    hba1c_test: str,
    hba1c_threshold: float,
    diabetes_prefix: int,
    antidiabetic_class: int,
) -> DataFrame:
    """First year with two high HbA1c readings, a diabetes code, or an antidiabetic drug."""
    by_lab = repeated_threshold_onset(labs, hba1c_test, hba1c_threshold).select(
        "patient_id", F.col("onset_year").alias("year")
    )
    by_code = diagnoses.where(F.col("icd9_prefix") == diabetes_prefix).select("patient_id", "year")
    by_drug = med_classes.where(F.col("class_id") == antidiabetic_class).select("patient_id", "year")
    return first_onset(by_lab, by_code, by_drug)


def diabetes_cohort(
    labs: DataFrame, diagnoses: DataFrame, med_classes: DataFrame, vitals: DataFrame, follow_up: DataFrame, *, baseline: int, **criteria
) -> DataFrame:
    """Diabetes by baseline; `criteria` as in `diabetes_onset`."""
    return restrict_cohort(diabetes_onset(labs, diagnoses, med_classes, **criteria), baseline, vitals, follow_up)


def prediabetes_onset(labs: DataFrame, diagnoses: DataFrame, *, hba1c_test: str, low: float, high: float, code_text: str) -> DataFrame:
    """First year with an HbA1c in [low, high) or a prediabetes code."""
    by_lab = labs.where(
        (F.col("test") == hba1c_test) & (F.col("test_outcome") >= low) & (F.col("test_outcome") < high)
    ).select("patient_id", "year")
    by_code = diagnoses.where(F.col("icd9").contains(code_text)).select("patient_id", "year")
    return first_onset(by_lab, by_code)


def prediabetes_cohort(
    labs: DataFrame, diagnoses: DataFrame, vitals: DataFrame, follow_up: DataFrame, diabetes: DataFrame, *, baseline: int, **criteria
) -> DataFrame:
    """Prediabetes by baseline, never diabetic; `criteria` as in `prediabetes_onset`."""
    cohort = restrict_cohort(prediabetes_onset(labs, diagnoses, **criteria), baseline, vitals, follow_up)
    return cohort.join(diabetes.select("patient_id"), "patient_id", "left_anti")


def attrition(onset: DataFrame, baseline: int, rules: dict[str, tuple[DataFrame, bool]], labels: DataFrame, outcomes: list[str]) -> DataFrame:
    """How many patients each rule leaves and removes: step, criterion, n_patients, n_removed.

    The steps are having an onset, an onset by baseline, then each of `rules`: a table of patients, and whether they
    stay (True) or go. `labels` (patient_id, outcome) are the cohort's at-risk rows; every outcome gets a row of the
    last step, compared with the whole cohort. Rules that leave nobody keep their row, with 0.
    """
    flags = onset.select("patient_id", (F.col("onset_year") <= baseline).alias("baseline"))
    for name, (patients, stay) in rules.items():
        marks = patients.select("patient_id").distinct().withColumn(name, F.lit(True))
        flags = flags.join(marks, "patient_id", "left").withColumn(name, F.coalesce(name, F.lit(False)) == stay)
    at_risk = labels.groupBy("patient_id").agg(F.collect_set("outcome").alias("at_risk"))
    left, names = F.lit(True), ["baseline", *rules]
    counts = [F.count("*").alias("criteria")]
    for name in names:
        left = left & F.col(name)
        counts.append(F.count_if(left).alias(name))
    counts += [F.count_if(F.array_contains("at_risk", o)).alias(f"at_risk_{o}") for o in outcomes]
    total = flags.join(at_risk, "patient_id", "left").agg(*counts)

    def row(step: int, name: str, before: str | None) -> Column:
        removed = F.col(before) - F.col(name) if before else F.lit(None).cast("bigint")
        return F.struct(F.lit(step).alias("step"), F.lit(name).alias("criterion"), F.col(name).alias("n_patients"), removed.alias("n_removed"))

    rows = [row(i, name, before) for i, (name, before) in enumerate(zip(["criteria", *names], [None, "criteria", *names]), 1)]
    rows += [row(len(names) + 2, f"at_risk_{o}", names[-1]) for o in outcomes]
    return total.select(F.inline(F.array(*rows)))


def outcome_code_onset(diagnoses: DataFrame, patterns: dict[str, list[str]] | None = None) -> DataFrame:
    """(patient_id, outcome, year) for every diagnosis row matching an outcome's patterns.

    All outcomes are matched in one pass: each row yields the array of outcomes
    it matches, which is exploded; there is no theta join to a pattern table.
    """
    patterns = patterns or OUTCOME_PATTERNS
    matched = F.array_compact(
        F.array(*[F.when(C.any_contains("icd9", pats), F.lit(name)) for name, pats in patterns.items()])
    )
    return diagnoses.select("patient_id", "year", F.explode(matched).alias("outcome"))


def outcome_onset(
    diagnoses: DataFrame,
    *,
    patterns: dict[str, list[str]] | None = None,
    extra: dict[str, list[DataFrame]] | None = None,
) -> DataFrame:
    """First year of each outcome per patient.

    `extra` adds (patient_id, year) criteria tables per outcome, such as the
    kidney-lab rules for nephropathy.
    """
    rows = outcome_code_onset(diagnoses, patterns)
    for outcome, tables in (extra or {}).items():
        for t in tables:
            rows = rows.unionByName(
                t.select("patient_id", F.col("year").cast("int").alias("year"), F.lit(outcome).alias("outcome"))
            )
    return rows.groupBy("patient_id", "outcome").agg(F.min("year").alias("onset_year"))


def training_labels(
    cohorts: dict[str, DataFrame], onset: DataFrame, outcomes: list[str], *, baseline: int, horizon: int
) -> DataFrame:
    """At-risk members per (population, outcome) and their label within the horizon.

    At risk: no onset or onset after baseline. y = 1 when the onset falls in
    (baseline, baseline + horizon].
    """
    members = reduce(
        lambda a, b: a.unionByName(b),
        [c.select(F.lit(name).alias("population"), "patient_id") for name, c in cohorts.items()],
    )
    per_outcome = members.select(
        "population", "patient_id", F.explode(F.array(*[F.lit(o) for o in outcomes])).alias("outcome")
    )
    joined = per_outcome.join(onset, ["patient_id", "outcome"], "left")
    at_risk = joined.where(F.col("onset_year").isNull() | (F.col("onset_year") > baseline))
    y = F.when(F.col("onset_year") <= baseline + horizon, 1).otherwise(0)
    return at_risk.select("population", "outcome", "patient_id", y.cast("int").alias("y"))


def complication_free(labels: DataFrame, n_outcomes: int) -> DataFrame:
    """Members with a training label for every outcome, i.e. at risk for all of them."""
    return (
        labels.groupBy("population", "patient_id")
        .agg(F.count_distinct("outcome").alias("n"))
        .where(F.col("n") == n_outcomes)
        .select("population", "patient_id")
    )
