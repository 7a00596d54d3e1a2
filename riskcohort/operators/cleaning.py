"""Cleaning of the raw extracts into analysis tables.

Each function maps one raw extract to its cleaned form with built-in
expressions only, so Catalyst prunes columns and pushes the null checks into
the Parquet scan. `period` makes the key in the column `year` from a date text:
the year, or the whole date for panels by day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcohort.functions import clinical as C
from riskcohort.operators.sizing import broadcast_if_small


def _first_non_null(value: str, order):
    """First non-null value of a column in the given order (min_by ignores null keys)."""
    return F.min_by(F.col(value), F.when(F.col(value).isNotNull(), order))


def clean_patients(demographics: DataFrame) -> DataFrame:
    """One row per patient: birthyear and sex (1 = female, 0 = male).

    Several rows of a patient are ordered by birth date then sex code, nulls
    last, and each column takes its first non-null value in that order.
    """
    rows = demographics.select(
        "patient_id",
        "birth_date",
        "sex_code",
        C.four_digit_year("birth_date").alias("birthyear"),
        (F.col("sex_code") - 1).alias("sex"),
    )
    order = F.struct(
        F.col("birth_date").isNull(),
        F.col("birth_date"),
        F.col("sex_code").isNull(),
        F.col("sex_code"),
    )
    return rows.groupBy("patient_id").agg(
        _first_non_null("birthyear", order).cast("int").alias("birthyear"),
        _first_non_null("sex", order).cast("int").alias("sex"),
    )


def bmi_rows(bmi_readings: DataFrame, period=C.period_year) -> DataFrame:
    """(patient_id, year, bmi) for readings with a usable year; null values kept."""
    return bmi_readings.select(
        "patient_id", period("measured_on").alias("year"), "bmi"
    ).where(F.col("year").isNotNull())


def bp_rows(bp_readings: DataFrame, period=C.period_year) -> DataFrame:
    """(patient_id, year, systolic_bp, diastolic_bp) for readings with a usable year."""
    return bp_readings.select(
        "patient_id", period("measured_on").alias("year"), "systolic_bp", "diastolic_bp"
    ).where(F.col("year").isNotNull())


def clean_vitals(bmi_readings: DataFrame, bp_readings: DataFrame, patients: DataFrame) -> DataFrame:
    """Body mass and pressure readings joined per patient-year, with birth year and sex.

    The full outer join is many-to-many on purpose: m BMI and n pressure rows
    of one patient-year give m x n rows.
    """
    joined = bmi_rows(bmi_readings).join(bp_rows(bp_readings), ["patient_id", "year"], "full")
    return joined.join(patients, "patient_id", "left").select(
        "patient_id", "year", "bmi", "systolic_bp", "diastolic_bp", "birthyear", "sex"
    )


def clean_diagnoses(diagnosis_events: DataFrame, period=C.period_year) -> DataFrame:
    """Diagnosis rows with cleaned code, numeric prefix and chapter; repeats kept."""
    kept = diagnosis_events.where(C.icd9_is_numeric("icd9_code")).select(
        "patient_id",
        period("recorded_on").alias("year"),
        C.icd9_clean("icd9_code").alias("icd9"),
    ).where(F.col("year").isNotNull())
    return kept.select(
        "patient_id",
        "year",
        "icd9",
        C.icd9_prefix("icd9").alias("icd9_prefix"),
    ).withColumn("icd9_bucket", C.icd9_chapter("icd9_prefix"))


def medication_words(medication_orders: DataFrame, period=C.period_year) -> DataFrame:
    """Every dispensing with a usable year and drug word, before removing repeats."""
    return medication_orders.select(
        "patient_id",
        period("dispensed_on").alias("year"),
        C.drug_word("drug_text").alias("med"),
    ).where(F.col("year").isNotNull() & F.col("med").isNotNull())


def clean_medications(medication_orders: DataFrame, period=C.period_year) -> DataFrame:
    """Distinct (patient_id, year, med) dispensing events."""
    return medication_words(medication_orders, period).dropDuplicates(["patient_id", "year", "med"])


def medication_classes(medications: DataFrame, drug_names: DataFrame, drug_class_map: DataFrame) -> DataFrame:
    """Map drug words to drug ids and classes; rows unmapped at either step are dropped."""
    names = broadcast_if_small(drug_names.select(F.col("drug_name").alias("med"), "drug_id"))
    classes = broadcast_if_small(drug_class_map.select("drug_id", "class_id"))
    return medications.join(names, "med").join(classes, "drug_id").select(
        "patient_id", "year", "med", "drug_id", "class_id"
    )


def clean_labs(lab_results: DataFrame, keep: tuple[str, ...] = (), period=C.period_year) -> DataFrame:
    """Lab readings with normalised test names; value 0 means not measured and is dropped.

    `keep` names raw columns (such as loaded_at) carried through unchanged.
    """
    return lab_results.select(
        "patient_id",
        period("sampled_on").alias("year"),
        C.period_date("sampled_on").alias("event_date"),
        C.lab_test_name("test_name").alias("test"),
        F.col("result_value").alias("test_outcome"),
        *keep,
    ).where(
        F.col("year").isNotNull()
        & F.col("test").isNotNull()
        & F.col("test_outcome").isNotNull()
        & (F.col("test_outcome") != 0)
    )
