"""Jobs from raw extracts to cleaned tables, cohorts and labels.

Each job takes a SparkSession and the folder holding the extracts and returns
a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskcohort.functions import vocab as V
from riskcohort.operators import cohorts
from riskcohort.operators.sizing import written
from riskcohort.plans.study import Study, StudyConfig


def clean_patients(spark: SparkSession, folder: str) -> DataFrame:
    """One demographic row per patient: birth year and sex (1 = female)."""
    return Study(spark, folder).patients


def clean_vitals(spark: SparkSession, folder: str) -> DataFrame:
    """Body mass and pressure readings joined per patient-year, with birth year and sex."""
    return Study(spark, folder).vitals


def clean_diagnoses(spark: SparkSession, folder: str) -> DataFrame:
    """Write the diagnosis events with cleaned code, numeric prefix and chapter, and return the table."""
    return written(Study(spark, folder, materialize=False).diagnoses, "clean-diagnoses")


def clean_medications(spark: SparkSession, folder: str) -> DataFrame:
    """Write the distinct (patient, year, drug word) dispensing events and return the table."""
    return written(Study(spark, folder).medications.select("patient_id", "year", "med"), "clean-medications")


def medication_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Dispensing events mapped to drug ids and drug classes."""
    return Study(spark, folder, materialize=False).med_classes


def clean_labs(spark: SparkSession, folder: str) -> DataFrame:
    """Write the lab readings with normalised test names, without unmeasured (0) and incomplete rows; return the table."""
    return written(Study(spark, folder).labs, "clean-labs")


def egfr_ckd_epi(spark: SparkSession, folder: str) -> DataFrame:
    """Kidney filtration per creatinine reading by CKD-EPI."""
    return Study(spark, folder, materialize=False).egfr("ckd-epi")


def egfr_mdrd(spark: SparkSession, folder: str) -> DataFrame:
    """Kidney filtration per creatinine reading by MDRD."""
    return Study(spark, folder, materialize=False).egfr("mdrd")


def hba1c_mmol_mol(spark: SparkSession, folder: str) -> DataFrame:
    """HbA1c readings in percent and mmol/mol."""
    return Study(spark, folder).hba1c_mmol()


def repeated_threshold_onset(
    spark: SparkSession, folder: str, test: str = V.HBA1C_TEST, threshold: float = 6.5
) -> DataFrame:
    """Patients with two or more readings at or above a threshold, and the first such year."""
    return cohorts.repeated_threshold_onset(Study(spark, folder).labs, test, threshold)


def complete_follow_up(spark: SparkSession, folder: str, follow_up_year: int = 2013) -> DataFrame:
    """Patients whose diagnoses run exactly to the last study year."""
    return cohorts.complete_follow_up(Study(spark, folder, materialize=False).diagnoses, follow_up_year)


def diabetes_cohort(spark: SparkSession, folder: str, config: StudyConfig | None = None) -> DataFrame:
    """Patients with diabetes by baseline and their onset year."""
    return Study(spark, folder, config).diabetes


def prediabetes_cohort(spark: SparkSession, folder: str, config: StudyConfig | None = None) -> DataFrame:
    """Patients with prediabetes by baseline, never diabetic, and their onset year."""
    return Study(spark, folder, config).prediabetes


def outcome_onset(spark: SparkSession, folder: str) -> DataFrame:
    """First year of each complication per patient."""
    return Study(spark, folder).outcome_onset


def training_labels(spark: SparkSession, folder: str, config: StudyConfig | None = None) -> DataFrame:
    """At-risk members and their complication label per population and outcome."""
    return Study(spark, folder, config).labels


def complication_free_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Members at risk for all six complications."""
    return Study(spark, folder).complication_free


def smoking_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Per cohort member, 1 when a smoking code was recorded by baseline."""
    return smoking_members(Study(spark, folder))


def smoking_members(s: Study) -> DataFrame:
    """(population, patient_id, smoking) of every cohort member."""
    members = s.diabetes.select(F.lit("diabetes").alias("population"), "patient_id").unionByName(
        s.prediabetes.select(F.lit("prediabetes").alias("population"), "patient_id")
    )
    smokers = (
        s.diagnoses.where(F.col("icd9").isin(V.SMOKING_CODES) & (F.col("year") <= s.config.baseline))
        .select("patient_id")
        .distinct()
        .withColumn("_smoker", F.lit(1))
    )
    return members.join(smokers, "patient_id", "left").select(
        "population", "patient_id", F.coalesce(F.col("_smoker"), F.lit(0)).cast("int").alias("smoking")
    )


def time_since_onset(spark: SparkSession, folder: str) -> DataFrame:
    """Years from cohort onset to baseline per member."""
    return onset_ages(Study(spark, folder))


def onset_ages(s: Study) -> DataFrame:
    """(population, patient_id, years) of every cohort member."""
    b = s.config.baseline
    return s.diabetes.select(F.lit("diabetes").alias("population"), "patient_id", "onset_year").unionByName(
        s.prediabetes.select(F.lit("prediabetes").alias("population"), "patient_id", "onset_year")
    ).select("population", "patient_id", (F.lit(b) - F.col("onset_year")).cast("int").alias("years"))


def label_revisions(spark: SparkSession, folder: str, as_of: str = "2014-01-01 00:00:00") -> DataFrame:
    """Patients whose training label differs from the one that the rows loaded by an earlier time gave.

    Cohorts, follow-up and labels are derived twice. A patient is a case, a control, or absent from the population's
    at-risk members; late diagnoses and lab results can move patients between all three.
    """

    def states(loaded_by: str | None, name: str) -> DataFrame:
        labels = Study(spark, folder, loaded_by=loaded_by).labels
        return labels.select("population", "outcome", "patient_id", F.when(F.col("y") == 1, "case").otherwise("control").alias(name))

    both = states(as_of, "state_then").join(states(None, "state_now"), ["population", "outcome", "patient_id"], "full")
    return both.fillna("absent", ["state_then", "state_now"]).where("state_then != state_now")


def complication_labels(study: Study) -> DataFrame:
    """One row per complication-free member: a 0/1 column per outcome, and `any`."""
    outcomes = list(study.config.outcomes)
    labels = study.labels.join(study.complication_free, ["population", "patient_id"], "left_semi")
    wide = labels.groupBy("population", "patient_id").pivot("outcome", outcomes).agg(F.first("y"))
    return wide.select(
        "population",
        "patient_id",
        *[F.col(o).cast("int").alias(o) for o in outcomes],
        F.greatest(*[F.col(o) for o in outcomes]).cast("int").alias("any"),
    )


def multi_outcome_labels(spark: SparkSession, folder: str) -> DataFrame:
    """All six labels and their union for members at risk for every complication."""
    return complication_labels(Study(spark, folder))


def attach_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Diagnosis code counts with readable labels (the code itself when no label)."""
    from riskcohort.operators.sizing import broadcast_if_small

    s = Study(spark, folder, materialize=False)
    counts = s.diagnoses.groupBy("icd9").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("patient_id").alias("n_patients")
    )
    labels = broadcast_if_small(s.tables.code_labels.select(F.col("icd9_code").alias("icd9"), "label"))
    return counts.join(labels, "icd9", "left").select(
        "icd9", F.coalesce(F.nullif(F.col("label"), F.lit("")), F.col("icd9")).alias("label"), "n_rows", "n_patients"
    )


def one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """Patients with sex replaced by one 0/1 column per category."""
    from riskcohort.operators.encode import one_hot as encode

    return encode(Study(spark, folder).patients, "sex", [0, 1])


def cohort_attrition(spark: SparkSession, folder: str) -> DataFrame:
    """Study flow per population: patients left and removed by each inclusion rule, then those at risk per outcome."""
    s = Study(spark, folder)
    measured, follow_up, outcomes = (s.measured, True), (s.follow_up, True), list(s.config.outcomes)
    flows = {
        "diabetes": (s.diabetes_onset, {"vitals": measured, "follow_up": follow_up}),
        "prediabetes": (s.prediabetes_onset, {"vitals": measured, "no_diabetes": (s.diabetes, False), "follow_up": follow_up}),
    }
    tables = [
        cohorts.attrition(onset, s.config.baseline, rules, s.population_labels(name), outcomes).select(F.lit(name).alias("population"), "*")
        for name, (onset, rules) in flows.items()
    ]
    return tables[0].unionByName(tables[1])
