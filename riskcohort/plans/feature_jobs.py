"""Jobs that build per-patient features and the yearly panel of the diabetes cohort."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskcohort.functions import clinical as C
from riskcohort.functions import vocab as V
from riskcohort.operators import cleaning
from riskcohort.operators import features as FT
from riskcohort.operators.dated import latest_values, number_dates
from riskcohort.operators.stats import exact_quantiles
from riskcohort.plans.study import Study

def diabetes_panel(spark: SparkSession, folder: str):
    return Study(spark, folder).panel("diabetes")


def vitals_per_period(spark: SparkSession, folder: str) -> DataFrame:
    """Mean body mass and pressures per patient and year."""
    return Study(spark, folder).yearly_vitals


def lab_year_values(spark: SparkSession, folder: str, how: str = "mean") -> DataFrame:
    """One lab value per patient, year and test: yearly mean or last reading."""
    return FT.lab_year_values(Study(spark, folder).labs, how)


def lab_trajectory(spark: SparkSession, folder: str) -> DataFrame:
    """Eight statistics per patient and test over readings up to baseline."""
    s = Study(spark, folder)
    return FT.lab_trajectory(s.labs, s.config.baseline)


def vitals_trajectory(spark: SparkSession, folder: str) -> DataFrame:
    """Eight statistics per patient and vital measure up to baseline."""
    s = Study(spark, folder)
    return FT.vitals_trajectory(s.vitals, s.config.baseline)


def frequent_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Diagnosis prefixes and lab tests frequent enough among the cohort to be features."""
    return diabetes_panel(spark, folder).frequent


def diagnosis_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Frequent diagnosis prefixes and chapters per member and year."""
    return diabetes_panel(spark, folder).dx_flags


def medication_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Drug classes dispensed per member and year."""
    return diabetes_panel(spark, folder).med_flags


def panel_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The yearly panel grid of the diabetes cohort with age and sex."""
    return diabetes_panel(spark, folder).rows


def carry_forward_labs(spark: SparkSession, folder: str) -> DataFrame:
    """Last observed yearly lab value carried along each member's panel rows."""
    return diabetes_panel(spark, folder).carried_labs


def ever_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Diagnosis flags that stay on from their first panel year."""
    return diabetes_panel(spark, folder).ever


def carry_forward_limited(spark: SparkSession, folder: str, n: int = 0) -> DataFrame:
    """Drug class flags carried forward at most n panel rows."""
    return diabetes_panel(spark, folder).meds_carried(n)


def top_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Lab tests ranked by members with a carried-forward value at baseline."""
    return diabetes_panel(spark, folder).top_tests


def top_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Diagnosis prefixes ranked by baseline prevalence, outcome codes excluded."""
    return diabetes_panel(spark, folder).top_codes


def fill_absent_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Every member x top code and drug class, with absent flags as explicit 0."""
    p = diabetes_panel(spark, folder)
    b = p.config.baseline
    features = p.top_codes.select(F.concat(F.lit("dx_"), F.col("icd9_prefix").cast("string")).alias("feature")).unionByName(
        p.med_flags.select(F.concat(F.lit("med_"), F.col("class_id").cast("string")).alias("feature")).distinct()
    )
    names = sorted(r[0] for r in features.collect())
    on = p.ever.where(F.col("year") == b).select("patient_id", "feature").unionByName(
        p.med_flags.where(F.col("year") == b).select(
            "patient_id", F.concat(F.lit("med_"), F.col("class_id").cast("string")).alias("feature")
        )
    ).distinct().withColumn("_on", F.lit(1))
    grid = p.cohort.select("patient_id", F.explode(F.array(*[F.lit(n) for n in names] or [F.lit(None).cast("string")])).alias("feature"))
    grid = grid.where(F.col("feature").isNotNull())
    return grid.join(on, ["patient_id", "feature"], "left").select(
        "patient_id", "feature", F.coalesce(F.col("_on"), F.lit(0)).cast("int").alias("flag")
    )


def mask_outliers(spark: SparkSession, folder: str, lower: float = 0.001, upper: float = 0.999) -> DataFrame:
    """Baseline lab and vital values outside per-feature percentile bounds set to null."""
    s = Study(spark, folder)
    b = s.config.baseline
    labs = s.year_labs.where(F.col("year") == b).select("patient_id", F.col("test").alias("feature"), "value")
    vit = FT.vitals_long(s.yearly_vitals.where(F.col("year") == b)).select(
        "patient_id", F.col("measure").alias("feature"), "value"
    )
    rows = labs.unionByName(vit).where(F.col("value").isNotNull())
    bounds = exact_quantiles(rows, ["feature"], "value", [lower, upper], ["lower", "upper"]).drop("n")
    v = F.col("value")
    return rows.join(bounds, "feature").select(
        "patient_id",
        "feature",
        F.when((v >= F.col("lower")) & (v <= F.col("upper")), v).alias("value"),
        "lower",
        "upper",
    )


def lab_reference_ranges_approx(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 0.1%, 50% and 99.9% points per test in one streaming pass of the readings."""
    labs = Study(spark, folder).labs
    return labs.groupBy("test").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.percentile_approx("test_outcome", [0.001, 0.5, 0.999], accuracy).alias("_p"),
    ).select("test", "n_values", F.col("_p")[0].alias("p001"), F.col("_p")[1].alias("p50"), F.col("_p")[2].alias("p999"))


def dense_year_grid(spark: SparkSession, folder: str, population: str = "diabetes", outcome: str = "eyes") -> DataFrame:
    """At-risk patients x years from history start to baseline, with yearly vitals."""
    return year_grid(Study(spark, folder), population, outcome)


def year_grid(s: Study, population: str = "diabetes", outcome: str = "eyes") -> DataFrame:
    """`dense_year_grid` of one study."""
    members = s.labels.where((F.col("population") == population) & (F.col("outcome") == outcome)).select("patient_id", "y")
    return FT.dense_year_grid(members, s.yearly_vitals, s.config.history_start, s.config.baseline)


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Per patient, the standardized year-by-vitals matrix of the dense grid."""
    return vitals_sequences(Study(spark, folder))


def vitals_sequences(study: Study) -> DataFrame:
    """`pack_sequences` of one study."""
    return FT.pack_sequences(study.keep(year_grid(study)), list(V.VITALS))


def snapshot_at_onset(spark: SparkSession, folder: str) -> DataFrame:
    """Each diabetes case's yearly vitals in the year of its complication onset."""
    s = Study(spark, folder)
    cases = s.population_labels("diabetes").where(F.col("y") == 1).select("outcome", "patient_id")
    onset = cases.join(s.outcome_onset, ["patient_id", "outcome"])
    snap = onset.join(
        s.yearly_vitals.withColumnRenamed("year", "onset_year"), ["patient_id", "onset_year"]
    ).join(s.patients.select("patient_id", "birthyear"), "patient_id", "left")
    return snap.select(
        "outcome",
        "patient_id",
        "onset_year",
        (F.col("onset_year") - F.col("birthyear")).cast("int").alias("age"),
        *V.VITALS,
    )


def lab_feature_panel_dates(spark: SparkSession, folder: str) -> DataFrame:
    """The diabetes cohort's features at every date with any record, and at the end of the baseline year.

    Lab values, body mass and pressures are the mean of the latest date that has any; diagnosis and drug flags hold on
    their own date only.
    """
    s = Study(spark, folder)
    t, members = s.tables, s.diabetes.select("patient_id")

    def of_members(rows: DataFrame) -> DataFrame:
        return rows.withColumnRenamed("year", "date").join(members, "patient_id", "left_semi")

    labs = of_members(cleaning.clean_labs(t.lab_results, period=C.period_day))
    bmi, bp = (of_members(rows(table, C.period_day)) for rows, table in ((cleaning.bmi_rows, t.bmi_readings), (cleaning.bp_rows, t.bp_readings)))
    codes = of_members(cleaning.clean_diagnoses(t.diagnosis_events, C.period_day))
    drugs = of_members(cleaning.medication_classes(cleaning.clean_medications(t.medication_orders, C.period_day), t.drug_names, t.drug_class_map))

    seen = number_dates([labs, bmi, bp, codes, drugs])
    b = s.config.baseline
    in_baseline_year = seen.where(F.floor(F.col("date") / 10_000) == b).select("patient_id")
    added = members.join(in_baseline_year, "patient_id", "left_anti").select("patient_id", F.lit(b * 10_000 + 1231).alias("date"))
    dates = s.keep(number_dates([seen, added]))

    readings = [labs.select("patient_id", "date", F.concat(F.lit("lab_"), "test").alias("feature"), F.col("test_outcome").alias("value"))]
    readings += [rows.select("patient_id", "date", F.lit(v).alias("feature"), F.col(v).alias("value")) for rows, v in ((bmi, "bmi"), (bp, "systolic_bp"), (bp, "diastolic_bp"))]
    values = reduce(DataFrame.unionByName, readings).where("value is not null").groupBy("patient_id", "date", "feature").agg(F.avg("value").alias("value"))

    prefix, chapter = F.concat(F.lit("dx_"), "icd9_prefix"), F.concat(F.lit("dx_chapter_"), "icd9_bucket")
    flags = codes.select("patient_id", "date", F.explode(F.array_compact(F.array(prefix, chapter))).alias("feature"))
    flags = flags.unionByName(drugs.select("patient_id", "date", F.concat(F.lit("med_"), "class_id").alias("feature"))).distinct()
    age = (F.floor(F.col("date") / 10_000) - F.col("birthyear")).cast("double")
    person = F.array(F.struct(F.lit("age").alias("feature"), age.alias("value")), F.struct(F.lit("sex").alias("feature"), F.col("sex").cast("double").alias("value")))
    people = dates.join(s.patients, "patient_id").select("patient_id", "date", F.inline(person)).where("value is not null")
    return latest_values(dates, values).unionByName(flags.withColumn("value", F.lit(1.0))).unionByName(people)
