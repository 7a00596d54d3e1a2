"""Jobs that write tables: the extract ingest, the patient master merge, and
the partitioned stores of training sets and predictions.

Outputs go under the shared store root (the cluster's checkpoint folder, or the
warehouse), each run in a fresh folder unless the caller names one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskcohort.operators import cleaning
from riskcohort.operators.ingest import REASON, tag_rejections
from riskcohort.operators.merge import merge_changes
from riskcohort.operators.sizing import fresh_folder
from riskcohort.plans.evaluation_jobs import baseline_predictions
from riskcohort.plans.study import Study
from riskcohort.sources import stores
from riskcohort.sources.tables import EXTRACTS, Tables

# Cleaned table written for each extract.
CLEANED_NAME = {
    "demographics": "patients",
    "bmi_readings": "bmi",
    "bp_readings": "blood_pressure",
    "diagnosis_events": "diagnoses",
    "medication_orders": "medication_words",
    "lab_results": "labs",
}


def _cleaned(name: str, kept: DataFrame, raw: DataFrame) -> DataFrame:
    if name == "demographics":
        return cleaning.clean_patients(raw)
    if name == "bmi_readings":
        return cleaning.bmi_rows(kept)
    if name == "bp_readings":
        return cleaning.bp_rows(kept)
    if name == "diagnosis_events":
        return cleaning.clean_diagnoses(kept)
    if name == "medication_orders":
        return cleaning.medication_words(kept)
    return cleaning.clean_labs(kept)


def extract_ingest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Read the six extracts, write cleaned tables and quarantined rows, count both.

    Writes overwrite their own folders under `out`, so a rerun after a stop
    replaces partial output instead of doubling it.
    """
    out = (out or fresh_folder(spark, "ingest")).rstrip("/")
    tables = Tables(spark, folder)
    counts = []
    for name in EXTRACTS:
        raw = getattr(tables, name)
        tagged = tag_rejections(name, raw)
        kept = tagged.where(F.col(REASON).isNull()).drop(REASON)
        cleaned_path = f"{out}/clean/{CLEANED_NAME[name]}"
        _cleaned(name, kept, raw).write.mode("overwrite").parquet(cleaned_path)
        tagged.where(F.col(REASON).isNotNull()).write.mode("overwrite").parquet(f"{out}/quarantine/{name}")
        read = raw.agg(F.count(F.lit(1)).alias("rows_read"))
        written = spark.read.parquet(cleaned_path).agg(F.count(F.lit(1)).alias("rows_kept"))
        counts.append(read.crossJoin(written).select(F.lit(name).alias("source"), "rows_read", "rows_kept"))
    result = reduce(DataFrame.unionByName, counts)
    return result.select(
        "source",
        F.col("rows_read").cast("long"),
        F.col("rows_kept").cast("long"),
        (F.col("rows_read") - F.col("rows_kept")).cast("long").alias("rows_rejected"),
    )


PATIENT_VALUES = ["sex_code", "birth_date"]


def patient_upsert(spark: SparkSession, folder: str, master: str | None = None) -> DataFrame:
    """Merge demographic changes into a patient master table, one batch per change year.

    Batches are the change rows of each year of updated_at, applied in order;
    the last batch is then applied again, as a rerun would, which changes
    nothing. Every merged version is written and read back, so the master
    table never depends on the lineage of earlier batches.
    """
    root = (master or fresh_folder(spark, "patient-master")).rstrip("/")
    changes = Tables(spark, folder).demographics.select("patient_id", *PATIENT_VALUES, "updated_at")
    with_year = changes.withColumn("_year", F.year("updated_at"))
    years = [r[0] for r in with_year.select("_year").distinct().orderBy("_year").collect()]
    batches = [with_year.where(F.col("_year") == y).drop("_year") for y in years]
    if batches:
        batches.append(batches[-1])
    current = None
    for version, batch in enumerate(batches):
        path = f"{root}/version={version:05d}"
        merge_changes(current, batch, "patient_id", PATIENT_VALUES, "updated_at").write.mode("overwrite").parquet(path)
        current = spark.read.parquet(path)
    if current is None:
        return changes.limit(0)
    return current.select(
        "patient_id", F.col("sex_code").cast("int"), F.col("birth_date").cast("string"), "updated_at"
    )


RESULT_COLUMNS = ["population", "model", "seed", "outcome", "patient_id", "fold", "y", "score"]


def results_store(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the glucose stand-in predictions twice to the results store and reload them."""
    path = path or fresh_folder(spark, "results")
    run = baseline_predictions(Study(spark, folder)).select(
        F.lit("diabetes").alias("population"),
        F.lit("glucose").alias("model"),
        F.lit(23).alias("seed"),
        "outcome",
        "patient_id",
        "fold",
        "y",
        "score",
    )
    for _ in range(2):
        stores.write_predictions(run, path)
    out = stores.read_partitions(spark, path, RESULT_COLUMNS, population="diabetes", model="glucose", seed=23)
    return out.select(
        "population", "model", F.col("seed").cast("int"), "outcome", F.col("patient_id").cast("long"),
        F.col("fold").cast("int"), F.col("y").cast("int"), F.col("score").cast("double"),
    )


def dataset_store(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write training labels by population and outcome, rewrite the diabetes ones, reload all."""
    path = path or fresh_folder(spark, "datasets")
    labels = Study(spark, folder).labels
    stores.write_training_sets(labels, path)
    stores.write_training_sets(labels.where(F.col("population") == "diabetes"), path)
    out = stores.read_partitions(spark, path, ["population", "outcome", "patient_id", "y"])
    return out.select("population", "outcome", F.col("patient_id").cast("long"), F.col("y").cast("int"))
