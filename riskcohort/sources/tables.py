"""Readers for the raw health-record extracts and the vocabularies.

Every extract is read with an explicit schema so a drifting source fails loudly
instead of silently changing types. Tables live as `<folder>/<name>.parquet`;
the CSV reader covers headerless Latin-1 extracts addressed by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskcohort.functions.clinical import period_year

RAW_SCHEMAS: dict[str, T.StructType] = {
    "demographics": T.StructType(
        [
            T.StructField("patient_id", T.LongType()),
            T.StructField("sex_code", T.IntegerType()),
            T.StructField("birth_date", T.StringType()),
            T.StructField("updated_at", T.TimestampType()),
        ]
    ),
    "bmi_readings": T.StructType(
        [
            T.StructField("patient_id", T.LongType()),
            T.StructField("measured_on", T.StringType()),
            T.StructField("weight_kg", T.DoubleType()),
            T.StructField("height_cm", T.DoubleType()),
            T.StructField("bmi", T.DoubleType()),
        ]
    ),
    "bp_readings": T.StructType(
        [
            T.StructField("patient_id", T.LongType()),
            T.StructField("measured_on", T.StringType()),
            T.StructField("systolic_bp", T.DoubleType()),
            T.StructField("diastolic_bp", T.DoubleType()),
        ]
    ),
    "diagnosis_events": T.StructType(
        [
            T.StructField("patient_id", T.LongType()),
            T.StructField("recorded_on", T.StringType()),
            T.StructField("care_setting", T.StringType()),
            T.StructField("icd9_code", T.StringType()),
            T.StructField("loaded_at", T.TimestampType()),
        ]
    ),
    "medication_orders": T.StructType(
        [
            T.StructField("patient_id", T.LongType()),
            T.StructField("dispense_id", T.LongType()),
            T.StructField("drug_text", T.StringType()),
            T.StructField("pack_size", T.StringType()),
            T.StructField("dispensed_on", T.StringType()),
        ]
    ),
    "lab_results": T.StructType(
        [
            T.StructField("patient_id", T.LongType()),
            T.StructField("sampled_on", T.StringType()),
            T.StructField("unit", T.StringType()),
            T.StructField("test_name", T.StringType()),
            T.StructField("result_value", T.DoubleType()),
            T.StructField("loaded_at", T.TimestampType()),
        ]
    ),
    "drug_names": T.StructType([T.StructField("drug_name", T.StringType()), T.StructField("drug_id", T.IntegerType())]),
    "drug_class_map": T.StructType([T.StructField("drug_id", T.IntegerType()), T.StructField("class_id", T.IntegerType())]),
    "drug_classes": T.StructType([T.StructField("class_id", T.IntegerType()), T.StructField("class_name", T.StringType())]),
    "code_labels": T.StructType([T.StructField("icd9_code", T.StringType()), T.StructField("label", T.StringType())]),
}

EXTRACTS = ["demographics", "bmi_readings", "bp_readings", "diagnosis_events", "medication_orders", "lab_results"]
EVENT_DATES = {
    "bmi_readings": "measured_on", "bp_readings": "measured_on", "diagnosis_events": "recorded_on",
    "medication_orders": "dispensed_on", "lab_results": "sampled_on",
}
VOCABULARIES = ["drug_names", "drug_class_map", "drug_classes", "code_labels"]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one extract or vocabulary with its fixed schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(folder, name))


def read_csv_extract(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a headerless ISO-8859-1 CSV extract whose columns follow RAW_SCHEMAS order."""
    return (
        spark.read.option("header", "false")
        .option("encoding", "ISO-8859-1")
        .option("mode", "PERMISSIVE")
        .schema(RAW_SCHEMAS[name])
        .csv(path)
    )


class Tables:
    """Lazy access to the raw tables of one folder, or to their state at an earlier load time (UTC), or to events up to a year."""

    def __init__(self, spark: SparkSession, folder: str, loaded_by: str | None = None, last_year: int | None = None):
        self.spark = spark
        self.folder = folder
        self.loaded_by = loaded_by
        self.last_year = last_year
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            table = read_table(self.spark, self.folder, name)
            if self.loaded_by and "loaded_at" in table.columns:
                table = table.where(F.col("loaded_at") <= F.lit(f"{self.loaded_by} UTC").cast("timestamp"))
            if self.last_year and name in EVENT_DATES:
                table = table.where(period_year(EVENT_DATES[name]) <= self.last_year)
            self._cache[name] = table
        return self._cache[name]
