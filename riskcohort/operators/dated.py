"""As-of lookups over irregular events of a patient: the latest value known at each of the patient's dates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_dates(events: list[DataFrame]) -> DataFrame:
    """(patient_id, date, place): the distinct dates of each patient over all event tables, numbered from 1.

    A patient's dates are bounded by the days of follow-up, so one task can order them.
    """
    dates = reduce(DataFrame.unionByName, [e.select("patient_id", "date") for e in events]).distinct()
    return dates.withColumn("place", F.row_number().over(Window.partitionBy("patient_id").orderBy("date")))


def latest_values(dates: DataFrame, values: DataFrame) -> DataFrame:
    """(patient_id, date, feature, value): at each numbered date, every feature's value of the latest date up to it.

    `values` has one value per patient, date and feature, on numbered dates only. A value is copied to the dates until
    the feature's next one; no date meets a feature that has no value yet. The copies are made from a list of the
    patient's dates, after all shuffles, since they outnumber the values by far.
    """
    days = dates.groupBy("patient_id").agg(F.array_sort(F.collect_list("date")).alias("_days"))
    following = F.lead("date").over(Window.partitionBy("patient_id", "feature").orderBy("date"))
    spans = values.where("date is not null").withColumn("_next", following).join(days, "patient_id")
    start, end = F.array_position("_days", F.col("date")), F.coalesce(F.array_position("_days", F.col("_next")), F.size("_days") + 1)
    return spans.select("patient_id", F.explode(F.slice("_days", start.cast("int"), (end - start).cast("int"))).alias("date"), "feature", "value")


def latest_by_year(cases: DataFrame, yearly: DataFrame, year: str) -> DataFrame:
    """The rows of `cases` with each feature's value of the latest year up to the case's own `year`; features without one are absent.

    `yearly` has (patient_id, year, feature, value), a few years per patient.
    """
    known = yearly.where("value is not null").withColumnRenamed("year", "_year")
    met = cases.join(known, "patient_id").where(F.col("_year") <= F.col(year))
    return met.groupBy(*cases.columns, "feature").agg(F.max_by("value", "_year").alias("value"))
