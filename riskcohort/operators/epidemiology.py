"""Follow-up statistics of a cohort: survival, matched histories, adjusted associations and treatment order.

Rows are counted per stratum before anything is joined to them, so no pair of patients is ever formed and the last
aggregations work on tables whose size depends on the number of codes, tests and years, not of patients.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# Expected cases from which the chi-square approximation is trusted, and the rounding that it tolerates.
MIN_EXPECTED, ROUNDING = 5.0, 1e-9


def free_of_outcome(followed: DataFrame, keys: list[str], years: int) -> DataFrame:
    """Kaplan-Meier estimate per group and year 1 to `years`, with Greenwood's standard error.

    `followed` has `time`, the year from 1 on in which a patient's outcome or censoring comes, and `event`, true for the
    outcome. Rows of the result stop with the last patient at risk. std_error is null once nobody is left without the outcome.
    """
    time, event = F.col("time"), F.col("event")
    counts = followed.groupBy(*keys).agg(F.array(*(
        F.struct(
            F.lit(y).alias("year"),
            F.count_if(time >= y).alias("at_risk"),
            F.count_if((time == y) & event).alias("events"),
            F.count_if((time == y) & ~event).alias("censored"),
        )
        for y in range(1, years + 1)
    )).alias("_years"))
    table = counts.select(*keys, F.inline("_years")).where("at_risk > 0")
    so_far = Window.partitionBy(*keys).orderBy("year")
    left = F.col("at_risk") - F.col("events")
    spread = F.sum(F.when(left > 0, F.col("events") / (F.col("at_risk") * left))).over(so_far)
    survival = F.product(left / F.col("at_risk")).over(so_far)
    return table.withColumns({"survival": survival, "_spread": F.coalesce(spread, F.lit(0.0))}).select(
        *keys, "year", "at_risk", "events", "censored", "survival",
        F.when(F.col("survival") > 0, F.col("survival") * F.sqrt("_spread")).alias("std_error"),
    )


def matched_histories(labels: DataFrame, values: DataFrame, keys: list[str], years: int, age_gap: int) -> DataFrame:
    """Yearly values of cases up to their index year, against the mean of all their controls in the same calendar year.

    `labels` has the keys, patient_id, y, index_year (of cases), sex and birthyear; `values` has patient_id, year, measure and
    value. Controls are of the same sex and born at most `age_gap` years apart; one may serve many cases. Their values are
    summed per birth year first, then over the birth years near a case's. A case counts where it and a control have a value.
    """
    known = values.where(F.col("value").isNotNull())
    rows = labels.where("sex is not null and birthyear is not null").join(known, "patient_id")
    stratum = [*keys, "sex", "birthyear", "measure", "year"]
    born = rows.where("y = 0").groupBy(*stratum).agg(F.sum("value").alias("_sum"), F.count("*").alias("_n"))
    near = F.explode(F.sequence(F.col("birthyear") - age_gap, F.col("birthyear") + age_gap))
    controls = born.withColumn("birthyear", near).groupBy(*stratum).agg((F.sum("_sum") / F.sum("_n")).alias("control"))
    before = F.col("index_year") - F.col("year")
    cases = rows.where((F.col("y") == 1) & before.between(0, years)).withColumn("years_before", before)
    return cases.join(controls, stratum).groupBy(*keys, "measure", "years_before").agg(
        F.count("*").alias("n_cases"),
        F.avg("value").alias("case_mean"),
        F.avg("control").alias("control_mean"),
        F.stddev_samp(F.col("value") - F.col("control")).alias("std_difference"),
    )


@F.pandas_udf(DoubleType())
def chi_square_tail(statistic: pd.Series) -> pd.Series:
    """Chance that chi-square with one degree of freedom exceeds the statistic; null for null."""
    return statistic.map(lambda x: math.erfc(math.sqrt(x / 2)), na_action="ignore")


def adjusted_associations(labels: DataFrame, exposures: DataFrame, keys: list[str], strata: list[str]) -> DataFrame:
    """Mantel-Haenszel odds ratio and test of every feature against the label, with false discovery rates per group.

    `labels` has the keys, patient_id, y and the strata; `exposures` has patient_id and feature, where repeats count once.
    p_value is null where no stratum is informative or under five cases are expected among the exposed.
    """
    totals = labels.groupBy(*keys, *strata).agg(F.count("*").cast("double").alias("n"), F.sum("y").cast("double").alias("k"))
    exposed = labels.join(exposures.select("patient_id", "feature").distinct(), "patient_id").groupBy(*keys, *strata, "feature").agg(
        F.count("*").alias("x"), F.sum("y").alias("a")
    )
    n, k, x, a = map(F.col, "nkxa")
    spread = F.when(n > 1, x * k * (n - x) * (n - k) / (n * n * (n - 1)))
    sums = exposed.join(totals, [*keys, *strata]).groupBy(*keys, "feature").agg(
        F.sum("x").alias("n_exposed"),
        F.sum("a").alias("n_cases"),
        F.sum(x * k / n).alias("expected"),
        F.sum(a * (n - x - k + a) / n).alias("_with"),
        F.sum((x - a) * (k - a) / n).alias("_against"),
        F.coalesce(F.sum(spread), F.lit(0.0)).alias("_spread"),
    )
    tested = (F.col("_spread") > 0) & (F.col("expected") >= MIN_EXPECTED - ROUNDING)
    statistic = F.when(tested, (F.col("n_cases") - F.col("expected")) ** 2 / F.col("_spread"))
    found = sums.select(
        *keys, "feature", "n_exposed", "n_cases", "expected",
        F.when(F.col("_against") > 0, F.col("_with") / F.col("_against")).alias("odds_ratio"),
        chi_square_tail(statistic).alias("p_value"),
    )
    return with_discovery_rates(found, keys)


def with_discovery_rates(tests: DataFrame, keys: list[str]) -> DataFrame:
    """Adds q_value: the Benjamini-Hochberg adjustment of the non-null p_values of each group."""
    group = Window.partitionBy(*keys, F.col("p_value").isNull())
    up_to, from_here = group.orderBy("p_value"), group.orderBy(F.desc("p_value"))
    scaled = F.when(F.col("p_value").isNotNull(), F.col("p_value") * F.count("p_value").over(group) / F.count("p_value").over(up_to))
    return tests.withColumn("_scaled", scaled).withColumn("q_value", F.min("_scaled").over(from_here)).drop("_scaled")


def treatment_paths(members: DataFrame, dispensings: DataFrame) -> DataFrame:
    """How many members start their drugs in which order: path, n_reached, n_ended, median_days.

    `dispensings` has patient_id, drug_id and date. A drug starts on its first date; drugs that start together form one step,
    named by their ids joined by +, and steps are joined by >. Every member reaches the empty path. median_days lies between
    the last two steps of a path. A member's steps are bounded by the number of drugs.
    """
    starts = dispensings.join(members.select("patient_id"), "patient_id", "left_semi").groupBy("patient_id", "drug_id").agg(F.min("date").alias("date"))
    steps = starts.groupBy("patient_id", "date").agg(F.array_join(F.transform(F.array_sort(F.collect_list("drug_id")), lambda d: d.cast("string")), "+").alias("name"))
    histories = steps.groupBy("patient_id").agg(F.array_sort(F.collect_list(F.struct("date", "name"))).alias("steps"))
    everyone = members.select("patient_id").distinct().join(histories, "patient_id", "left")
    taken = F.coalesce(F.array_size("steps"), F.lit(0))
    reached = everyone.withColumn("taken", taken).withColumn("length", F.explode(F.sequence(F.lit(0), F.col("taken"))))
    names = F.transform(F.slice("steps", 1, F.col("length")), lambda s: s["name"])
    days = F.date_diff(F.get("steps", F.col("length") - 1)["date"], F.get("steps", F.col("length") - 2)["date"])
    return reached.select(
        F.coalesce(F.array_join(names, ">"), F.lit("")).alias("path"),
        (F.col("length") == F.col("taken")).alias("ended"),
        F.when(F.col("length") > 1, days).alias("days"),
    ).groupBy("path").agg(F.count("*").alias("n_reached"), F.count_if("ended").alias("n_ended"), F.median("days").alias("median_days"))
