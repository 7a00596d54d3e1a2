"""Per-patient features: yearly values, trajectories, flags and the yearly panel.

Features stay long — (patient_id, year, feature, value) — until a model needs
a vector. Windows are partitioned by patient (and feature), whose rows are
bounded by the number of study years, never by the size of the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskcohort.functions.vocab import VITALS


def _members(df: DataFrame, cohort: DataFrame | None) -> DataFrame:
    return df if cohort is None else df.join(cohort.select("patient_id"), "patient_id", "left_semi")


def _reading_order(date_col: str, value_col: str):
    """Sort key of readings: date with nulls first, then value."""
    return F.struct(F.col(date_col).isNotNull(), F.col(date_col), F.col(value_col))


def lab_year_values(labs: DataFrame, how: str = "mean") -> DataFrame:
    """One value per (patient_id, year, test): the yearly mean or the last reading."""
    g = labs.groupBy("patient_id", "year", "test")
    if how == "mean":
        out = g.agg(F.avg("test_outcome").alias("value"))
    elif how == "last":
        out = g.agg(F.max_by("test_outcome", _reading_order("event_date", "test_outcome")).alias("value"))
    else:
        raise ValueError(f"unknown yearly value {how!r}")
    return out.select("patient_id", "year", "test", "value")


def vitals_per_period(vitals: DataFrame) -> DataFrame:
    """Mean of each vital per (patient_id, year) over the joined vitals rows."""
    return vitals.groupBy("patient_id", "year").agg(*[F.avg(v).alias(v) for v in VITALS])


def trajectory(readings: DataFrame, key: str, baseline: int, order_col: str) -> DataFrame:
    """Eight statistics per (patient_id, key) over readings with year <= baseline.

    `readings` has patient_id, key, year, value and the tie-breaking
    `order_col`; trend is last minus first reading in (order_col, value) order.
    """
    r = readings.where(F.col("year") <= baseline)
    order = _reading_order(order_col, "value")
    return r.groupBy("patient_id", key).agg(
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.count("value").alias("n"),
        (F.max_by("value", order) - F.min_by("value", order)).alias("trend"),
        (F.max("value") - F.min("value")).alias("trend1"),
        (
            F.avg(F.when(F.col("year") == baseline, F.col("value")))
            - F.avg(F.when(F.col("year") == baseline - 2, F.col("value")))
        ).alias("trend2"),
    )


def lab_trajectory(labs: DataFrame, baseline: int) -> DataFrame:
    readings = labs.select("patient_id", "test", "year", "event_date", F.col("test_outcome").alias("value"))
    return trajectory(readings, "test", baseline, "event_date")


def vitals_long(vitals: DataFrame) -> DataFrame:
    """Joined vitals rows as (patient_id, year, measure, value), null values dropped."""
    return vitals.select(
        "patient_id",
        "year",
        F.explode(F.array(*[F.struct(F.lit(v).alias("measure"), F.col(v).alias("value")) for v in VITALS])).alias("m"),
    ).select("patient_id", "year", "m.measure", "m.value").where(F.col("value").isNotNull())


def vitals_trajectory(vitals: DataFrame, baseline: int) -> DataFrame:
    readings = vitals_long(vitals).withColumn("_order", F.col("year"))
    return trajectory(readings, "measure", baseline, "_order")


def frequent_categories(
    diagnoses: DataFrame, year_labs: DataFrame, cohort: DataFrame, min_prefix_rows: int, min_test_rows: int
) -> DataFrame:
    """Diagnosis prefixes and lab tests with enough rows among the cohort's rows of all years.

    `year_labs` has the number of readings `n` behind each yearly value.
    """
    prefixes = (
        _members(diagnoses, cohort)
        .groupBy("icd9_prefix")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where((F.col("n_rows") >= min_prefix_rows) & F.col("icd9_prefix").isNotNull())
        .select(F.lit("prefix").alias("family"), F.col("icd9_prefix").cast("string").alias("category"), "n_rows")
    )
    tests = (
        _members(year_labs, cohort)
        .groupBy("test")
        .agg(F.sum("n").alias("n_rows"))
        .where(F.col("n_rows") >= min_test_rows)
        .select(F.lit("test").alias("family"), F.col("test").alias("category"), "n_rows")
    )
    return prefixes.unionByName(tests)


def frequent_family(frequent: DataFrame, family: str, name: str) -> DataFrame:
    col = F.col("category").cast("int") if family == "prefix" else F.col("category")
    return frequent.where(F.col("family") == family).select(col.alias(name))


def diagnosis_flags(diagnoses: DataFrame, cohort: DataFrame, frequent_prefixes: DataFrame) -> DataFrame:
    """Distinct (patient_id, year, feature) for frequent prefixes and their chapters."""
    rows = _members(diagnoses, cohort).join(frequent_prefixes, "icd9_prefix", "left_semi")
    features = F.array(
        F.concat(F.lit("dx_"), F.col("icd9_prefix").cast("string")),
        F.concat(F.lit("dx_chapter_"), F.col("icd9_bucket").cast("string")),
    )
    return rows.select("patient_id", "year", F.explode(features).alias("feature")).distinct()


def medication_flags(med_classes: DataFrame, cohort: DataFrame) -> DataFrame:
    """Distinct (patient_id, year, class_id) dispensed to cohort members."""
    return _members(med_classes, cohort).select("patient_id", "year", "class_id").distinct()


def panel_rows(
    cohort: DataFrame,
    patients: DataFrame,
    baseline: int,
    *sources: DataFrame,
) -> DataFrame:
    """Every observed member patient-year of the given sources plus a baseline row per member."""
    years = cohort.select("patient_id", F.lit(baseline).cast("int").alias("year"))
    for s in sources:
        years = years.unionByName(_members(s, cohort).select("patient_id", F.col("year").cast("int")))
    grid = years.distinct()
    return grid.join(patients, "patient_id", "left").select(
        "patient_id", "year", (F.col("year") - F.col("birthyear")).cast("int").alias("age"), F.col("sex").cast("int")
    )


def carry_forward(panel: DataFrame, observed: DataFrame, key: str, limit: int | None = None) -> DataFrame:
    """Carry each (patient_id, key) value forward along the patient's panel rows.

    `observed` has (patient_id, year, key, value) on panel years. With `limit`
    a value reaches at most that many following panel rows. Only the
    (patient, key) pairs that were observed are expanded.
    """
    pairs = observed.select("patient_id", key).distinct()
    grid = panel.select("patient_id", "year").join(pairs, "patient_id")
    g = grid.join(observed.select("patient_id", "year", key, "value"), ["patient_id", "year", key], "left")
    start = Window.unboundedPreceding if limit is None else -limit
    w = Window.partitionBy("patient_id", key).orderBy("year").rowsBetween(start, 0)
    out = g.select("patient_id", "year", key, F.last("value", ignorenulls=True).over(w).alias("value"))
    return out.where(F.col("value").isNotNull())


def ever_flags(panel: DataFrame, flags: DataFrame) -> DataFrame:
    """(patient_id, year, feature) on every panel row at or after the feature's first year."""
    first = flags.groupBy(F.col("patient_id").alias("_pid"), F.col("feature").alias("_feature")).agg(
        F.min("year").alias("_first")
    )
    p = panel.select("patient_id", "year")
    on = (F.col("patient_id") == F.col("_pid")) & (F.col("year") >= F.col("_first"))
    return p.join(first, on).select("patient_id", "year", F.col("_feature").alias("feature"))


def carry_forward_rows(panel: DataFrame, flags: DataFrame, key: str, n: int) -> DataFrame:
    """Flags that stay on for the n panel rows after the row they were seen in."""
    numbered = panel.select(
        "patient_id", "year", F.row_number().over(Window.partitionBy("patient_id").orderBy("year")).alias("_rn")
    )
    seen = flags.join(numbered, ["patient_id", "year"]).select(
        "patient_id", key, F.explode(F.sequence(F.col("_rn"), F.col("_rn") + n)).alias("_rn")
    )
    return seen.join(numbered, ["patient_id", "_rn"]).select("patient_id", "year", key).distinct()


def rank_top(counts: DataFrame, count_col: str, key_col: str, n: int) -> DataFrame:
    """First n rows by count descending then key ascending, with a 1-based rank.

    The input is already aggregated to one row per category (a vocabulary),
    so the single ordered window is small.
    """
    w = Window.orderBy(F.col(count_col).desc(), F.col(key_col).asc())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def top_tests(carried_labs: DataFrame, baseline: int, n_tests: int) -> DataFrame:
    counts = (
        carried_labs.where(F.col("year") == baseline)
        .groupBy("test")
        .agg(F.count_distinct("patient_id").alias("n_present"))
    )
    return rank_top(counts, "n_present", "test", n_tests).select("test", "n_present", F.col("rank").cast("int"))


def top_codes(ever: DataFrame, baseline: int, n_codes: int, barred: list[int], drop_250: bool) -> DataFrame:
    prefixes = ever.where((F.col("year") == baseline) & F.col("feature").rlike("^dx_[0-9]+$")).select(
        "patient_id", F.substring(F.col("feature"), 4, 100).cast("int").alias("icd9_prefix")
    )
    counts = (
        prefixes.where(~F.col("icd9_prefix").isin(list(barred)))
        .groupBy("icd9_prefix")
        .agg(F.count_distinct("patient_id").alias("n_patients"))
    )
    ranked = rank_top(counts, "n_patients", "icd9_prefix", n_codes + 1 if drop_250 else n_codes)
    if drop_250:
        ranked = ranked.where(F.col("icd9_prefix") != 250)
    return ranked.select("icd9_prefix", "n_patients", F.col("rank").cast("int"))


def dense_year_grid(members: DataFrame, yearly_vitals: DataFrame, start: int, baseline: int) -> DataFrame:
    """One row per member and year start..baseline with that year's vitals and the label on the baseline row."""
    grid = members.select("patient_id", "y", F.explode(F.sequence(F.lit(start), F.lit(baseline))).alias("year"))
    return grid.join(yearly_vitals, ["patient_id", "year"], "left").select(
        "patient_id",
        "year",
        *VITALS,
        F.when(F.col("year") == baseline, F.col("y")).cast("int").alias("y"),
    )


def pack_sequences(grid: DataFrame, features: list[str]) -> DataFrame:
    """Per patient, the year-ordered matrix of standardized, zero-filled features.

    Mean and population std per feature come from one global aggregate (one
    number per feature, bounded by the feature count).
    """
    filled = grid.select("patient_id", "year", "y", *[F.coalesce(F.col(f), F.lit(0.0)).alias(f) for f in features])
    stats = filled.agg(*[F.avg(f).alias(f"m_{f}") for f in features], *[F.stddev_pop(f).alias(f"s_{f}") for f in features]).first()
    scaled = []
    for f in features:
        m, s = stats[f"m_{f}"], stats[f"s_{f}"]
        scaled.append((F.lit(0.0) if not s else (F.col(f) - F.lit(m)) / F.lit(s)).alias(f))
    rows = filled.select("patient_id", "year", "y", F.array(*scaled).alias("x"))
    packed = rows.groupBy("patient_id").agg(
        F.array_sort(F.collect_list(F.struct("year", "x"))).alias("_steps"),
        F.max("y").alias("y"),
    )
    return packed.select("patient_id", F.transform("_steps", lambda s: s["x"]).alias("seq"), F.col("y").cast("int"))
