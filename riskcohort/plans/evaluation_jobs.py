"""Evaluation jobs: ranking metrics, fold summaries, attribution summaries,
fold assignment, bootstrap and fold-safe imputation.

Metric jobs score a transparent baseline risk score — each patient's mean
glucose up to baseline — so the metric pipeline can be run and checked
without a fitted model; model jobs feed their own predictions through the
same operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskcohort.functions import vocab as V
from riskcohort.operators import metrics as M
from riskcohort.operators import validation as VAL
from riskcohort.operators.bootstrap import bootstrap_areas
from riskcohort.operators.sizing import cut_lineage
from riskcohort.operators.stats import exact_quantiles
from riskcohort.plans.feature_jobs import diabetes_panel
from riskcohort.plans.study import Study

METRICS = ["auroc", "auprc", "sensitivity", "specificity", "bacc"]


def glucose_score(study: Study) -> DataFrame:
    """Mean glucose per patient over readings up to baseline."""
    return (
        study.labs.where((F.col("test") == V.GLUCOSE_TEST) & (F.col("year") <= study.config.baseline))
        .groupBy("patient_id")
        .agg(F.avg("test_outcome").alias("_glucose"))
    )


def score_rows(study: Study, rows: DataFrame) -> DataFrame:
    """Attach the glucose score (0 when a patient has none) and fold = patient_id mod 5."""
    return rows.join(glucose_score(study), "patient_id", "left").select(
        *rows.columns,
        (F.col("patient_id") % 5).cast("int").alias("fold"),
        F.coalesce(F.col("_glucose"), F.lit(0.0)).alias("score"),
    )


def baseline_predictions(study: Study) -> DataFrame:
    """(outcome, patient_id, y, fold, score) for diabetes training labels."""
    return score_rows(study, study.population_labels("diabetes").select("outcome", "patient_id", "y"))


def _curve(spark: SparkSession, folder: str):
    s = Study(spark, folder)
    return M.curve_table(baseline_predictions(s), ["outcome", "fold"])


def auroc(spark: SparkSession, folder: str) -> DataFrame:
    """AUROC per outcome and fold."""
    return M.auroc(_curve(spark, folder), ["outcome", "fold"])


def auprc(spark: SparkSession, folder: str) -> DataFrame:
    """Trapezoid area under precision-recall per outcome and fold."""
    return M.auprc(_curve(spark, folder), ["outcome", "fold"])


def youden_operating_point(spark: SparkSession, folder: str) -> DataFrame:
    """Threshold, sensitivity and specificity at the Youden point per outcome and fold."""
    y = M.youden_point(_curve(spark, folder), ["outcome", "fold"])
    return y.select("outcome", "fold", "threshold", "sensitivity", "specificity")


def balanced_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced accuracy above the Youden threshold per outcome and fold."""
    return M.balanced_accuracy(M.youden_point(_curve(spark, folder), ["outcome", "fold"]), ["outcome", "fold"])


def metrics_per_fold(curve: DataFrame, keys: list[str]) -> DataFrame:
    """Long (keys..., metric, value) rows of the five report metrics."""
    a = M.auroc(curve, keys).select(*keys, F.lit("auroc").alias("metric"), F.col("auroc").alias("value"))
    p = M.auprc(curve, keys).select(*keys, F.lit("auprc").alias("metric"), F.col("auprc").alias("value"))
    y = M.youden_point(curve, keys)
    sens = y.select(*keys, F.lit("sensitivity").alias("metric"), F.col("sensitivity").alias("value"))
    spec = y.select(*keys, F.lit("specificity").alias("metric"), F.col("specificity").alias("value"))
    b = M.balanced_accuracy(y, keys).select(*keys, F.lit("bacc").alias("metric"), F.col("balanced_accuracy").alias("value"))
    return a.unionByName(p).unionByName(sens).unionByName(spec).unionByName(b)


def fold_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and population std of each metric over folds, per outcome."""
    per_fold = metrics_per_fold(_curve(spark, folder), ["outcome", "fold"])
    return M.fold_spread(per_fold, ["outcome", "metric"], "value").select("outcome", "metric", "mean", "std")


def results_table(spark: SparkSession, folder: str) -> DataFrame:
    """One row per metric, one 'mean (std)' cell per outcome, three decimals half-up."""
    summary = fold_summary(spark, folder)
    cell = F.when(
        F.col("mean").isNotNull(),
        F.format_string("%.3f (%.3f)", F.round("mean", 3), F.round(F.coalesce(F.col("std"), F.lit(0.0)), 3)),
    )
    wide = summary.select("metric", "outcome", cell.alias("cell")).groupBy("metric").pivot("outcome", list(V.OUTCOMES)).agg(
        F.first("cell")
    )
    metrics = summary.sparkSession.createDataFrame([(m, i) for i, m in enumerate(METRICS)], "metric string, _order int")
    return metrics.join(wide, "metric", "left").orderBy("_order").select("metric", *V.OUTCOMES)


def auroc_by_subgroup(spark: SparkSession, folder: str) -> DataFrame:
    """AUROC per sex: mean and population std over folds."""
    s = Study(spark, folder)
    pred = baseline_predictions(s).join(s.patients.select("patient_id", "sex"), "patient_id").where(F.col("sex").isNotNull())
    keys = ["outcome", "sex", "fold"]
    per_fold = M.auroc(M.curve_table(pred, keys), keys)
    out = M.fold_spread(per_fold, ["outcome", "sex"], "auroc")
    return out.select("outcome", F.col("sex").cast("int"), F.col("mean").alias("mean_auroc"), F.col("std").alias("std_auroc"), "n_folds")


def multi_label_long(spark: SparkSession, folder: str, population: str = "diabetes") -> DataFrame:
    """Complication-free members' seven labels as (patient_id, task, y)."""
    from riskcohort.plans.cohort_jobs import multi_outcome_labels

    wide = multi_outcome_labels(spark, folder).where(F.col("population") == population)
    tasks = list(V.OUTCOMES) + ["any"]
    return wide.select(
        "patient_id", F.explode(F.array(*[F.struct(F.lit(t).alias("task"), F.col(t).alias("y")) for t in tasks])).alias("t")
    ).select("patient_id", "t.task", "t.y")


def auroc_by_task(spark: SparkSession, folder: str) -> DataFrame:
    """AUROC per label of the multi-label set and fold."""
    s = Study(spark, folder)
    pred = score_rows(s, multi_label_long(spark, folder))
    return M.auroc(M.curve_table(pred, ["task", "fold"]), ["task", "fold"])


def attribution_standin(study: Study) -> DataFrame:
    """Per diabetes label row and vital: value at baseline and its centred value as attribution."""
    b = study.config.baseline
    vit = study.yearly_vitals.where(F.col("year") == b)
    rows = study.population_labels("diabetes").select("outcome", "patient_id").join(vit, "patient_id", "left")
    long = rows.select(
        "outcome",
        "patient_id",
        F.explode(F.array(*[F.struct(F.lit(v).alias("feature"), F.col(v).alias("value")) for v in V.VITALS])).alias("f"),
    ).select("outcome", "patient_id", "f.feature", "f.value")
    means = long.groupBy("outcome", "feature").agg(F.avg("value").alias("_mean"))
    return long.join(means, ["outcome", "feature"]).select(
        "outcome",
        "patient_id",
        "feature",
        "value",
        F.coalesce(F.col("value") - F.col("_mean"), F.lit(0.0)).alias("shap"),
    )


def shap_ranking_of(attributions: DataFrame, top: int = 5) -> DataFrame:
    """Top features per outcome by total absolute attribution."""
    from pyspark.sql import Window

    imp = attributions.groupBy("outcome", "feature").agg(F.sum(F.abs("shap")).alias("importance"))
    w = Window.partitionBy("outcome").orderBy(F.col("importance").desc(), F.col("feature"))
    return imp.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)


def shap_distribution_of(attributions: DataFrame) -> DataFrame:
    """Per feature and attribution bin: rows, missing values and mean clipped feature value."""
    a = attributions
    rng = a.groupBy("feature").agg(F.min("shap").alias("_lo"), F.max("shap").alias("_hi"))
    q = exact_quantiles(a, ["feature"], "value", [0.05, 0.95, 0.01, 0.99], ["p5", "p95", "p1", "p99"])
    mm = a.groupBy("feature").agg(F.min("value").alias("_vmin"), F.max("value").alias("_vmax"))
    bounds = mm.join(q, "feature", "left").select(
        "feature",
        F.when(F.col("p5") != F.col("p95"), F.col("p5")).when(F.col("p1") != F.col("p99"), F.col("p1")).otherwise(F.col("_vmin")).alias("_clo"),
        F.when(F.col("p5") != F.col("p95"), F.col("p95")).when(F.col("p1") != F.col("p99"), F.col("p99")).otherwise(F.col("_vmax")).alias("_chi"),
    )
    j = a.join(rng, "feature").join(bounds, "feature")
    bin_ = F.bround(100.0 * (F.col("shap") - F.col("_lo")) / (F.col("_hi") - F.col("_lo") + 1e-8), 0).cast("int")
    clipped = F.least(F.greatest(F.col("value"), F.col("_clo")), F.col("_chi"))
    return j.groupBy("feature", bin_.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("value").isNull(), 1).otherwise(0)).cast("long").alias("n_missing"),
        F.avg(clipped).alias("mean_value"),
    )


def shap_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Top vitals per outcome by total absolute centred value."""
    r = shap_ranking_of(attribution_standin(Study(spark, folder)))
    return r.select("outcome", "feature", "importance", F.col("rank").cast("int"))


def shap_distribution(spark: SparkSession, folder: str, outcome: str = "eyes") -> DataFrame:
    """Attribution histogram per vital for one outcome."""
    a = attribution_standin(Study(spark, folder)).where(F.col("outcome") == outcome)
    return shap_distribution_of(a)


def assign_folds(spark: SparkSession, folder: str, k: int = 5, seed: int = 23) -> DataFrame:
    """Seeded label-stratified k folds per population and outcome."""
    labels = Study(spark, folder).labels
    out = VAL.assign_folds(labels, ["population", "outcome"], k, seed)
    return out.select("population", "outcome", "patient_id", "y", "fold")


def stratified_bootstrap(spark: SparkSession, folder: str, replicates: int = 10, seed: int = 23) -> DataFrame:
    """Class-size-preserving resamples of each held-out fold (diabetes, eyes)."""
    s = Study(spark, folder)
    rows = s.labels.where((F.col("population") == "diabetes") & (F.col("outcome") == "eyes")).select(
        "patient_id", "y", (F.col("patient_id") % 5).cast("int").alias("fold")
    )
    return VAL.stratified_bootstrap(rows, ["fold"], replicates, seed)


def baseline_lab_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every diabetes member x top test with its carried-forward baseline value (null if none).

    The rows are stored: Spark takes the unexpanded grid for a small table and would broadcast all of it in later joins.
    """
    p = diabetes_panel(spark, folder)
    tests = sorted(r[0] for r in p.top_tests.select("test").collect())
    grid = p.cohort.select(
        "patient_id",
        (F.col("patient_id") % 5).cast("int").alias("fold"),
        F.explode(F.array(*[F.lit(t) for t in tests] or [F.lit(None).cast("string")])).alias("test"),
    ).where(F.col("test").isNotNull())
    return cut_lineage(grid.join(p.baseline_labs(), ["patient_id", "test"], "left"))


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out baseline labs filled with the training folds' median."""
    return VAL.impute_folds(baseline_lab_rows(spark, folder), "test", 5, "median")


def impute_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out baseline labs filled with the training folds' mean."""
    return VAL.impute_folds(baseline_lab_rows(spark, folder), "test", 5, "mean")


def standardize(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out baseline labs median-filled and scaled by training-fold mean and std."""
    return VAL.standardize_folds(baseline_lab_rows(spark, folder), "test", 5)


def bootstrap_metrics(spark: SparkSession, folder: str, replicates: int = 1_000, seed: int = 23) -> DataFrame:
    """AUROC and AUPRC of each stratified bootstrap replicate per outcome and fold, with 95 % percentile intervals."""
    scored = cut_lineage(baseline_predictions(Study(spark, folder)))
    return bootstrap_intervals(scored, ["outcome", "fold"], replicates, seed)


def bootstrap_intervals(scored: DataFrame, keys: list[str], replicates: int, seed: int) -> DataFrame:
    """Both areas per replicate of each group of `scored` (keys, patient_id, y, score), and their 2.5 and 97.5 % quantiles."""
    areas = cut_lineage(bootstrap_areas(M.curve_table(scored, keys), keys, replicates, seed))
    bounds = areas.groupBy(*keys).agg(
        *[F.percentile(m, q).alias(f"{m}_{side}") for m in ("auroc", "auprc") for side, q in (("low", 0.025), ("high", 0.975))]
    )
    return areas.join(bounds, keys)
