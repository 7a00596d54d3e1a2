"""Whole experiments and scoring jobs: which predictors and which labels to learn from, and today's patients at risk.

Held-out predictions of every run are stored; the returned tables summarise them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskcohort.functions import vocab as V
from riskcohort.operators import metrics as M
from riskcohort.operators import validation as VAL
from riskcohort.operators.modeling import SCORES, apply_models, fit_models, nested_models, risk_columns, sample_logistic, sample_trees, single_label
from riskcohort.operators.sizing import cut_lineage, fresh_folder
from riskcohort.operators.stats import quantile_buckets, running_sums
from riskcohort.plans.dataset_jobs import HISTORY_TESTS, POPULATIONS, STATISTICS, stored_histories
from riskcohort.plans.model_jobs import CANDIDATES, FEATURES, SEED, TASKS, all_predictors, label_rows
from riskcohort.plans.study import Study
from riskcohort.sources import stores

# Predictors of the set `trajectory`, in a fixed order.
HISTORY_FEATURES = [
    "age", "sex", "smoking", "years_since_onset", *V.VITALS, *HISTORY_TESTS,
    *(f"{m}_{name}" for m in (*V.VITALS, *HISTORY_TESTS) for name in STATISTICS),
]
# Settings tried per search when predictor sets or labels are compared; every side gets the same.
SET_CANDIDATES, LABEL_CANDIDATES = 8, 6


def auroc_summary(predictions: DataFrame, keys: list[str], score: str = "score") -> DataFrame:
    """Per group: patients, cases, and mean and spread over folds of the AUROC; folds with one label are left out."""
    per_fold = M.auroc(M.curve_table(predictions, [*keys, "fold"], score), [*keys, "fold"])
    spread = M.fold_spread(per_fold, keys, "auroc").select(*keys, F.col("mean").alias("mean_auroc"), F.col("std").alias("std_auroc"))
    counts = predictions.groupBy(*keys).agg(F.count("*").alias("n_patients"), F.sum("y").cast("bigint").alias("n_cases"))
    return counts.join(spread, keys, "left").select(*keys, "n_patients", "n_cases", "mean_auroc", "std_auroc")


def predictor_rows(study: Study) -> DataFrame:
    """(population, predictor_set, outcome, patient_id, fold, y, x) for all predictors, eight of them, and whole histories."""
    history = stored_histories(study).groupBy("population", "outcome", "patient_id").agg(
        F.map_from_entries(F.collect_list(F.struct("feature", "value"))).alias("known")
    )
    history = history.select("population", "outcome", "patient_id", F.array(*(F.col("known")[f] for f in HISTORY_FEATURES)).alias("x"))
    folds = study.keep(VAL.assign_folds(study.labels, ["population", "outcome"], 5, SEED))
    parts = [folds.join(history, ["population", "outcome", "patient_id"]).withColumn("predictor_set", F.lit("trajectory"))]
    for population in POPULATIONS:
        own = folds.where(F.col("population") == population)
        for name, matrix in (("all", all_predictors(study, population)), ("eight", study.panel(population).baseline_matrix(FEATURES))):
            parts.append(own.join(matrix, "patient_id").withColumn("predictor_set", F.lit(name)))
    columns = ["population", "predictor_set", "outcome", "patient_id", "fold", "y", "x"]
    return cut_lineage(reduce(DataFrame.unionByName, (p.select(*columns) for p in parts)))


def predictor_set_comparison(spark: SparkSession, folder: str, path: str | None = None, candidates: int = SET_CANDIDATES) -> DataFrame:
    """Does the full predictor set, or patient history, predict complications better than eight predictors?

    Both models are tuned on each set, with the same folds everywhere. Trees are judged by their calibrated scores.
    """
    rows, path = predictor_rows(Study(spark, folder)), path or fresh_folder(spark, "predictor-sets")
    keys = ["population", "model", "predictor_set", "outcome"]
    for name, model in (("logreg", sample_logistic(candidates, SEED)), ("trees", sample_trees(candidates, SEED))):
        found = single_label(nested_models(rows, ["population", "predictor_set", "outcome"], model, SEED).predictions)
        stores.write_partitions(found.withColumn("model", F.lit(name)), path, keys[:3])
    judged = F.coalesce("score_calibrated", "score").alias("score")
    return auroc_summary(spark.read.parquet(path).select(*keys, "fold", "y", judged), keys)


def joint_label_comparison(spark: SparkSession, folder: str, path: str | None = None, candidates: int = LABEL_CANDIDATES) -> DataFrame:
    """One model per complication against models that learn several together, on complication-free patients.

    `single` learns one outcome; `paired` that outcome and whether any occurs; `joint` all seven labels at once. Splits of
    the trees serve all labels of a model. Settings are chosen by the outcome's inner AUROC, for `joint` by that of `any`.
    """
    s, path = Study(spark, folder), path or fresh_folder(spark, "joint-labels")
    parts = [label_rows(s, p, all_predictors(s, p)).withColumn("population", F.lit(p)) for p in POPULATIONS]
    members = parts[0].unionByName(parts[1])
    labels = [F.struct(F.lit(t).alias("outcome"), F.array(F.col("labels")[i], F.col("labels")[len(TASKS) - 1]).alias("labels")) for i, t in enumerate(TASKS[:-1])]
    each = members.select("population", "patient_id", "x", F.inline(F.array(*labels))).withColumn("y", F.col("labels")[0].cast("int"))
    sets = VAL.assign_folds(each, ["population", "outcome"], 5, SEED).drop("labels", "_key")
    stores.write_training_sets(sets.join(each.select("population", "outcome", "patient_id", "labels"), ["population", "outcome", "patient_id"]), f"{path}/training_sets")
    paired = stores.read_partitions(spark, f"{path}/training_sets", ["population", "outcome", "patient_id", "fold", "labels", "x"])

    trees, runs = sample_trees(candidates, SEED), ["population", "outcome"]
    single = nested_models(paired.withColumn("labels", F.slice("labels", 1, 1)), runs, trees, SEED).predictions
    both = nested_models(paired, runs, trees, SEED).predictions
    joint = nested_models(members, ["population"], trees, SEED, target=len(TASKS) - 1, stratify=False).predictions
    columns = ["population", "variant", "outcome", "patient_id", "fold", F.col("label").cast("int").alias("y"), "score"]
    first = [p.withColumns({"variant": F.lit(v), "label": F.col("labels")[0], "score": F.get("scores", F.lit(0))}).select(*columns) for v, p in (("single", single), ("paired", both))]
    tasks = F.arrays_zip(F.array(*map(F.lit, TASKS)).alias("outcome"), F.col("labels").alias("label"), F.col("scores").alias("score"))
    every = joint.select("population", "patient_id", "fold", F.lit("joint").alias("variant"), F.inline(tasks)).select(*columns)
    stores.write_partitions(reduce(DataFrame.unionByName, [*first, every]), f"{path}/predictions", ["population", "variant"])
    return auroc_summary(spark.read.parquet(f"{path}/predictions"), ["population", "variant", "outcome"])


def rank_by_score(scores: DataFrame, groups: list[str]) -> DataFrame:
    """Adds rank: 1 for the highest score of a group, ties by patient_id; rows without a score follow by patient_id.

    Scores are cut into ranges first, so no task sorts a whole group.
    """
    order = scores.withColumn("_order", F.coalesce(-F.col("score"), F.col("patient_id").cast("double")))
    dealt = quantile_buckets(order, groups, "_order", 32).withColumn("_one", F.lit(1))
    ranked = running_sums(dealt, groups, "_bucket", [F.col("_order"), F.col("patient_id")], ["_one"])
    return ranked.select(*scores.columns, F.col("cum__one").cast("int").alias("rank"))


def current_patient_risk(spark: SparkSession, folder: str, today: int = 2013) -> DataFrame:
    """Rank today's diabetes patients by their risk of each complication they don't have yet.

    One L1 logistic model per outcome learns from the whole study of the configured baseline year, its fill values and
    scales included, and scores the patients' features of this year. Where all training labels are alike there is no score.
    """
    then = Study(spark, folder)
    now = then.of_years(baseline=today)
    outcomes = F.array(*map(F.lit, then.config.outcomes))
    labels = then.population_labels("diabetes").select("outcome", "patient_id", F.array(F.col("y").cast("double")).alias("labels"))
    train = cut_lineage(labels.join(then.panel("diabetes").baseline_matrix(FEATURES), "patient_id"))
    varied = train.groupBy("outcome").agg(F.count_distinct("labels").alias("kinds")).where("kinds > 1").select("outcome")
    fits = fit_models(train.join(varied, "outcome", "left_semi"), ["outcome"], sample_logistic(CANDIDATES, SEED), SEED)

    affected = then.outcome_onset.where(F.col("onset_year") <= today).select("outcome", "patient_id")
    patients = now.panel("diabetes").baseline_matrix(FEATURES).withColumn("outcome", F.explode(outcomes))
    scored = apply_models(cut_lineage(patients.join(affected, ["outcome", "patient_id"], "left_anti")), fits, ["outcome"], risk_columns, SCORES)
    return rank_by_score(cut_lineage(scored.select("outcome", "patient_id", F.get("scores", F.lit(0)).alias("score"))), ["outcome"])
