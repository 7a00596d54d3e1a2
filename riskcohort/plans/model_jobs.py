"""Risk-model jobs: tuned L1 logistic regression, tuned boosted trees with
calibration, multi-label and sequence models, Shapley attributions.

Model rows are one baseline feature array per at-risk patient and outcome,
with the label and a seeded label-stratified fold. Every job fits each outcome
and outer fold in a task of its own (see `operators.modeling`).
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskcohort.functions import vocab as V
from riskcohort.operators import validation as VAL
from riskcohort.operators.metrics import score_deciles
from riskcohort.operators.modeling import (
    NUMBERS,
    Arrays,
    BoostedTrees,
    apply_models,
    bins_of,
    coefficients,
    fit_models,
    fitted_trees,
    nested_models,
    sample_logistic,
    sample_trees,
    search_table,
    single_label,
)
from riskcohort.operators.sizing import cut_lineage, fresh_folder
from riskcohort.operators.treeshap import tree_shap
from riskcohort.plans.dataset_jobs import POPULATIONS, baseline_features, catalog
from riskcohort.plans.study import Study
from riskcohort.sources import stores

SEED = 23
SHAP_SEED = 8902
# Sampled settings per search.
CANDIDATES = 20
# Settings of the trees where they aren't tuned.
PLAIN_TREES = BoostedTrees(((50, 0.1, 3),))
FEATURES = list(V.EIGHT_PREDICTORS)


def model_rows(study: Study, population: str = "diabetes", features: list[str] = FEATURES, seed: int = SEED, k: int = 5) -> DataFrame:
    """(outcome, patient_id, y, fold, x) for the at-risk members of one population."""
    panel = study.panel(population)
    matrix = panel.baseline_matrix(features)
    labels = study.population_labels(population).select("outcome", "patient_id", "y")
    rows = labels.join(matrix, "patient_id", "left")
    return cut_lineage(VAL.assign_folds(rows, ["outcome"], k, seed).select("outcome", "patient_id", "y", "fold", "x"))


def _logistic(rows: DataFrame, seed: int = SEED):
    return nested_models(rows, ["outcome"], sample_logistic(CANDIDATES, seed), seed)


def logistic_model(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out risk per diabetes outcome from the tuned L1 logistic model on the eight predictors."""
    run = _logistic(model_rows(Study(spark, folder)))
    return single_label(run.predictions).select("outcome", "patient_id", "fold", "y", "score")


def random_search(spark: SparkSession, folder: str) -> DataFrame:
    """Mean inner-fold AUROC of each sampled C per outcome and outer fold, and the chosen one."""
    return search_table(_logistic(model_rows(Study(spark, folder))).fits, ["outcome", "fold"], {"c": "double"})


def tree_random_search(spark: SparkSession, folder: str) -> DataFrame:
    """Mean inner-fold AUROC of each sampled number of trees, learning rate and depth per outcome and outer fold, and the chosen ones."""
    run = nested_models(model_rows(Study(spark, folder)), ["outcome"], sample_trees(CANDIDATES, SEED), SEED)
    return search_table(run.fits, ["outcome", "fold"], {"n_trees": "int", "learning_rate": "double", "depth": "int"})


def logistic_coefficients(spark: SparkSession, folder: str, seeds: tuple[int, ...] = (23, 24)) -> DataFrame:
    """Coefficients of the tuned logistic model on standardized features per seed and outer fold."""
    s, out = Study(spark, folder), None
    for seed in seeds:
        found = coefficients(_logistic(model_rows(s, seed=seed), seed).fits, ["outcome", "fold"], FEATURES).withColumn("seed", F.lit(seed))
        out = found if out is None else out.unionByName(found)
    return out.select("outcome", "seed", "fold", "feature", "coef")


def _trees(spark: SparkSession, folder: str) -> DataFrame:
    return single_label(nested_models(model_rows(Study(spark, folder)), ["outcome"], PLAIN_TREES, SEED).predictions)


def boosted_trees_model(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out risk per diabetes outcome from boosted trees on unimputed features."""
    return _trees(spark, folder).select("outcome", "patient_id", "fold", "y", "score")


def calibrate_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Sigmoid-calibrated tree scores, averaged over four calibration splits per outer fold."""
    return _trees(spark, folder).select("outcome", "patient_id", "score_calibrated")


def calibration_by_decile(spark: SparkSession, folder: str) -> DataFrame:
    """Observed case rate against mean calibrated score per score decile, outcome and fold."""
    return score_deciles(_trees(spark, folder), ["outcome", "fold"], "score_calibrated")


def label_rows(study: Study, population: str, features: DataFrame) -> DataFrame:
    """(patient_id, fold, labels, x) of the complication-free members: all outcomes' labels, then `any`; folds are not stratified."""
    from riskcohort.plans.cohort_jobs import complication_labels

    wide = complication_labels(study).where(F.col("population") == population)
    labels = wide.select("patient_id", F.array(*(F.col(t).cast("double") for t in TASKS)).alias("labels"))
    members = VAL.assign_folds(labels, [], 5, SEED, stratify=None).select("patient_id", "fold", "labels")
    return cut_lineage(members.join(features, "patient_id", "left"))


TASKS = [*V.OUTCOMES, "any"]


def multi_outcome_model(spark: SparkSession, folder: str, population: str = "diabetes", tune_by: str = "any") -> DataFrame:
    """One model per fold scoring all seven labels of the complication-free members.

    The L1 logistic model shares its coefficients between the labels and gives each a constant of its own, so it learns
    one risk direction and one offset per label. Its penalty is chosen by the inner AUROC of the label `tune_by`.
    """
    return joint_risks(Study(spark, folder), population, tune_by)


def joint_risks(s: Study, population: str = "diabetes", tune_by: str = "any") -> DataFrame:
    """`multi_outcome_model` of one study."""
    rows = label_rows(s, population, s.panel(population).baseline_matrix(FEATURES)).withColumn("run", F.lit("all"))
    run = nested_models(rows, ["run"], sample_logistic(CANDIDATES, SEED), SEED, target=TASKS.index(tune_by), stratify=False)
    names = F.array(*map(F.lit, TASKS))
    each = F.arrays_zip(names.alias("task"), F.col("labels").alias("y"), F.col("scores").alias("score"))
    return run.predictions.select("patient_id", "fold", F.inline(each)).select("patient_id", "task", "fold", F.col("y").cast("int"), "score")


def sequence_model(spark: SparkSession, folder: str) -> DataFrame:
    """Risk from each patient's whole 2003-to-baseline vitals history (diabetes, eyes).

    The year-by-feature matrix is flattened into one vector and scored by a tuned
    L1 logistic model per fold; the model is not recurrent.
    """
    return sequence_risks(Study(spark, folder))


def sequence_risks(study: Study) -> DataFrame:
    """`sequence_model` of one study."""
    from riskcohort.plans.feature_jobs import vitals_sequences

    flat = vitals_sequences(study).select(F.lit("eyes").alias("outcome"), "patient_id", "y", F.flatten("seq").alias("x"))
    rows = cut_lineage(VAL.assign_folds(flat, ["outcome"], 5, SEED))
    return single_label(_logistic(rows).predictions).select("patient_id", "fold", "y", "score")


def attributions(model: Arrays, x) -> Iterable[pa.Array]:
    """Shapley values of each row's features."""
    yield pa.array(tree_shap(bins_of(model, x), fitted_trees(model)).tolist(), NUMBERS)


def shap_values(spark: SparkSession, folder: str) -> DataFrame:
    """Exact tree Shapley values of tuned boosted trees refit on all at-risk diabetes rows, per outcome."""
    rows = model_rows(Study(spark, folder), seed=SHAP_SEED).withColumn("labels", F.array(F.col("y").cast("double")))
    fits = fit_models(rows, ["outcome"], sample_trees(CANDIDATES, SHAP_SEED), SHAP_SEED)
    named = rows.select("outcome", "patient_id", "x", F.col("x").alias("value"))
    found = apply_models(named, fits, ["outcome"], attributions, {"shap": NUMBERS})
    each = F.arrays_zip(F.array(*map(F.lit, FEATURES)).alias("feature"), "value", "shap")
    return found.select("outcome", "patient_id", F.inline(each))


def impute_chained(spark: SparkSession, folder: str, rounds: int = 3) -> DataFrame:
    """Eight baseline predictors per diabetes outcome and outer fold, filled by chained equations.

    Each outer fold's training rows fit the median start and the regressions;
    its held-out rows are filled with them. One row per split row and feature.
    """
    from riskcohort.operators.imputation import chained_imputation
    from riskcohort.operators.splits import nested_splits

    rows = model_rows(Study(spark, folder))
    splits = nested_splits(rows, ["outcome"], 5, 0, SEED)
    filled = chained_imputation(splits, ["outcome", "outer", "inner"], len(FEATURES), rounds)
    names = F.array(*[F.lit(f) for f in FEATURES])
    return filled.select(
        "outcome", F.col("outer").cast("int").alias("fold"), "role", "patient_id",
        F.posexplode(F.arrays_zip(names.alias("feature"), F.col("x").alias("value"), F.col("observed").alias("observed"))).alias("j", "v"),
    ).select("outcome", "fold", "role", "patient_id", "v.feature", "v.value", (~F.col("v.observed")).cast("int").alias("imputed"))


PREDICTION_COLUMNS = ["population", "model", "outcome", "patient_id", "fold", "sex", "y", "score", "score_calibrated"]


def stored_model_rows(study: Study, path: str, features: list[str] = FEATURES, sets: dict | None = None) -> DataFrame:
    """Write the model rows of both populations (and feature sets) to a training-set store and read them back."""
    sets = sets or {"eight": features}
    parts = []
    for population in ("diabetes", "prediabetes"):
        rows = model_rows(study, population, features)
        for name, chosen in sets.items():
            keep = F.array(*[(F.col("x")[i] if f in chosen else F.lit(None).cast("double")) for i, f in enumerate(features)])
            parts.append(rows.select(F.lit(population).alias("population"), F.lit(name).alias("feature_set"), "outcome", "patient_id", "y", "fold", keep.alias("x")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    stores.write_partitions(out, path, ["population", "feature_set", "outcome"])
    return study.spark.read.parquet(path).select(
        "population", "feature_set", "outcome", F.col("patient_id").cast("long"), F.col("y").cast("int"), F.col("fold").cast("int"), "x"
    )


def all_predictors(study: Study, population: str) -> DataFrame:
    """(patient_id, x): every predictor of one population at baseline."""
    names = [r["feature"] for r in catalog(study, population).where("feature_set = 'all'").orderBy("position").collect()]
    return baseline_features(study, population).select("patient_id", F.array(*(F.col("features")[n] for n in names)).alias("x"))


def all_predictor_rows(study: Study, population: str) -> DataFrame:
    """Model rows that hold every predictor of one population at baseline."""
    labels = study.population_labels(population).select("population", F.lit("all").alias("feature_set"), "outcome", "patient_id", "y")
    rows = labels.join(all_predictors(study, population), "patient_id", "left")
    return cut_lineage(VAL.assign_folds(rows, ["outcome"], 5, SEED))


def _both_models(rows: DataFrame, tasks: list[str], candidates: int = CANDIDATES) -> DataFrame:
    """Held-out scores of the tuned logistic model and of tuned trees."""
    runs = {"logreg": sample_logistic(candidates, SEED), "trees": sample_trees(candidates, SEED)}
    parts = [single_label(nested_models(rows, tasks, model, SEED).predictions).withColumn("model", F.lit(name)) for name, model in runs.items()]
    return parts[0].unionByName(parts[1])


def nested_cv_predictions(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Tune, refit and score held-out patients per outer fold for both populations and models, stored by run.

    Reads the stored training sets, fits every (population, outcome) of a
    model in one batch and writes predictions partitioned by population,
    outcome and model; rewriting a run replaces only its partitions.
    """
    s = Study(spark, folder)
    root = path or fresh_folder(spark, "nested-cv")
    rows = stored_model_rows(s, f"{root}/training_sets").where(F.col("feature_set") == "eight").drop("feature_set")
    preds = _both_models(rows, ["population", "outcome"]).join(s.patients.select("patient_id", "sex"), "patient_id", "left")
    stores.write_partitions(preds.select(*PREDICTION_COLUMNS), f"{root}/predictions", ["population", "outcome", "model"])
    out = spark.read.parquet(f"{root}/predictions")
    return out.select(
        "population", "model", "outcome", F.col("patient_id").cast("long"), F.col("fold").cast("int"),
        F.col("sex").cast("int"), F.col("y").cast("int"), "score", "score_calibrated",
    )


# Feature sets of the main experiment besides all predictors: the eight predictors and their demographic part.
EXPERIMENT_SETS = {"eight": FEATURES, "demographic": ["age", "sex", *V.VITALS]}


def experiment_grid(spark: SparkSession, folder: str, path: str | None = None, candidates: int = 5) -> DataFrame:
    """Every configuration into one stored predictions table.

    Population x model (logreg, trees) x feature set x outcome, plus the
    sequence run and the multi-label run of the diabetes cohort. All predictors
    differ by population, so each population's are a batch of their own. Each search tries `candidates` settings.
    """
    s = Study(spark, folder)
    root = path or fresh_folder(spark, "experiment")
    rows = stored_model_rows(s, f"{root}/training_sets", sets=EXPERIMENT_SETS)
    tasks = ["population", "feature_set", "outcome"]
    grid = _both_models(rows, tasks, candidates)
    for population in POPULATIONS:
        wide = all_predictor_rows(s, population)
        grid = grid.unionByName(_both_models(wide, tasks, candidates))
    grid = grid.select(
        "population", "model", "feature_set", F.col("outcome").alias("task"), "patient_id", "fold", "y", "score"
    )
    seq = sequence_risks(s).select(
        F.lit("diabetes").alias("population"), F.lit("sequence").alias("model"), F.lit("vitals_history").alias("feature_set"),
        F.lit("eyes").alias("task"), "patient_id", "fold", "y", "score",
    )
    multi = joint_risks(s).select(
        F.lit("diabetes").alias("population"), F.lit("multi_label").alias("model"), F.lit("eight").alias("feature_set"),
        "task", "patient_id", "fold", "y", "score",
    )
    table = grid.unionByName(seq).unionByName(multi)
    stores.write_partitions(table, f"{root}/predictions", ["population", "model", "feature_set"])
    return spark.read.parquet(f"{root}/predictions").select(
        "population", "model", "feature_set", "task", F.col("patient_id").cast("long"), F.col("fold").cast("int"),
        F.col("y").cast("int"), "score",
    )
