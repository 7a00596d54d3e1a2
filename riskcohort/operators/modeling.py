"""Tuning, fitting and scoring of risk models, one model group per task.

A group is one task (outcome, population, feature set) and outer fold. Its training rows are sent once; inner folds,
fill values, bins and all candidate settings are worked out from them inside the task, so held-out rows can't influence
anything. Where there are fewer groups than cores, several tasks share a group's search for the best trees. Finished models stay in a table and meet the rows that they score in a cogroup of bounded size.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskcohort.operators.boosting import Trees, boost, feature_edges, to_bins, tree_margins
from riskcohort.operators.logistic import Scaler, fit_scaler, lasso_path
from riskcohort.operators.sizing import cut_lineage, rows_for_fitting
from riskcohort.operators.stats import seeded_key

# Penalty grid of the logistic model, and settings of the trees.
C_GRID = np.logspace(-3, 3, 50)
TREE_COUNTS, TREE_RATES, TREE_DEPTHS = range(50, 500), np.logspace(-3, 0, 50), range(3, 8)
# Rows that one task scores, and margins (models x rows) that a search keeps at once.
SCORED_ROWS, TOGETHER = 200_000, 2_000_000
# Tasks that searches for the best trees are dealt to, at least, if there are enough settings.
TASKS_PER_CORE = 3

Arrays = dict[str, np.ndarray]
# What models can add to rows: a number, or one for each label or feature.
NUMBER, NUMBERS = pa.float64(), pa.list_(pa.float64())
SPARK_TYPES = {NUMBER: T.DoubleType(), NUMBERS: T.ArrayType(T.DoubleType())}


class Logistic(NamedTuple):
    """L1 logistic regression with these values of C."""

    cs: tuple[float, ...]

    def settings(self) -> list[tuple]:
        return [(float(c),) for c in self.cs]


class BoostedTrees(NamedTuple):
    """Boosted trees with these settings (number of trees, learning rate, depth)."""

    candidates: tuple[tuple[int, float, int], ...]

    def settings(self) -> list[tuple]:
        return [tuple(c) for c in self.candidates]


def sample_logistic(n: int, seed: int) -> Logistic:
    """n distinct values of C in a seeded random order; the order breaks ties."""
    return Logistic(tuple(float(C_GRID[i]) for i in np.random.RandomState(seed).choice(len(C_GRID), size=min(n, len(C_GRID)), replace=False)))


def sample_trees(n: int, seed: int) -> BoostedTrees:
    """n distinct settings of boosted trees in a seeded random order; the order breaks ties."""
    shape = len(TREE_COUNTS), len(TREE_RATES), len(TREE_DEPTHS)
    picks = np.random.RandomState(seed).choice(int(np.prod(shape)), size=n, replace=False)
    return BoostedTrees(tuple((TREE_COUNTS[a], float(TREE_RATES[b]), TREE_DEPTHS[c]) for a, b, c in zip(*np.unravel_index(picks, shape))))


def auroc(score: np.ndarray, y: np.ndarray) -> float:
    """Chance that a case outscores another row, ties counting one half; NaN if there are only cases or none."""
    _, place, times = np.unique(score, return_inverse=True, return_counts=True)
    rank, cases = (np.cumsum(times) - (times - 1) / 2)[place], float(y.sum())
    others = len(y) - cases
    return (rank[y > 0].sum() - cases * (cases + 1) / 2) / (cases * others) if cases and others else float("nan")


def deal_folds(y: np.ndarray, k: int) -> np.ndarray:
    """Fold of each row, dealt in turn within each label, so that folds have about the same share of cases."""
    fold = np.zeros(len(y), np.int64)
    for label in np.unique(y):
        fold[y == label] = np.arange((y == label).sum()) % k
    return fold


def choose(scores: np.ndarray) -> tuple[np.ndarray, int]:
    """Mean over folds of each candidate's scores, folds without one left out, and the best candidate; the first wins ties."""
    known = ~np.isnan(scores)
    means = np.where(known.any(1), np.where(known, scores, 0).sum(1) / np.maximum(known.sum(1), 1), np.nan)
    return means, int(np.where(np.isnan(means), -np.inf, means).argmax())


def _stacked(x: np.ndarray, labels: int) -> np.ndarray:
    """With several labels, each row once per label, with marks that tell the label."""
    return x if labels == 1 else np.concatenate([np.repeat(x, labels, axis=0), np.tile(np.eye(labels), (len(x), 1))], axis=1)


def _fit_logistic(model: Logistic, x: np.ndarray, y: np.ndarray, fold: np.ndarray, target: int) -> tuple[np.ndarray, int, Arrays]:
    """Choose C by the target's inner AUROC and fit all rows with it. Several labels share all coefficients but a constant each."""
    labels, scores = y.shape[1], np.full((len(model.cs), int(fold.max(initial=-1)) + 1), np.nan)
    for k in range(scores.shape[1] if len(model.cs) > 1 else 0):
        train, left = fold != k, fold == k
        if train.any() and left.any():
            scaler = fit_scaler(x[train])
            found = lasso_path(_stacked(scaler.apply(x[train]), labels), y[train].ravel(), np.array(model.cs))
            z = _stacked(scaler.apply(x[left]), labels)[target::labels]
            scores[:, k] = [auroc(b[0] + z @ b[1:], y[left, target]) for b in found]
    means, best = choose(scores)
    scaler = fit_scaler(x)
    b = lasso_path(_stacked(scaler.apply(x), labels), y.ravel(), np.array([model.cs[best]]))[0]
    return means, best, {**scaler._asdict(), "coef": b, "labels": np.array(labels)}


def _binned(x: np.ndarray, fold: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Bin edges, the rows in bins, the number of bins of each feature, and each inner fold's training rows."""
    edges = feature_edges(x)
    return edges, to_bins(x, edges), np.array([len(e) + 2 for e in edges]), np.stack([fold != k for k in range(int(fold.max(initial=-1)) + 1)])


def _search_trees(model: BoostedTrees, some: Iterable[int], table: np.ndarray, sizes: np.ndarray, masks: np.ndarray, y: np.ndarray, target: int) -> np.ndarray:
    """(candidates, folds): the target's AUROC on each inner fold for some of the candidates, NaN for the others."""
    scores = np.full((len(model.candidates), len(masks)), np.nan)
    jobs = [(i, k) for i in some for k in range(len(masks))]
    for depth in sorted({model.candidates[i][2] for i, _ in jobs}):
        same = [(i, k) for i, k in jobs if model.candidates[i][2] == depth]
        step = max(1, TOGETHER // len(table))
        for part in (same[begin : begin + step] for begin in range(0, len(same), step)):
            counts, rates = (np.array([model.candidates[i][at] for i, _ in part]) for at in (0, 1))
            margins, _ = boost(table, sizes, y, masks[[k for _, k in part]], counts, rates, depth)
            for (i, k), margin in zip(part, margins):
                scores[i, k] = auroc(margin[~masks[k], target], y[~masks[k], target])
    return scores


def _fit_trees(model: BoostedTrees, x: np.ndarray, y: np.ndarray, fold: np.ndarray, target: int, scores: np.ndarray | None = None) -> tuple[np.ndarray, int, Arrays]:
    """Choose settings by the target's inner AUROC, fit all rows with them, and calibrate on the inner folds' left-out rows.

    `scores` are the AUROCs of all candidates, if they are known.
    """
    edges, table, sizes, masks = _binned(x, fold)
    if scores is None:
        scores = _search_trees(model, range(len(model.candidates)) if len(model.candidates) > 1 else (), table, sizes, masks, y, target)
    means, best = choose(scores)
    count, rate, depth = model.candidates[best]
    calibrated = masks[masks.any(1) & ~masks.all(1)] if y.shape[1] == 1 else masks[:0]
    masks = np.concatenate([np.ones((1, len(x)), bool), calibrated])
    margins, trees = boost(table, sizes, y, masks, np.full(len(masks), count), np.full(len(masks), rate), depth, keep=True)
    lines = [lasso_path(m[~mask], y[~mask, 0], np.array([1e6]))[0] for m, mask in zip(margins[1:], masks[1:])]
    stacked = {name: np.stack([getattr(t, name) for t in trees]) for name in Trees._fields}
    return means, best, {**stacked, "lines": np.array(lines).reshape(-1, 2), "edges": np.concatenate(edges), "edge_counts": sizes - 2}


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -500, 500)))


def pack(arrays: Arrays) -> bytes:
    file = io.BytesIO()
    np.savez(file, **arrays)
    return file.getvalue()


def unpack(data: bytes) -> Arrays:
    with np.load(io.BytesIO(data)) as file:
        return dict(file)


def bins_of(model: Arrays, x: np.ndarray) -> np.ndarray:
    """The rows in the bins of a fitted tree model."""
    return to_bins(x, np.split(model["edges"], np.cumsum(model["edge_counts"])[:-1]))


def fitted_trees(model: Arrays, k: int = 0) -> Trees:
    """The k-th ensemble of a packed tree model; 0 learned from all training rows."""
    return Trees(*(model[name][k] for name in Trees._fields))


def risks(model: Arrays, x: np.ndarray) -> tuple[np.ndarray, np.ndarray | None]:
    """(rows, labels) scores, and calibrated scores for a tree model with one label."""
    if "coef" in model:
        labels, b = int(model["labels"]), model["coef"]
        z = _stacked(Scaler(model["fill"], model["mean"], model["std"]).apply(x), labels)
        return _sigmoid(b[0] + z @ b[1:]).reshape(-1, labels), None
    bins = bins_of(model, x)
    score = _sigmoid(tree_margins(bins, fitted_trees(model)))
    if not len(model["lines"]):
        return score, None
    each = [_sigmoid(line[0] + line[1] * tree_margins(bins, fitted_trees(model, k))[:, 0]) for k, line in enumerate(model["lines"], 1)]
    return score, np.mean(each, axis=0)


def _features(rows: pa.Table) -> np.ndarray:
    return rows["x"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float).reshape(rows.num_rows, -1)


FOUND = "candidates array<struct<candidate:int,settings:array<double>,mean_auroc:double,chosen:int>>, model binary"


def search_tasks(train: DataFrame, keys: list[str], model: Logistic | BoostedTrees) -> int:
    """How many tasks share the search of one group: enough to keep all cores busy, for trees only."""
    if isinstance(model, Logistic) or len(model.candidates) < 2:
        return 1
    groups = max(1, train.select(*keys).distinct().count())
    return min(len(model.candidates), -(-TASKS_PER_CORE * train.sparkSession.sparkContext.defaultParallelism // groups))


def fit_models(train: DataFrame, keys: list[str], model: Logistic | BoostedTrees, seed: int, k_inner: int = 4, target: int = 0, stratify: bool = True) -> DataFrame:
    """One row per `keys` group: every candidate's mean inner AUROC, and the model fitted on the whole group with the best.

    `train` has the keys, patient_id, labels (array<double>) and x (array<double>, nulls for missing). Above the row
    limit of a task, a model learns from a sample of its patients.
    """
    schema = T.StructType([*(train.schema[k] for k in keys), *T.StructType.fromDDL(FOUND)])
    fit = _fit_logistic if isinstance(model, Logistic) else _fit_trees
    settings = model.settings()

    def arranged(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = rows.sort_by([("_order", "ascending"), ("patient_id", "ascending")])
        x, y = _features(rows), rows["labels"].combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)
        return x, y, deal_folds(y[:, target] if stratify else np.zeros(len(y)), k_inner)

    def search(key: tuple, rows: pa.Table) -> pa.Table:
        x, y, fold = arranged(rows)
        # Candidates go round the tasks by falling work, so that each gets about as much.
        some = np.argsort([-count * depth for count, _, depth in model.candidates], kind="stable")[key[-1].as_py() :: tasks]
        scores = _search_trees(model, some, *_binned(x, fold)[1:], y, target)[some]
        values = [*(pa.array([k.as_py()] * len(some), k.type) for k in key[:-1]), pa.array(some, pa.int32()), pa.array(scores.tolist(), NUMBERS)]
        return pa.table(values, names=searched.names)

    def run(key: tuple, rows: pa.Table, *scores: np.ndarray) -> pa.Table:
        means, best, arrays = fit(model, *arranged(rows), target, *scores)
        found = [{"candidate": i, "settings": list(map(float, s)), "mean_auroc": None if np.isnan(m) else float(m), "chosen": int(i == best)} for i, (s, m) in enumerate(zip(settings, means))]
        values = [*(pa.array([k.as_py()], k.type) for k in key), pa.array([found], T_FOUND), pa.array([pack(arrays)], pa.binary())]
        return pa.table(values, names=schema.names)

    rows = train.select(*keys, "patient_id", "labels", "x", seeded_key(seed, "patient_id").alias("_order"))
    groups, tasks = rows_for_fitting(rows, keys).groupBy(*keys), search_tasks(train, keys, model)
    if tasks == 1:
        return cut_lineage(groups.applyInArrow(lambda key, own: run(key, own), schema))
    searched = T.StructType([*schema.fields[: len(keys)], *T.StructType.fromDDL("candidate int, aurocs array<double>")])
    shared = rows.withColumn("_task", F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))))
    found = cut_lineage(rows_for_fitting(shared, [*keys, "_task"]).groupBy(*keys, "_task").applyInArrow(search, searched))

    def run_searched(key: tuple, own: pa.Table, scores: pa.Table) -> pa.Table:
        return run(key, own, np.array(scores.sort_by("candidate")["aurocs"].to_pylist(), float))

    return cut_lineage(groups.cogroup(found.groupBy(*keys)).applyInArrow(run_searched, schema))


T_FOUND = pa.list_(pa.struct([("candidate", pa.int32()), ("settings", pa.list_(pa.float64())), ("mean_auroc", pa.float64()), ("chosen", pa.int32())]))


def apply_models(rows: DataFrame, fits: DataFrame, keys: list[str], use: Callable[[Arrays, np.ndarray], Iterable[pa.Array]], outputs: dict[str, pa.DataType]) -> DataFrame:
    """The rows without x, plus the columns that `use` makes of each row's model and features; null where no model was fitted.

    Rows of a group are dealt to parts of bounded size, each of which gets a copy of the model.
    """
    parts = rows.count() // SCORED_ROWS + 1
    kept = [c for c in rows.columns if c != "x"]
    schema = T.StructType([*(rows.schema[c] for c in kept), *(T.StructField(name, SPARK_TYPES[kind]) for name, kind in outputs.items())])

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        if right.num_rows and left.num_rows:
            made = list(use(unpack(right["model"][0].as_py()), _features(left)))
        else:
            made = [pa.nulls(left.num_rows, kind) for kind in outputs.values()]
        return pa.table([*(left[c] for c in kept), *made], names=schema.names)

    dealt = rows.withColumn("_part", F.pmod(F.xxhash64("patient_id"), F.lit(parts)))
    copies = fits.select(*keys, "model", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(parts - 1).cast("bigint"))).alias("_part"))
    return dealt.groupBy(*keys, "_part").cogroup(copies.groupBy(*keys, "_part")).applyInArrow(run, schema)


def risk_columns(model: Arrays, x: np.ndarray) -> Iterable[pa.Array]:
    """Scores of all labels as an array column, and the calibrated score."""
    score, calibrated = risks(model, x)
    yield pa.array(score.tolist(), NUMBERS)
    yield pa.nulls(len(x), NUMBER) if calibrated is None else pa.array(calibrated)


SCORES = {"scores": NUMBERS, "score_calibrated": NUMBER}


def search_table(fits: DataFrame, keys: list[str], settings: dict[str, str]) -> DataFrame:
    """One row per group and candidate; `settings` names the settings in order, with their types."""
    each = fits.select(*keys, F.inline("candidates"))
    named = [F.col("settings")[i].cast(kind).alias(name) for i, (name, kind) in enumerate(settings.items())]
    return each.select(*keys, "candidate", *named, "mean_auroc", "chosen")


def coefficients(fits: DataFrame, keys: list[str], features: list[str]) -> DataFrame:
    """(keys..., feature, coef) of logistic models on standardized features, the intercept included."""
    schema = T.StructType([*(fits.schema[k] for k in keys), *T.StructType.fromDDL("feature string, coef double")])
    names = ["intercept", *features]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            found = [unpack(m)["coef"][: len(names)] for m in batch["model"].to_pylist()]
            owner = pa.array(np.repeat(np.arange(len(found)), len(names)))
            columns = [pa.array(names * len(found)), pa.array(np.concatenate(found) if found else np.zeros(0))]
            yield pa.RecordBatch.from_arrays([*(batch[k].take(owner) for k in keys), *columns], schema.names)

    return fits.select(*keys, "model").mapInArrow(run, schema)


@dataclass
class NestedRun:
    fits: DataFrame  # task..., fold, candidates, model
    predictions: DataFrame  # task..., patient_id, fold, labels, scores, score_calibrated


def nested_models(rows: DataFrame, tasks: list[str], model: Logistic | BoostedTrees, seed: int, k_outer: int = 5, **tuning) -> NestedRun:
    """Per task and outer fold: tune and fit on the other folds' rows, then score the fold.

    `rows` has the task columns, patient_id, fold, x, and labels (array<double>) or a single label y.
    """
    labelled = rows if "labels" in rows.columns else rows.withColumn("labels", F.array(F.col("y").cast("double")))
    labelled = labelled.select(*tasks, "patient_id", F.col("fold").cast("int").alias("fold"), "labels", "x")
    others = F.filter(F.sequence(F.lit(0), F.lit(k_outer - 1)), lambda f: f != F.col("fold"))
    train = labelled.withColumn("fold", F.explode(others))
    fits = fit_models(train, [*tasks, "fold"], model, seed, **tuning)
    return NestedRun(fits, apply_models(labelled, fits, [*tasks, "fold"], risk_columns, SCORES))


def single_label(predictions: DataFrame) -> DataFrame:
    """Predictions with one label, as columns y, score and score_calibrated."""
    y, score = F.col("labels")[0].cast("int").alias("y"), F.get("scores", F.lit(0)).alias("score")
    return predictions.select(*(c for c in predictions.columns if c not in ("labels", "scores", "score_calibrated")), y, score, "score_calibrated")
