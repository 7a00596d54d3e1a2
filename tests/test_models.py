"""Model fitting on small rows made up here with a planted signal, checked against optimality conditions, brute
force and exact sums."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskcohort.operators import boosting, modeling
from riskcohort.operators.boosting import L2, Trees, boost, feature_edges, to_bins, tree_margins
from riskcohort.operators.logistic import fit_scaler, lasso_path
from riskcohort.operators.modeling import (
    BoostedTrees,
    auroc,
    coefficients,
    fit_models,
    nested_models,
    sample_logistic,
    sample_trees,
    search_table,
    single_label,
)
from riskcohort.operators.sizing import rows_for_fitting


def _planted(spark, n=400, seed=0, flip_fold=None):
    """Made-up rows: y depends on features 0 and 1; feature 2 is noise; feature 3 is always missing."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3))
    y = (x[:, 0] - 0.5 * x[:, 1] + 0.3 * rng.normal(size=n) > 0).astype(int)
    rows = []
    for i in range(n):
        v = [float(x[i, 0]), float(x[i, 1]) if i % 7 else None, float(x[i, 2]), None]
        # Turned labels and other features in one fold, to see what they influence.
        turned = i % 3 == flip_fold
        rows.append(("t", i + 1, int(1 - y[i] if turned else y[i]), i % 3, [5.0] * 4 if turned else v))
    return spark.createDataFrame(rows, "task string, patient_id long, y int, fold int, x array<double>")


def test_auroc_counts_ties_one_half():
    rng = np.random.default_rng(3)
    score, y = rng.integers(0, 5, 60).astype(float), rng.integers(0, 2, 60)
    pairs = [(a > b) + 0.5 * (a == b) for a in score[y == 1] for b in score[y == 0]]
    assert auroc(score, y) == pytest.approx(np.mean(pairs))
    assert math.isnan(auroc(score, np.zeros(60)))


def test_lasso_path_is_optimal_and_drops_noise():
    """At the optimum, a coefficient's gradient equals the penalty, or stays below it where the coefficient is zero."""
    rng = np.random.default_rng(0)
    x = fit_scaler(raw := rng.normal(size=(300, 40))).apply(raw)
    y = (x[:, 0] - 0.7 * x[:, 1] + 0.5 * rng.normal(size=300) > 0).astype(float)
    cs = np.array([1.0, 0.02, 0.1])
    for c, b in zip(cs, lasso_path(x, y, cs)):
        slope = x.T @ (y - 1 / (1 + np.exp(-(b[0] + x @ b[1:]))))
        used = b[1:] != 0
        assert slope[used] == pytest.approx(np.sign(b[1:][used]) / c, rel=1e-2, abs=1e-2)
        assert (np.abs(slope[~used]) <= 1 / c * 1.01).all()
    strong = lasso_path(x, y, np.array([0.02]))[0]
    assert strong[1] > 0 > strong[2] and (strong[3:] == 0).mean() > 0.9


def test_scaler_fills_with_medians_and_zeroes_constants():
    x = np.array([[1.0, 5.0, np.nan], [2.0, 5.0, np.nan], [10.0, np.nan, np.nan], [np.nan, 5.0, np.nan]])
    z = fit_scaler(x).apply(x)
    filled = np.array([1.0, 2.0, 10.0, 2.0])
    assert z[:, 0] == pytest.approx((filled - filled.mean()) / filled.std())
    assert (z[:, 1:] == 0).all()


@pytest.mark.parametrize("model", [sample_logistic(4, 1), BoostedTrees(((20, 0.2, 3), (5, 0.01, 4), (30, 0.1, 3)))])
def test_nested_models_score_each_patient_once_without_leaks(spark, model):
    run = nested_models(_planted(spark), ["task"], model, seed=3, k_outer=3, k_inner=2)
    predictions = single_label(run.predictions).toPandas()
    assert predictions.patient_id.is_unique and len(predictions) == 400
    assert predictions.score.between(0, 1).all() and auroc(predictions.score, predictions.y) > 0.85
    names = {f"s{i}": "double" for i in range(len(model.settings()[0]))}
    search = search_table(run.fits, ["task", "fold"], names).toPandas()
    assert (search.groupby("fold").chosen.sum() == 1).all() and len(search) == 3 * len(model.settings())
    best = search.sort_values(["mean_auroc", "candidate"], ascending=[False, True]).groupby("fold").first()
    assert best.chosen.all()
    # What happens in fold 1 changes nothing in the search that holds it out.
    turned = nested_models(_planted(spark, flip_fold=1), ["task"], model, seed=3, k_outer=3, k_inner=2)
    again = search_table(turned.fits, ["task", "fold"], names).toPandas()
    pd.testing.assert_frame_equal(*(s[s.fold == 1].sort_values("candidate").reset_index(drop=True) for s in (search, again)))
    assert not search[search.fold == 0].mean_auroc.equals(again[again.fold == 0].mean_auroc)


def test_few_groups_share_their_search_among_tasks(spark, monkeypatch):
    """One group's settings are tried in several tasks, and the models are those of a search in one task."""
    rows = _planted(spark).withColumn("labels", F.array(F.col("y").cast("double")))
    model, found = BoostedTrees(((20, 0.2, 3), (5, 0.01, 4), (30, 0.1, 3), (9, 0.3, 5))), []
    assert modeling.search_tasks(rows, ["task"], model) > 1 == modeling.search_tasks(rows, ["patient_id"], model)
    for tasks in (1, 3):
        monkeypatch.setattr(modeling, "search_tasks", lambda *_: tasks)
        found.append(fit_models(rows, ["task"], model, 3).collect())
    assert found[0] == found[1] and len(found[0][0]["candidates"]) == 4


def test_logistic_coefficients_are_named(spark):
    run = nested_models(_planted(spark), ["task"], sample_logistic(2, 1), seed=3, k_outer=3)
    found = coefficients(run.fits, ["task", "fold"], ["a", "b", "c", "d"]).toPandas().pivot(index="fold", columns="feature", values="coef")
    assert (found.a > 0).all() and (found.b < 0).all() and (found.d == 0).all() and "intercept" in found


def test_calibrated_scores_match_the_case_rate(spark):
    run = nested_models(_planted(spark, 900), ["task"], BoostedTrees(((60, 0.3, 4),)), seed=3, k_outer=3)
    got = single_label(run.predictions).toPandas()
    assert got.score_calibrated.between(0, 1, inclusive="neither").all()
    assert got.score_calibrated.mean() == pytest.approx(got.y.mean(), abs=0.05)
    high = got[got.score_calibrated > 0.8]
    assert high.y.mean() > 0.75


def test_samples_keep_the_case_rate_of_equal_rows(spark):
    """Many patients without readings share one x; some of them are cases. A small limit must not drop either kind."""
    rows = [("t", i, [float(i % 10 == 0)], [60.0, None]) for i in range(20_000)]
    train = spark.createDataFrame(rows, "task string, patient_id long, labels array<double>, x array<double>")
    for limits in ({"max_rows": 4000}, {"max_values": 8000}):
        kept = rows_for_fitting(train, ["task"], **limits).select(F.col("labels")[0].alias("y")).toPandas()
        assert 3500 < len(kept) < 4500 and kept.y.mean() == pytest.approx(0.1, abs=0.02)
    assert rows_for_fitting(train, ["task"]).count() == 20_000


def test_first_split_has_the_largest_summed_gain():
    """Trees with two labels against all splits tried one by one."""
    rng = np.random.default_rng(7)
    x = rng.integers(0, 6, (80, 5)).astype(float)
    x[rng.random(x.shape) < 0.1] = np.nan
    y = np.stack([np.nan_to_num(x[:, 1]) > 2, (np.nan_to_num(x[:, 1]) > 2) ^ (rng.random(80) < 0.2)], 1).astype(float)
    edges = feature_edges(x)
    table = to_bins(x, edges)
    _, models = boost(table, np.array([len(e) + 2 for e in edges]), y, np.ones((1, 80), bool), np.array([1]), np.array([1.0]), 1, keep=True)
    g, h = y.mean(0) - y, np.tile(y.mean(0) * (1 - y.mean(0)), (80, 1))

    def gain(j, b):
        left = table[:, j] <= b
        return sum(((g[side].sum(0) ** 2) / (h[side].sum(0) + L2)).sum() for side in (left, ~left)) if 0 < left.sum() < 80 else 0

    best = max(gain(j, b) for j in range(5) for b in range(8))
    j, b = int(models[0].feat[0, 0]), int(models[0].thr[0, 0])
    assert gain(j, b) == pytest.approx(best)
    left = table[:, j] <= b
    assert models[0].leaf[0, 0] == pytest.approx(-g[left].sum(0) / (h[left].sum(0) + L2))


def test_trees_grow_alike_alone_and_together_in_any_row_order():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(200, 30))
    y = (x[:, :1] + rng.normal(size=(200, 1)) > 0).astype(float)
    edges = feature_edges(x)
    sizes, table = np.array([len(e) + 2 for e in edges]), to_bins(x, edges)
    train = np.stack([np.arange(200) % 4 != k for k in range(3)])
    counts, rates = np.array([5, 12, 8]), np.array([0.1, 0.3, 1.0])
    together, models = boost(table, sizes, y, train, counts, rates, 4, keep=True)
    order = rng.permutation(200)
    for k in range(3):
        alone, _ = boost(table[order], sizes, y[order], train[[k]][:, order], counts[[k]], rates[[k]], 4)
        assert (alone[0] == together[k][order]).all()
        assert tree_margins(table, models[k]) == pytest.approx(together[k]) and len(models[k].feat) == counts[k]


def test_large_nodes_are_summed_two_features_at_a_time(monkeypatch):
    """One split of many rows: few passes over them, and the same gains as when all thresholds are tried one by one."""
    rng = np.random.default_rng(5)
    x, n = rng.integers(0, 9, (4000, 5)).astype(float), 4000
    y = (x[:, 3:4] + 3 * rng.normal(size=(n, 1)) > 4).astype(float)
    edges, passes, sums = feature_edges(x), [], boosting._sums
    monkeypatch.setattr(boosting, "_sums", lambda key, values, cells: passes.append(len(key)) or sums(key, values, cells))
    table = to_bins(x, edges)
    _, models = boost(table, np.array([len(e) + 2 for e in edges]), y, np.ones((1, n), bool), np.array([1]), np.array([1.0]), 1, keep=True)
    # Two pairs of features, the fifth one, and the leaves.
    assert passes == [n] * 4
    share = y.mean()
    gains = {}
    for j, b in itertools.product(range(5), range(10)):
        left = table[:, j] <= b
        if 0 < left.sum() < n:
            gains[j, b] = sum((share - y[side]).sum() ** 2 / (side.sum() * share * (1 - share) + L2) for side in (left, ~left))
    assert gains[int(models[0].feat[0, 0]), int(models[0].thr[0, 0])] == pytest.approx(max(gains.values()))


@pytest.mark.parametrize("n", [200, 9000])
def test_sums_of_features_with_few_and_many_bins_keep_apart(n):
    """Sums of some of the rows, in three nodes, against one feature, bin and node at a time."""
    rng, sizes = np.random.default_rng(8), np.array([3, 31, 4])
    columns = np.stack([rng.integers(0, size, n) for size in sizes]).astype(np.uint8)
    rows = np.flatnonzero(rng.random(n) < 0.7)
    slot, values = rng.integers(0, 3, len(rows)), rng.integers(-9, 9, len(rows)) + 1j * rng.integers(1, 9, len(rows))
    found = boosting._histograms(boosting.index_bins(columns, sizes, np.arange(3)), slot, rows, 3, [values])
    want = [[values[(slot == node) & (columns[j, rows] == b)].sum() for j in range(3) for b in range(sizes[j])] for node in range(3)]
    assert (found[:, 0] + 1j * found[:, 1] == np.array(want)).all()


def test_models_of_many_rows_grow_one_after_the_other(monkeypatch):
    """What a task holds at once does not grow with the number of models."""
    rng = np.random.default_rng(6)
    table, y = rng.integers(1, 9, (500, 3)).astype(np.uint8), rng.integers(0, 2, (500, 1)).astype(float)
    train = np.stack([np.arange(500) % 4 != k for k in range(4)])
    arguments = table, np.full(3, 10), y, train, np.array([3, 9, 5, 7]), np.full(4, 0.3), 3
    together, grow, rows = boost(*arguments)[0], boosting._grow_tree, []
    monkeypatch.setattr(boosting, "TOGETHER", 1000)
    monkeypatch.setattr(boosting, "_grow_tree", lambda *a: rows.append(a[1].shape[1]) or grow(*a))
    assert (boost(*arguments)[0] == together).all() and max(rows) == 1000
