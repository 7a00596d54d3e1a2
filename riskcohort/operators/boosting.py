"""Gradient-boosted trees (logistic loss) on the rows of one task, many models at once.

Models that share rows and depth grow in lockstep, as many as a core's cache holds; each has its own training rows,
learning rate and number of trees. Features are binned once, to one byte; a missing value gets bin 0, below every
observed value. A node's histogram is built for the smaller child only and subtracted from the parent's for the other.
In nodes with many rows, one pass counts two features at once. Rows are gathered with mode="clip": all places are valid, and
NumPy then need not check each of them first.

A model may have several labels. Its splits maximise the gain summed over all labels, and its leaves hold one value for
each. Trees are complete binary trees in heap order; a node that does not split sends all rows left.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

NO_SPLIT = 255
MAX_BINS, ROWS_PER_BIN = 32, 16
# Predictors that one tree may use, drawn anew for each tree.
PREDICTORS_PER_TREE = 16
# Rows of models that grow together.
TOGETHER = 130_000
# Rows per node from which two features are counted in one pass.
PAIRED_ROWS = 1_000
# Rows times trees that one step of scoring works on.
STEP_ENTRIES = 4_000_000
L2 = 1.0


class Bins(NamedTuple):
    """The features that a tree may use. Each has a run of cells in a histogram, one per bin."""

    features: np.ndarray  # which columns of the table they are
    start: np.ndarray  # first cell of each feature
    size: np.ndarray  # its number of cells
    codes: list[np.ndarray]  # per feature, the bin of each training row
    pairs: list[np.ndarray]  # the same for each two features together


class Trees(NamedTuple):
    """One fitted model: `base` margin per label, and per tree its split features, last bins that go left, leaves and row counts."""

    base: np.ndarray  # (labels,)
    feat: np.ndarray  # (trees, inner nodes)
    thr: np.ndarray  # (trees, inner nodes)
    leaf: np.ndarray  # (trees, leaves, labels)
    cover: np.ndarray  # (trees, nodes)


def bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Distinct observed values at the inner quantiles of a feature; missing values are NaN and do not count."""
    seen = np.sort(values[~np.isnan(values)])
    return np.unique(seen[np.arange(1, n_bins) * len(seen) // n_bins]) if len(seen) else seen


def feature_edges(x: np.ndarray) -> list[np.ndarray]:
    """Bin edges of every feature; with few rows there are fewer bins."""
    return [bin_edges(column, int(np.clip(len(x) // ROWS_PER_BIN, 2, MAX_BINS))) for column in x.T]


def to_bins(x: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """0 for a missing value, else 1 + the number of edges below it."""
    return np.stack([np.where(np.isnan(c), 0, np.searchsorted(e, c) + 1) for e, c in zip(edges, x.T)], 1).astype(np.uint8)


def index_bins(columns: np.ndarray, sizes: np.ndarray, features: np.ndarray) -> Bins:
    """Lay out the cells of the chosen features. `columns` has a line of bins per feature, `sizes` their number of bins."""
    size = sizes[features]
    codes = [columns[f].astype(np.int64) for f in features]
    pairs = [a * n + b for a, b, n in zip(codes[::2], codes[1::2], size[1::2])]
    return Bins(features, np.cumsum(size) - size, size, codes, pairs)


def _sums(key: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Sums of complex values per key: two real sums in one pass."""
    out = np.zeros(n, complex)
    np.add.at(out, key, values)
    return out


def _histograms(bins: Bins, slot: np.ndarray, rows: np.ndarray | None, n: int, sums: list[np.ndarray]) -> np.ndarray:
    """(n, 2 * labels, cells): sums of gradients, then of hessians, over the rows of each of n nodes; `slot` tells a row's node.

    `rows` lists the training rows that `slot` and `sums` are about; None stands for all.
    """
    out = np.empty((n, 2 * len(sums), int(bins.size.sum())))
    width = 2 if len(slot) > PAIRED_ROWS * n else 1
    # All features get as many cells per node as the largest needs, so that a row's first cell is worked out once.
    room = int(bins.size.max()) ** width
    first = slot * room if n > 1 else None
    for k in range(0, len(bins.features), width):
        size, start = bins.size[k : k + width], bins.start[k : k + width]
        code = bins.pairs[k // 2] if len(size) == 2 else bins.codes[k]
        key = code if rows is None else code.take(rows, mode="clip")
        key = key if first is None else np.add(key, first, out=None if rows is None else key)
        for label, values in enumerate(sums):
            found = _sums(key, values, n * room).reshape(n, room)[:, : size.prod()].reshape(n, *size)
            for axis in range(len(size)):
                part = slice(start[axis], start[axis] + size[axis])
                one = found.sum(2 - axis) if len(size) == 2 else found
                out[:, label, part], out[:, len(sums) + label, part] = one.real, one.imag
    return out


def _best_splits(hist: np.ndarray, bins: Bins, l2: float, unit: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per node: whether a split gains anything, its feature, and the last bin that goes left. Ties go to the first."""
    labels, left = hist.shape[1] // 2, np.empty_like(hist)
    for start, size in zip(bins.start, bins.size):
        np.cumsum(hist[:, :, start : start + size], axis=2, out=left[:, :, start : start + size])
    every = left[:, :, -1:]
    # Sums are exact up to here; gains need no more than single precision.
    sides = [np.multiply(side, 1 / unit, out=np.empty(hist.shape, np.float32), casting="same_kind") for side in (left, every - left)]
    gain = np.zeros((len(hist), hist.shape[2]), np.float32)
    for side in sides:
        for k in range(labels):
            gain += side[:, k] ** 2 / (side[:, labels + k] + np.float32(l2))
    gain *= (sides[0][:, labels] > 0) & (sides[1][:, labels] > 0)
    best = gain.argmax(1)
    every = every[:, :, 0] / unit
    whole = (every[:, :labels] ** 2 / (every[:, labels:] + l2)).sum(1)
    place = np.searchsorted(bins.start, best, side="right") - 1
    return gain[np.arange(len(best)), best] > whole * (1 + 1e-6) + 1e-6, bins.features[place], best - bins.start[place]


def _grow_tree(bins: Bins, columns: np.ndarray, sums: np.ndarray, owner: np.ndarray, m: int, depth: int, l2: float, unit: float) -> tuple[np.ndarray, ...]:
    """One tree for each of m models; `owner` tells whose row each one is. Training rows come first.

    `columns` has the bins of all rows, a line per feature; `sums` each label's gradients, with hessians as
    imaginary parts, of training rows.
    """
    n, inner, place, flat = sums.shape[1], (1 << depth) - 1, np.arange(len(owner)), columns.ravel()
    feat, thr, cover = np.zeros((m, inner), np.int16), np.full((m, inner), NO_SPLIT, np.uint8), np.zeros((m, 2 * inner + 1))
    group, parents, parent_hist = owner.copy(), np.zeros(0, np.int64), None
    for level in range(depth + 1):
        width = 1 << level
        here = group[:n]
        rows = np.bincount(here, minlength=m * width)
        cover[:, width - 1 : 2 * width - 1] = rows.reshape(m, width)
        if level == depth:
            break
        f, t = np.zeros(m * width, np.int16), np.full(m * width, NO_SPLIT, np.uint8)
        hist, ids = None, np.arange(m)
        if level == 0:
            hist = _histograms(bins, here, None, m, list(sums))
        elif len(parents):
            # Only the smaller of two siblings is summed; the other is the parent's rest.
            build = 2 * parents + (rows[2 * parents] > rows[2 * parents + 1])
            slot = np.full(m * width, -1)
            slot[build] = np.arange(len(build))
            at = slot.take(here, mode="clip")
            inside = np.flatnonzero(at >= 0)
            hist = _histograms(bins, at.take(inside, mode="clip"), inside, len(build), [values.take(inside, mode="clip") for values in sums])
            hist, ids = np.concatenate([hist, parent_hist - hist]), np.concatenate([build, build ^ 1])
        parents = ids[:0]
        if hist is not None:
            several = rows[ids] > 1
            hist, ids = hist[several], ids[several]
            if len(ids):
                split, split_feature, split_bin = _best_splits(hist, bins, l2, unit)
                parents, parent_hist = ids[split], hist[split]
                f[parents], t[parents] = split_feature[split], split_bin[split]
        feat[:, width - 1 : 2 * width - 1], thr[:, width - 1 : 2 * width - 1] = f.reshape(m, width), t.reshape(m, width)
        spot = (f.astype(np.int64) * len(owner)).take(group, mode="clip")
        spot += place
        right = flat.take(spot, mode="clip") > t.take(group, mode="clip")
        group *= 2
        group += right
    totals = [_sums(here, values, m * width).reshape(m, width) for values in sums]
    leaf = np.stack([-total.real / (total.imag + l2 * unit) for total in totals], axis=2)
    return group, feat, thr, leaf, cover


def boost(table: np.ndarray, sizes: np.ndarray, y: np.ndarray, train: np.ndarray, n_trees: np.ndarray, rates: np.ndarray, depth: int, keep: bool = False) -> tuple[np.ndarray, list[Trees]]:
    """Margins (models, rows, labels) of all rows, training ones or not, and the fitted models if `keep`.

    `table` has the bin of each row and feature, `sizes` the number of bins of each feature, `y` is (rows, labels), and
    `train` (models, rows) marks each model's training rows.
    """
    order = np.argsort(-n_trees, kind="stable")
    margins, models = np.zeros((len(train), *y.shape)), [None] * len(train) if keep else []
    step = max(1, TOGETHER // max(1, len(table)))
    for part in (order[begin : begin + step] for begin in range(0, len(order), step)):
        margins[part], found = _boost_together(table, sizes, y, train[part], n_trees[part], rates[part], depth, keep)
        for i, model in zip(part, found):
            models[i] = model
    return margins, models


def _boost_together(table: np.ndarray, sizes: np.ndarray, y: np.ndarray, train: np.ndarray, n_trees: np.ndarray, rates: np.ndarray, depth: int, keep: bool) -> tuple[np.ndarray, list[Trees]]:
    """`boost` for models in falling order of their number of trees."""
    n, d = table.shape
    # Gradients are summed as whole numbers of this unit, which doubles hold exactly: the order of rows does not matter.
    unit = 2.0 ** min(32, 51 - int(np.ceil(np.log2(max(2, n * min(d, PREDICTORS_PER_TREE))))))
    share = np.stack([y[t].mean(0) if t.any() else np.full(y.shape[1], 0.5) for t in train])
    share = np.clip(share, 1e-6, 1 - 1e-6)
    base = np.log(share / (1 - share))
    margins, m, parts, few = np.repeat(base[:, None], n, axis=1), 0, [], d <= PREDICTORS_PER_TREE
    flat = margins.reshape(-1, y.shape[1])
    for t in range(int(n_trees.max(initial=0))):
        if m != (n_trees > t).sum():
            if m:
                flat[rows] = margin
            m = int((n_trees > t).sum())
            trained = np.flatnonzero(train[:m])
            rows, learned = np.concatenate([trained, np.flatnonzero(~train[:m])]), len(trained)
            owner, margin, known = rows // n, flat[rows], y[trained % n]
            columns = np.ascontiguousarray(table.T).take(rows % n, axis=1)
            bins = index_bins(columns[:, :learned], sizes, np.arange(d)) if few else None
        p = 1 / (1 + np.exp(-margin[:learned]))
        sums = np.empty(known.T.shape, complex)
        sums.real, sums.imag = np.rint((p - known) * unit).T, np.maximum(np.rint(p * (1 - p) * unit), 1).T
        used = bins or index_bins(columns[:, :learned], sizes, np.sort(np.random.default_rng(t).choice(d, PREDICTORS_PER_TREE, replace=False)))
        group, feat, thr, leaf, cover = _grow_tree(used, columns, sums, owner, m, depth, L2, unit)
        leaf *= rates[:m, None, None]
        margin += leaf.reshape(-1, y.shape[1]).take(group, axis=0, mode="clip")
        if keep:
            parts.append((feat, thr, leaf, cover))
    if m:
        flat[rows] = margin
    models = [Trees(base[i], *(np.stack([part[k][i] for part in parts[: n_trees[i]]]) for k in range(4))) for i in range(len(train))] if keep else []
    return margins, models


def tree_margins(bins: np.ndarray, model: Trees) -> np.ndarray:
    """Margins (rows, labels) of binned rows; all trees are walked together, some rows at a time."""
    trees, inner, out = np.arange(len(model.feat)), model.feat.shape[1], []
    for begin in range(0, len(bins), max(1, STEP_ENTRIES // len(trees))):
        part = bins[begin : begin + max(1, STEP_ENTRIES // len(trees))]
        rows, node = np.arange(len(part))[:, None], np.zeros((len(part), len(trees)), np.int64)
        while node[0, 0] < inner:
            node = 2 * node + 1 + (part[rows, model.feat[trees, node]] > model.thr[trees, node])
        out.append(model.base + model.leaf[trees, node - inner].sum(1))
    return np.concatenate(out) if out else np.zeros((0, len(model.base)))
