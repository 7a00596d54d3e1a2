"""L1-penalised logistic regression on the rows of one task, for a whole path of penalties.

Penalties are solved from the strongest to the weakest, each starting from the solution before. Every
Newton step looks at the active coefficients only: those that are not zero and those whose gradient exceeds
the penalty. The objective is the one of C-parameterised solvers: log-loss summed over rows + |coef|_1 / C, intercept
unpenalised.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

STEPS, SWEEPS, TOLERANCE = 25, 15, 1e-5


class Scaler(NamedTuple):
    """Fill value, mean and population standard deviation of each feature, from training rows."""

    fill: np.ndarray
    mean: np.ndarray
    std: np.ndarray

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Filled and standardized features; constant ones, and those that were never observed, become 0."""
        return np.where(self.std > 0, (np.where(np.isnan(x), self.fill, x) - self.mean) / np.where(self.std > 0, self.std, 1), 0.0)


def fit_scaler(x: np.ndarray) -> Scaler:
    """Medians fill missing values (NaN); means and deviations are those of the filled features."""
    fill = np.array([np.median(seen) if len(seen) else 0.0 for seen in (c[~np.isnan(c)] for c in x.T)])
    filled = np.where(np.isnan(x), fill, x)
    return Scaler(fill, filled.mean(0), np.where(filled.max(0) > filled.min(0), filled.std(0), 0.0))


def lasso(gram: np.ndarray, target: np.ndarray, penalty: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Minimise 1/2 b'Gb - t'b + penalty'|b| by coordinate descent, starting from b."""
    b = b.copy()
    rest, diagonal = target - gram @ b, gram.diagonal().tolist()
    limits = penalty.tolist()
    for _ in range(SWEEPS):
        largest = 0.0
        for j, (scale, limit) in enumerate(zip(diagonal, limits)):
            if scale <= 0:
                continue
            old = float(b[j])
            pull = float(rest[j]) + scale * old
            new = (pull - limit if pull > limit else pull + limit if pull < -limit else 0.0) / scale
            if new != old:
                b[j] = new
                rest -= gram[j] * (new - old)
                largest = max(largest, abs(new - old))
        if largest < TOLERANCE / 10:
            break
    return b


def lasso_path(x: np.ndarray, y: np.ndarray, cs: np.ndarray) -> np.ndarray:
    """Coefficients, intercept first, for each value of C, in the order given."""
    x = np.concatenate([np.ones((len(y), 1)), x], axis=1)
    out, b = np.zeros((len(cs), x.shape[1])), np.zeros(x.shape[1])
    for i in np.argsort(cs):
        penalty = np.full(x.shape[1], 1 / cs[i])
        penalty[0] = 0.0
        for _ in range(STEPS):
            margin = x @ b
            p = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
            slope = x.T @ (y - p)
            active = np.flatnonzero((b != 0) | (np.abs(slope) > penalty))
            active = active if len(active) and active[0] == 0 else np.concatenate([[0], active])
            weight, part = np.maximum(p * (1 - p), 1e-6), x[:, active]
            gram = (part * weight[:, None]).T @ part
            new = lasso(gram, gram @ b[active] + slope[active], penalty[active], b[active])
            moved = np.abs(new - b[active]).max()
            b[active] = new
            if moved < TOLERANCE * 10:
                break
        out[i] = b
    return out
