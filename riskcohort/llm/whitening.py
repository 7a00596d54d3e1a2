"""Whitening of whole-number vectors by spectrum slicing.

Sums over the vectors are exact, whatever their common offset. The leading eigenvalues of the covariance are
found on the driver from its inertia: the pivots of an LDL' factorization of V - s * I tell how many eigenvalues lie
above s, so halving an interval isolates each one. Rayleigh quotient iteration then converges to it, and two
more counts certify that the k-th component belongs to the k-th largest eigenvalue.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcohort.operators.sizing import ScratchTables

COMPONENTS = 16
# The driver holds and factorizes a square matrix of this many rows at most.
MAX_DIMENSIONS = 2048
# Doubles and 64-bit integers hold whole numbers exactly up to here.
EXACT_DOUBLE, EXACT_LONG = 1 << 53, (1 << 63) - 1
# A diagonal entry this large against the others serves as a pivot alone; it bounds the growth of the rest.
SINGLE_PIVOT = (1 + 17**0.5) / 8
# Eigenvalues nearer than this share of the largest one count as equal, and as zero when this small.
RESOLUTION = 1e-11
OUTPUT = "component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"


class Spectrum(NamedTuple):
    """Leading eigenvalues of a symmetric matrix in falling order, and their unit eigenvectors as columns."""

    values: np.ndarray
    vectors: np.ndarray


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues lie above `shift`: the positive pivots of an LDL' factorization with pivots of one or two rows."""
    rest, above = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        diagonal = rest.diagonal()
        first = int(np.abs(diagonal).argmax())
        off = np.abs(rest - np.diag(diagonal))
        i, j = divmod(int(off.argmax()), len(rest))
        if max(abs(diagonal[first]), off[i, j]) == 0:
            break
        pivot = [first] if abs(diagonal[first]) >= SINGLE_PIVOT * off[i, j] else [i, j]
        block, others = rest[np.ix_(pivot, pivot)], np.delete(np.arange(len(rest)), pivot)
        # A pivot of two rows has one positive and one negative eigenvalue.
        above += 1 if len(pivot) == 2 else int(block[0, 0] > 0)
        side = rest[np.ix_(others, pivot)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(block, side.T)
    return above


def _eigenpairs(matrix: np.ndarray, low: float, high: float, n: int, found: np.ndarray, steps: int = 50) -> tuple[np.ndarray, np.ndarray] | None:
    """The `n` eigenvalues in an interval and their vectors, or None if the iteration left it."""
    size, scale = len(matrix), np.abs(matrix).sum(1).max()
    vectors = np.random.default_rng(len(found.T)).normal(size=(size, n))
    shift, step = (low + high) / 2, np.eye(size) * scale * 1e-16
    for turn in range(steps):
        vectors = np.linalg.solve(matrix - shift * np.eye(size) + step, vectors)
        vectors = np.linalg.qr(vectors - found @ (found.T @ vectors))[0]
        values, inner = np.linalg.eigh(vectors.T @ matrix @ vectors)
        vectors = vectors @ inner
        error = np.abs(matrix @ vectors - vectors * values).max()
        if error <= 1e-15 * scale * size or (turn > 8 and error <= RESOLUTION * scale):
            break
        if n == 1 and turn > 1:
            shift = float(values[0])
    inside = (values > low - RESOLUTION * scale / 10) & (values <= high + RESOLUTION * scale / 10)
    return (values[::-1], vectors[:, ::-1]) if inside.all() and error <= RESOLUTION * scale else None


def leading_spectrum(matrix: np.ndarray, k: int) -> Spectrum:
    """The k largest eigenvalues with their vectors; those that are zero within rounding are left out."""
    radius = float(np.abs(matrix).sum(1).max()) if len(matrix) else 0.0
    values, vectors = np.zeros(0), np.zeros((len(matrix), 0))
    # Intervals (low, high] with the counts of eigenvalues above both ends; the highest interval is on top.
    open_intervals = [(RESOLUTION * radius, radius * (1 + 1e-9), count_above(matrix, RESOLUTION * radius), 0)] if radius else []
    while open_intervals and len(values) < k:
        low, high, above_low, above_high = open_intervals.pop()
        n = above_low - above_high
        narrow = high - low <= RESOLUTION * radius
        if n == 1 or (n and narrow):
            pairs = _eigenpairs(matrix, low, high, n, vectors)
            if pairs is not None or narrow:
                if pairs is None:
                    raise ArithmeticError(f"no eigenvalue found between {low} and {high}")
                values, vectors = np.concatenate([values, pairs[0]]), np.concatenate([vectors, pairs[1]], axis=1)
                continue
        if n:
            middle = (low + high) / 2
            above = count_above(matrix, middle)
            open_intervals += [(low, middle, above_low, above), (middle, high, above, above_high)]
    for number, value in enumerate(values[:k]):
        margin = 2 * RESOLUTION * radius
        if not count_above(matrix, value + margin) <= number < count_above(matrix, value - margin):
            raise ArithmeticError(f"eigenvalue {number + 1} is out of order")
    return Spectrum(values[:k], vectors[:, :k])


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["vector"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _exact(values: np.ndarray, bound: int) -> np.ndarray:
    """The same whole numbers in a type that products summed up to `bound` cannot overflow."""
    return values.astype(float) if bound < EXACT_DOUBLE else values.astype(object)


def _integers(values: np.ndarray) -> np.ndarray:
    return np.array([int(v) for v in values.ravel()], object).reshape(values.shape)


def exact_sums(x: np.ndarray) -> np.ndarray:
    """Sum of each column, as Python integers."""
    return _integers(_exact(x, int(np.abs(x).max(initial=0)) * len(x)).sum(0))


def exact_gram(y: np.ndarray) -> np.ndarray:
    """Sums of products of all pairs of columns, as Python integers."""
    y = _exact(y, int(np.abs(y).max(initial=0)) ** 2 * len(y))
    return _integers(y.T @ y)


def _totals(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all blocks of vectors of the flat array that `part` makes of each."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                total = part(_matrix(batch)) + (0 if total is None else total)
        if total is not None:
            value = pa.array(total.tolist(), pa.float64() if kind == "double" else pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), value], ["place", "value"])

    sums = vectors.mapInArrow(run, f"place int, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return np.array([r["value"] if kind == "double" else int(r["value"]) for r in sums.orderBy("place").collect()])


class Whitener(NamedTuple):
    """What turns vectors into whitened ones: `n` different vectors with the sums `totals`, and their spectrum."""

    n: int
    totals: list[int]
    spectrum: Spectrum
    trace: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """x - totals / n; the whole part of the mean is taken off first, without rounding."""
        whole = np.array([s // self.n for s in self.totals])
        return (x - whole).astype(float) - np.array([s % self.n / self.n for s in self.totals])

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.spectrum.vectors / np.sqrt(self.spectrum.values)

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Sum over the dimensions of (n * x - totals)^2, exact; None where 64 bits cannot hold it."""
        whole, left = np.array([s // self.n for s in self.totals]), np.array([s % self.n for s in self.totals])
        y = x - whole
        bound = x.shape[1] * (self.n * (int(np.abs(y).max(initial=0)) + 1)) ** 2
        y, left = (y, left) if bound <= EXACT_LONG else (y.astype(object), left.astype(object))
        return [int(v) if v <= EXACT_LONG else None for v in ((y * self.n - left) ** 2).sum(1)]


def fit_whitener(distinct: DataFrame, components: int = COMPONENTS) -> Whitener | None:
    """Fit on a table of different vectors (vector array<bigint>, all of one length); None for an empty one."""
    n = distinct.count()
    if not n:
        return None
    totals = _totals(distinct, exact_sums, "decimal(38,0)").tolist()
    d, whole = len(totals), np.array([s // n for s in totals])
    if d > MAX_DIMENSIONS:
        raise ValueError(f"vectors have {d} dimensions; the limit is {MAX_DIMENSIONS}")
    upper = np.triu_indices(d)
    products = _totals(distinct, lambda x: exact_gram(x - whole)[upper], "decimal(38,0)")
    left = [s % n for s in totals]
    covariance = np.zeros((d, d))
    # Whole numbers up to the last division: n * sum(y_i * y_j) - sum(y_i) * sum(y_j).
    covariance[upper] = [(n * int(p) - left[i] * left[j]) / (n * n) for p, i, j in zip(products, *upper)]
    covariance = np.triu(covariance) + np.triu(covariance, 1).T
    return Whitener(n, totals, leading_spectrum(covariance, components), float(covariance.trace()))


def identity_error(distinct: DataFrame, whitener: Whitener) -> float:
    """Largest absolute entry of the whitened vectors' covariance minus the identity, measured on all of them."""
    k = len(whitener.spectrum.values)

    def part(x: np.ndarray) -> np.ndarray:
        z = whitener.whiten(x)
        return np.concatenate([z.sum(0), (z.T @ z).ravel()])

    sums = _totals(distinct, part, "double") / whitener.n
    mean, square = sums[:k], sums[k:].reshape(k, k)
    return float(np.abs(square - np.outer(mean, mean) - np.eye(k)).max())


def whiten_vectors(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component: vec_id, component, n, deviation, whitened, explained and identity_error.

    `vectors` has vec_id and vector (array<bigint>); other columns are dropped. Each different vector counts once in
    the fit, however often it occurs; repeated rows give repeated results. Null vectors and vectors that hold nulls
    take no part, nor do those of another length than the most frequent one. Components whose
    eigenvalue is zero can't be whitened and are left out, so equal vectors only, or no vectors, give no rows.
    """
    scratch = ScratchTables(vectors.sparkSession)
    rows = vectors.select("vec_id", "vector").where("vector is not null and size(vector) > 0 and not exists(vector, x -> x is null)")
    schema = f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, {OUTPUT}"
    length = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if length is None:
        return vectors.sparkSession.createDataFrame([], schema)
    rows = rows.where(F.size("vector") == length["length"])
    distinct = scratch.put(rows.select("vector").distinct())
    whitener = fit_whitener(distinct, components)
    k = len(whitener.spectrum.values)
    error = identity_error(distinct, whitener) if k else 0.0
    scratch.drop(distinct)
    explained = whitener.spectrum.values / whitener.trace if k else np.zeros(0)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows or not k:
                continue
            x, m = _matrix(batch), batch.num_rows
            columns = [
                batch["vec_id"].take(pa.array(np.repeat(np.arange(m), k))),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), m)),
                pa.array(np.full(m * k, whitener.n)),
                pa.array(whitener.deviations(x), pa.int64()).take(pa.array(np.repeat(np.arange(m), k))),
                pa.array(whitener.whiten(x).ravel()),
                pa.array(np.tile(explained, m)),
                pa.array(np.full(m * k, error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(run, schema)
