"""Whiten embeddings: project them on their principal components, each scaled to variance one.

Every task keeps the eigenvalues and eigenvectors of the scatter matrix of the vectors that it
has seen, and updates them with one vector at a time: a centred rank-one change whose new
eigenvalues are the roots of the secular equation. The tasks' spectra are merged in a tree, by
rank-one changes too. A last pass projects the covariance on the basis found (Rayleigh-Ritz),
which removes what rounding has added up.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from starkeep.llm.common import record_batch, save

#: Vectors that one task updates its spectrum with, and spectra that one task merges.
VECTORS_A_TASK = 4096
MERGED_AT_ONCE = 16

#: A stored spectrum; the basis is written row by row.
SPECTRUM = pa.schema(
    {
        "part": pa.int64(),
        "n": pa.int64(),
        "sums": pa.list_(pa.int64()),
        "scatter": pa.list_(pa.float64()),
        "basis": pa.list_(pa.float64()),
    }
)
EPS = np.finfo(np.float64).eps


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Roots of 1 + sum(weights / (poles - x)) = 0, as an array of ``poles - x`` with a row for each root.

    Poles rise strictly and weights are positive, so one root lies behind each pole. Each step
    fits both neighbouring poles' terms and solves for the fitted root; a step that leaves
    the interval known to hold the root halves it instead. Distances are kept from the pole
    nearest to a root, which keeps them exact where a root almost touches its pole.
    """
    k = len(poles)
    upper = np.append(poles[1:], poles[-1] + weights.sum())
    middle = (upper - poles) / 2
    value = 1 + (weights / ((poles - poles[:, None]) - middle[:, None])).sum(1)
    near_upper = (value < 0) & (np.arange(k) < k - 1)
    origin = np.where(near_upper, upper, poles)
    gaps = poles - origin[:, None]
    low = np.where(near_upper, -middle, 0.0)
    high = np.where(near_upper, 0.0, np.where(value < 0, 2 * middle, middle))
    x = np.where(near_upper, -middle / 2, (low + high) / 2)
    below = np.tri(k, dtype=bool)
    left_gap, right_gap = poles - origin, upper - origin
    for _ in range(60):
        distance = gaps - x[:, None]
        terms = weights / distance
        slopes = terms / distance
        value = 1 + terms.sum(1)
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        settled = np.abs(value) <= 16 * EPS * (1 + np.abs(terms).sum(1))
        if settled.all():
            break
        left_slope = (slopes * below).sum(1)
        right_slope = slopes.sum(1) - left_slope
        left, right = left_gap - x, right_gap - x
        a = (left + right) * value - left * right * (left_slope + right_slope)
        b = left * right * value
        c = value - left * left_slope - right * right_slope
        root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            step = np.where(a > 0, 2 * b / (a + root), (a - root) / (2 * c))
        following = x + step
        inside = (following > low) & (following < high)
        following = np.where(settled, x, np.where(inside, following, (low + high) / 2))
        if (following == x).all():
            break
        x = following
    return gaps - x[:, None]


@dataclass
class Spectrum:
    """Number, sums and eigen-decomposed scatter matrix of some vectors of whole numbers."""

    n: int
    sums: np.ndarray
    scatter: np.ndarray
    basis: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size, np.int64), np.zeros(size), np.eye(size))

    def change(self, vector: np.ndarray) -> None:
        """Add ``vector`` times itself to the scatter matrix.

        Directions that the vector has no part in, and all but one of those that share an
        eigenvalue, keep theirs (deflation); only the others take part in the secular equation.
        """
        z = vector @ self.basis
        weight = z @ z
        if not weight:
            return
        tolerance = 8 * EPS * max(self.scatter[-1], weight)
        close = np.flatnonzero(np.diff(self.scatter) <= tolerance)
        for group in np.split(close, np.flatnonzero(np.diff(close) > 1) + 1) if len(close) else ():
            at = slice(group[0], group[-1] + 2)
            mirror = z[at].copy()
            length = np.linalg.norm(mirror)
            mirror[-1] += length if mirror[-1] >= 0 else -length
            if size := mirror @ mirror:
                self.basis[:, at] -= np.outer(self.basis[:, at] @ mirror, 2 / size * mirror)
                z[at] -= 2 / size * (mirror @ z[at]) * mirror
                z[at][:-1] = 0
        active = np.flatnonzero(np.abs(z) * np.sqrt(weight) > tolerance)
        if not len(active):
            return
        poles, part = self.scatter[active], z[active]
        distance = secular_roots(poles, part * part)
        turned = part / distance
        turned /= np.linalg.norm(turned, axis=1)[:, None]
        self.basis[:, active] = self.basis[:, active] @ turned.T
        self.scatter[active] = poles - np.diagonal(distance)
        order = np.argsort(self.scatter, kind="stable")
        self.scatter, self.basis = self.scatter[order], self.basis[:, order]

    def add(self, vector: np.ndarray) -> None:
        """Take in one more vector."""
        if self.n:
            self.change((vector - self.sums / self.n) * np.sqrt(self.n / (self.n + 1)))
        self.n, self.sums = self.n + 1, self.sums + vector

    def merge(self, other: Spectrum) -> None:
        """Take in all vectors of another spectrum."""
        for value, direction in zip(other.scatter, other.basis.T, strict=True):
            if value > 0:
                self.change(np.sqrt(value) * direction)
        if self.n and other.n:
            apart = other.sums / other.n - self.sums / self.n
            self.change(apart * np.sqrt(self.n * other.n / (self.n + other.n)))
        self.n, self.sums = self.n + other.n, self.sums + other.sums

    @classmethod
    def stored(cls, row: dict) -> Spectrum:
        size = len(row["sums"])
        return cls(row["n"], np.array(row["sums"], np.int64), np.array(row["scatter"]), np.array(row["basis"]).reshape(size, size))

    def to_store(self, part: int) -> pa.RecordBatch:
        columns = [part], [self.n], [self.sums], [self.scatter], [self.basis.ravel()]
        return record_batch(SPECTRUM, columns)


@dataclass
class Whitening:
    """Centre, principal components (by falling variance) and their variances, fitted to ``n`` vectors."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def whole_vectors(rows: DataFrame, column: str, scale: int) -> DataFrame:
    """``rows`` whose vector is complete, with ``column`` as whole numbers: each entry times ``scale``, rounded down.

    Vectors that are null or empty, or have null or non-finite entries, are left out.
    """
    real = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))
    entries = F.col(column).cast("array<double>")
    complete = (F.size(entries) > 0) & F.forall(entries, real)
    return rows.where(complete).withColumn(column, F.transform(entries, lambda c: F.floor(c * scale)))


def _spectra(vectors: DataFrame) -> DataFrame:
    """The spectrum of each task's vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum = None
        for batch in batches:
            for vector in _matrix(batch.column(0)) if batch.num_rows else ():
                spectrum = spectrum or Spectrum.empty(len(vector))
                spectrum.add(vector)
        if spectrum:
            yield spectrum.to_store(TaskContext.get().partitionId())

    return vectors.mapInArrow(run, from_arrow_schema(SPECTRUM))


def _merged(spectra: DataFrame) -> DataFrame:
    """One spectrum for each ``MERGED_AT_ONCE`` neighbouring parts."""

    def merge(key: tuple[pa.Scalar, ...], found: pa.Table) -> pa.Table:
        first, *others = map(Spectrum.stored, found.sort_by("part").to_pylist())
        for other in others:
            first.merge(other)
        return pa.Table.from_batches([first.to_store(key[0].as_py())])

    return spectra.groupBy(F.expr(f"part div {MERGED_AT_ONCE}").alias("merged")).applyInArrow(merge, from_arrow_schema(SPECTRUM))


def _products(vectors: DataFrame, centre: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The summed products of the coordinates, in ``basis``, of all vectors' distances from ``centre``."""
    size = basis.shape[1]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                coordinates = (_matrix(batch.column(0)) - centre) @ basis
                total += coordinates.T @ coordinates
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], names=["place", "value"])

    sums = vectors.mapInArrow(run, "place long, value double").groupBy("place").agg(F.sum("value")).collect()
    total = np.zeros(size * size)
    for place, value in sums:
        total[place] = value
    return total.reshape(size, size)


def fit(vectors: DataFrame, column: str, components: int) -> Whitening | None:
    """Fit a whitening to the distinct vectors of whole numbers in ``column``; none without vectors.

    Directions in which the vectors don't vary have no component, so there may be fewer than
    ``components``. What reaches the driver are sums over all vectors, in the number of dimensions squared.
    """
    distinct = save(vectors.select(column).distinct(), "distinct-vectors")
    tasks = distinct.count() // VECTORS_A_TASK + 1
    spectra = save(_spectra(distinct.repartition(tasks, column)), "spectra")
    while tasks > 1:
        spectra, tasks = save(_merged(spectra), "spectra"), (tasks - 1) // MERGED_AT_ONCE + 1
    found = spectra.first()
    if found is None:
        return None
    spectrum = Spectrum.stored(found.asDict())
    centre = spectrum.sums / spectrum.n
    basis = np.linalg.qr(spectrum.basis)[0]
    variances, turned = np.linalg.eigh(_products(distinct, centre, basis) / spectrum.n)
    varied = variances > len(variances) * EPS * variances[-1]
    order = np.argsort(-variances)[: min(components, varied.sum())]
    directions = basis @ turned[:, order]
    scaled = directions / np.sqrt(variances[order])
    error = np.abs(_products(distinct, centre, scaled) / spectrum.n - np.eye(len(order))).max(initial=0)
    return Whitening(spectrum.n, spectrum.sums, directions, variances[order], float(variances.sum()), float(error))


def whiten(rows: DataFrame, key: str, column: str, components: int, scale: int = 256) -> DataFrame:
    """The whitened coordinates of the vector in ``column`` of each row, with its ``key``.

    ``deviation`` is the squared distance from the mean, times the number of fitted vectors squared; it is exact.
    ``whitened`` has a coordinate for each component, ``explained`` the component's share of all variance.
    Rows without a complete vector are left out. Repeated vectors are fitted once and returned for each row;
    vectors must have the same number of entries. Other columns are left out.
    """
    vectors = whole_vectors(rows.select(key, column), column, scale)
    schema = f"{key} {rows.schema[key].dataType.simpleString()}, n long, deviation decimal(38,0), whitened array<double>, explained array<double>, identity_error double"
    model = fit(vectors, column, components)
    if model is None:
        return rows.sparkSession.createDataFrame([], schema)
    arrow = to_arrow_schema(StructType.fromDDL(schema))
    square_of_sums = sum(int(s) ** 2 for s in model.sums)
    scaled, explained = model.components / np.sqrt(model.variances), model.variances / model.total_variance

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x, size = _matrix(batch.column(1)), batch.num_rows
            # Squares are summed as whole numbers: (n * x - sums) ** 2 is spelled out, as it may exceed 64 bits.
            products = zip((x * x).sum(1).tolist(), (x @ model.sums).tolist(), strict=True)
            deviation = [model.n**2 * a - 2 * model.n * b + square_of_sums for a, b in products]
            whitened = (x - model.sums / model.n) @ scaled
            columns = [model.n] * size, deviation, list(whitened), [explained] * size, [model.identity_error] * size
            rest = record_batch(pa.schema(list(arrow)[1:]), columns)
            yield pa.RecordBatch.from_arrays([batch.column(0), *rest.columns], schema=arrow)

    return vectors.mapInArrow(run, schema)
