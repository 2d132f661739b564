"""Whitening of embeddings: uncorrelated components of unit variance, the strongest first.

Spark sums the vectors and their centred products; only those sums, whose
size depends on the number of dimensions alone, reach the driver. There the
covariance is split by spectral divide and conquer: the polar factor of the
shifted matrix, found by the QR-based dynamically weighted Halley iteration, tells
eigenvalues above the shift from those below and so gives a projector on
each side's invariant subspace, which is split again until single components
are left. The components are then sent to all tasks.

Vectors are arrays of whole or real numbers. Null vectors, and those that hold a
null, infinite or missing number, are left out, as are vectors whose number of
entries is not the commonest one. Repeated vectors count once when fitting,
and get equal results. Without vectors there are no components and no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Components that explain less than this share of the variance are rounding errors.
LEAST_SHARE = 1e-12


@dataclass
class Whitening:
    """A fitted whitening: ``count`` distinct vectors, their ``sums``, and components with their shares of the variance."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float

    @property
    def explained(self) -> np.ndarray:
        return self.variances / self.total

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return centred(vectors, self.count, self.sums) @ (self.components / np.sqrt(self.variances))


def usable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """The rows whose vector is complete, finite and of the commonest length."""
    vector = F.col(column)
    whole = vectors.where(vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    length = whole.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).limit(1)
    return whole.where(F.size(column) == length.select("size").scalar())


def centred(vectors: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    """Vectors less their mean. Whole numbers near the mean go first, so that large ones keep their precision."""
    near = np.rint(sums / count)
    return (vectors - near) - (sums - near * count) / count


def _summed(vectors: DataFrame, column: str, cells: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sums of each cell over all vectors; every task adds up its own rows first."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            if len(batch):
                part = cells(np.stack(batch[column].to_numpy()))
                total = part if total is None else total + part
        if total is not None:
            yield pd.DataFrame({"cell": np.arange(total.size), "value": total.ravel()})

    found = vectors.select(column).mapInPandas(run, f"cell int, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    return found.toPandas().sort_values("cell")["value"].to_numpy()


def covariance(vectors: DataFrame, column: str = "embedding") -> tuple[int, np.ndarray, np.ndarray]:
    """Number of vectors, their sums (exact for whole numbers) and their covariance."""
    whole = vectors.schema[column].dataType.elementType.typeName() in ("byte", "short", "integer", "long")
    ones_too = lambda x: np.append(x.sum(axis=0), len(x))
    sums = _summed(vectors, column, ones_too, "long" if whole else "double")
    if not len(sums):
        return 0, sums, np.zeros((0, 0))
    count, sums = int(sums[-1]), sums[:-1]

    def products(x: np.ndarray) -> np.ndarray:
        x = centred(x, count, sums)
        return x.T @ x

    return count, sums, _summed(vectors, column, products, "double").reshape(len(sums), -1) / count


def _polar(matrix: np.ndarray) -> np.ndarray:
    """Orthogonal polar factor of a symmetric matrix: its eigenvalues become 1 or -1."""
    size = len(matrix)
    x, low = matrix / np.linalg.norm(matrix), np.finfo(float).eps
    while low < 1 - 1e-15:
        square = low * low
        d = np.cbrt(4 * (1 - square) / square**2)
        root = np.sqrt(1 + d)
        a = root + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * root)) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))
        x = b / c * x + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        x = (x + x.T) / 2
        low = min(1.0, low * (a + b * square) / (1 + c * square))
    return x


def spectrum(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and its unit eigenvectors as columns."""

    def split(part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        size, spread = len(part), np.ptp(np.diag(part)) + np.abs(part - np.diag(np.diag(part))).max()
        if size == 1 or spread <= np.finfo(float).eps * scale:
            return np.diag(part), np.eye(size)
        shift = np.median(np.diag(part))
        while True:
            above = (_polar(part - shift * np.eye(size)) + np.eye(size)) / 2
            count = round(np.trace(above))
            if 0 < count < size and np.abs(above @ above - above).max() < 1e-10:
                break
            # No projector: the shift hit an eigenvalue.
            shift += (np.trace(part) / size - shift) / 3 + spread * 1e-3 * generator.uniform(-1, 1)
        basis = generator.normal(size=(size, size))
        for _ in range(3):
            basis, _ = np.linalg.qr(np.hstack([above @ basis[:, :count], basis[:, count:] - above @ basis[:, count:]]))
        sides = [(side, *split(side.T @ part @ side)) for side in (basis[:, :count], basis[:, count:])]
        return np.concatenate([v for _, v, _ in sides]), np.hstack([side @ vectors for side, _, vectors in sides])

    generator, scale = np.random.default_rng(0), np.abs(matrix).max()
    values, vectors = split((matrix + matrix.T) / 2)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def fit_whitening(vectors: DataFrame, column: str = "embedding", most: int = 16) -> Whitening:
    """The strongest components, ``most`` at most, of the distinct usable vectors."""
    count, sums, products = covariance(vectors.select(column).distinct(), column)
    if not count:
        return Whitening(0, sums, np.zeros((0, 0)), np.zeros(0), 0.0)
    values, components = spectrum(products)
    total = float(np.trace(products))
    kept = np.flatnonzero(values > LEAST_SHARE * total)[:most]
    return Whitening(count, sums, components[:, kept], values[kept], total)


def whiten(vectors: DataFrame, model: Whitening, column: str = "embedding", name: str = "whitened") -> DataFrame:
    """The rows with their whitened vector, an array of one number for each component."""

    @F.pandas_udf("array<double>")
    def run(batch: pd.Series) -> pd.Series:
        return pd.Series(list(model.apply(np.stack(batch.to_numpy()))) if len(batch) else [], dtype="object")

    return vectors.withColumn(name, run(column))


def identity_error(vectors: DataFrame, model: Whitening, column: str = "embedding") -> float:
    """How far the covariance of the distinct vectors, once whitened, is from the identity: its largest deviation."""
    if not len(model.variances):
        return 0.0
    found = covariance(whiten(vectors.select(column).distinct(), model, column).select("whitened"), "whitened")[2]
    return float(np.abs(found - np.eye(len(found))).max())
