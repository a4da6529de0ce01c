"""Whitening embeddings: uncorrelated components of unit variance, by shifted CholeskyQR.

The centred vectors are one tall matrix.  Each pass over them sums a small Gram
matrix, whose Cholesky factor R makes the rows nearly orthogonal when they are
solved against it.  The first factor is shifted, so that it exists for strongly
correlated vectors too; the passes after it remove what the shift left.  The
product of the factors has the singular values of the tall matrix and its right
vectors, which are the components, at full precision: the covariance matrix
itself, with its squared condition number, is never decomposed.

Entries become whole numbers first, so that sums and centring are exact.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipyard.llm.common import text_batches

PASSES = 3
# Directions with less than this share of the largest deviation have no variance but rounding.
NO_VARIANCE = 1e-8
LONGEST = float(1 << 63)


@dataclass(frozen=True)
class Whitening:
    """Components in rows, by falling variance, with what is needed to apply them."""

    scale: int
    offset: int
    rows: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (self.rows * x - self.sums) / self.rows

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components.T / np.sqrt(self.variances)


def whole_numbers(column: pa.Array, size: int, scale: int, offset: int) -> tuple[np.ndarray, np.ndarray]:
    """The usable vectors as rows of floor(scale * entry) + offset, and their places in the column."""
    lengths = np.asarray(column.value_lengths().fill_null(-1))
    places = np.flatnonzero(lengths == size)
    values = column.take(pa.array(places)).flatten().cast(pa.float64())
    entries = np.asarray(values.fill_null(np.nan)).reshape(-1, size)
    good = np.isfinite(entries).all(axis=1)
    return np.floor(scale * entries[good]).astype(np.int64) + offset, places[good]


def _matrices(vectors: DataFrame, size: int, read, rows_of) -> np.ndarray:
    """The sum over all vectors of ``rows_of(x).T @ rows_of(x)``.

    Each task sends one row per matrix row, and these are added up per matrix row.
    """
    def sums(batches):
        total = 0
        for batch in text_batches(batches, rows=8192):
            y = rows_of(read(batch.column(0))[0])
            total = total + y.T @ y
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], names=["i", "row"])

    def add(table: pa.Table) -> pa.Table:
        rows = np.asarray(table["row"].combine_chunks().flatten()).reshape(table.num_rows, -1)
        return pa.table({"i": table["i"][:1], "row": pa.array([rows.sum(axis=0)], pa.list_(pa.float64()))})

    form = "i int, row array<double>"
    found = vectors.mapInArrow(sums, form).groupBy("i").applyInArrow(add, form).collect()
    return np.array([r.row for r in sorted(found)]).reshape(len(found), -1)


def _factor(gram: np.ndarray, shift: float) -> np.ndarray:
    """An upper triangular R with R.T @ R = gram, but for a shift no larger than needed."""
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, len(gram) * np.finfo(float).eps * np.trace(gram))


def fit_whitening(vectors: DataFrame, *, vector: str = "embedding", components: int = 32, scale: int = 64, offset: int = 1_000_000) -> Whitening | None:
    """Learn the components of all usable vectors; None if there are none.

    Vectors that are null, or hold a null or non-finite entry, are left out, and
    so are those of another length than most.  Only as many components are
    returned as the vectors have directions with any variance.  The driver
    receives one matrix of dimension by dimension in each pass.
    """
    column = vectors.select(vector)
    size = column.where(F.size(vector) > 0).groupBy(F.size(vector).alias("s")).count().orderBy(F.desc("count"), F.desc("s")).first()
    if size is None:
        return None
    read = partial(whole_numbers, size=size.s, scale=scale, offset=offset)

    def sums(batches):
        rows, total = 0, np.zeros(size.s, np.int64)
        for batch in text_batches(batches, rows=8192):
            x, _ = read(batch.column(0))
            rows, total = rows + len(x), total + x.sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array([[rows, *total.tolist()]], pa.list_(pa.int64()))], names=["sums"])

    parts = column.mapInArrow(sums, "sums array<bigint>").select(F.posexplode("sums").alias("i", "s")).groupBy("i").agg(F.sum("s").alias("s"))
    found = [r.s for r in parts.orderBy("i").collect()]
    if not found or not found[0]:
        return None
    n, d = found[0], size.s
    start = Whitening(scale, offset, n, np.array(found[1:], np.int64), np.eye(d), np.ones(d), 0.0)

    factors: list[np.ndarray] = []

    def orthogonal(x):
        y = start.centred(x)
        for r in factors:
            y = np.linalg.solve(r.T, y.T).T
        return y

    for step in range(PASSES):
        gram = _matrices(column, d, read, orthogonal)
        if not step and not gram.any():
            return Whitening(scale, offset, n, start.sums, np.zeros((0, d)), np.zeros(0), 0.0)
        if step < PASSES - 1:
            shift = 0.0 if step else 11 * (n * d + d * (d + 1)) * np.finfo(float).eps / 2 * np.linalg.norm(gram, 2)
            factors.append(_factor(gram, shift))
    # The last root need not be triangular, and exists for vectors that leave some directions empty.
    values, turns = np.linalg.eigh(gram)
    product = np.sqrt(np.maximum(values, 0))[:, None] * turns.T
    for r in reversed(factors):
        product = product @ r
    _, deviations, directions = np.linalg.svd(product)
    kept = int((deviations > NO_VARIANCE * deviations[0]).sum())
    k = min(components, kept)
    model = Whitening(scale, offset, n, start.sums, directions[:k], deviations[:k] ** 2 / n, float((deviations ** 2).sum() / n))
    covariance = _matrices(column, k, read, model.whiten) / n
    return Whitening(*[getattr(model, f) for f in list(model.__dataclass_fields__)[:-1]], float(np.abs(covariance - np.eye(k)).max()))


def whiten_vectors(vectors: DataFrame, model: Whitening | None, *, id_col: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per usable vector and component, numbered from 1.

    ``deviation`` is the vector's exact squared distance from the mean, times the
    squared number of rows; NULL where a long cannot hold it.  Repeated rows
    and null ids stay as they are.  Without variance there are no components and
    thus no rows.
    """
    key = vectors.schema[id_col].dataType.simpleString()

    def rows(batches):
        k = 0 if model is None else len(model.components)
        for batch in text_batches(batches, rows=4096) if k else ():
            x, places = whole_numbers(batch.column(1), len(model.sums), model.scale, model.offset)
            apart = model.rows * x - model.sums
            fits = (apart.astype(float) ** 2).sum(axis=1) < LONGEST
            deviation = pa.array((apart ** 2).sum(axis=1), mask=~fits)
            each = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(places[each])), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(each), model.rows)), deviation.take(pa.array(each)), pa.array(model.whiten(x).ravel()),
                pa.array(np.tile(model.variances / model.total_variance, len(x))), pa.array(np.full(len(each), model.identity_error)),
            ], names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.select(id_col, vector).mapInArrow(
        rows, f"vec_id {key}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")
