"""Whitening of embeddings by repeated, shifted Cholesky factorisations.

The centred vectors are a matrix too tall for one machine.  Each pass adds up its Gram matrix
in Spark, factorises it on the driver and makes the columns more orthogonal by a triangular
solve with the factor.  The first factorisation is shifted, so it succeeds for nearly dependent
columns too, and the later ones mend what the shift did.  The product of all factors is a small
matrix with the singular values and right singular vectors of the whole table; squaring the
condition number, as an eigenvalue solver on the covariance would, is avoided.

Vectors are read on a grid of 1/64, so that sums and distances are exact integers.  Only
different vectors count for the fit: copies don't draw the components to themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.llm.tables import read_corpus, store

COMPONENTS = 16
GRID = 64
#: Added to every grid value; keeps them positive for vectors of usual length.
OFFSET = 1_000_000
PASSES = 3
#: Singular values below this part of the largest are rounding errors of dependent columns.
NOISE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """What turns grid vectors into whitened ones; components are columns, by falling variance."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    def centred(self, grid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whole and fractional part of the distance from the mean, in units and in 1/count."""
        whole, rest = np.divmod(self.sums, self.count)
        return grid - whole, rest

    def project(self, grid: np.ndarray) -> np.ndarray:
        whole, rest = self.centred(grid)
        return (whole - rest / self.count) @ self.components / np.sqrt(self.variances)


def grid_vector(embedding: Column) -> Column:
    """A vector on the grid; null if it is null or has a null, NaN or infinite entry."""
    values = F.transform(embedding, lambda c: c.cast("double"))
    finite = F.forall(values, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    return F.when(finite, F.transform(values, lambda c: F.floor(c * GRID) + OFFSET))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum of the values of each row number, over all batches of a task."""
    sums = {}
    for batch in batches:
        for row, values in zip(batch["row"].to_pylist(), _matrix(batch["values"])):
            sums[row] = sums[row] + values if row in sums else values
    if sums:
        yield pa.record_batch([pa.array(sums, pa.int32()), pa.array([v.tolist() for v in sums.values()])], ["row", "values"])


def summed_matrix(vectors: DataFrame, of: Callable[[np.ndarray], np.ndarray], entry: str) -> np.ndarray:
    """Sum of the matrices that ``of`` makes from batches of ``x``; empty without vectors.

    Each task sends one matrix, dealt by row, so neither a task nor the driver gets them all.
    """
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = of(_matrix(batch["x"]))
                total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch([pa.array(range(len(total)), pa.int32()), pa.array(total.tolist())], ["row", "values"])

    schema = f"row INT, values ARRAY<{entry}>"
    rows = vectors.select("x").mapInArrow(parts, schema).repartition("row").mapInArrow(_add_up, schema).collect()
    return np.array([r["values"] for r in sorted(rows, key=lambda r: r["row"])])


def triangular_solve(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of an upper triangular matrix, column by column."""
    out = np.empty_like(rows)
    for j in range(len(factor)):
        out[:, j] = (rows[:, j] - out[:, :j] @ factor[:j, j]) / factor[j, j]
    return out


def _factorise(gram: np.ndarray, shift: float) -> np.ndarray:
    """Upper triangular factor; the shift grows until the matrix is positive definite."""
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, np.finfo(float).eps * np.linalg.norm(gram, 2))


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Whitening of the different vectors ``x`` of a table; None if they don't differ.

    Has fewer components where the vectors span fewer dimensions.
    """
    distinct = store(vectors.select("x").distinct(), "distinct-vectors")
    count = distinct.count()
    if count < 2:
        return None
    sums = summed_matrix(distinct, lambda x: x.sum(axis=0, keepdims=True), "BIGINT")[0]
    centre = Whitening(count, sums, np.empty(0), np.empty(0), 0.0)
    factors: list[np.ndarray] = []

    def gram(x: np.ndarray) -> np.ndarray:
        whole, rest = centre.centred(x)
        rows = whole - rest / count
        for factor in factors:
            rows = triangular_solve(rows, factor)
        return rows.T @ rows

    size = len(sums)
    product = np.eye(size)
    for step in range(PASSES):
        matrix = summed_matrix(distinct, gram, "DOUBLE")
        shift = 11 * (count * size + size * (size + 1)) * np.finfo(float).eps / 2 * np.linalg.norm(matrix, 2)
        factors.append(_factorise(matrix, 0.0 if step else shift))
        product = factors[-1] @ product
    _, values, directions = np.linalg.svd(product)
    kept = min(components, int((values > NOISE * values[0]).sum()))
    # The largest entry of each component is positive, so repeated fits agree in sign.
    directions = directions[:kept]
    directions *= np.sign(directions[np.arange(kept), np.abs(directions).argmax(axis=1)])[:, None]
    model = Whitening(count, sums, directions.T, values[:kept] ** 2 / count, float((values**2).sum() / count))

    def whitened_gram(x: np.ndarray) -> np.ndarray:
        rows = model.project(x)
        return rows.T @ rows

    error = np.abs(summed_matrix(distinct, whitened_gram, "DOUBLE") / count - np.eye(kept)).max()
    return Whitening(count, sums, model.components, model.variances, model.total_variance, float(error))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """(vec_id, deviation, whitened) for the rows (vec_id, x).

    ``deviation`` is the sum over all dimensions of (count * x - sum) squared, exact; null where it
    exceeds 64 bits, as it may with billions of vectors.
    """
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = _matrix(batch["x"])
                whole, rest = model.centred(x)
                fits = ((whole * float(model.count) - rest) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
                apart = np.where(fits[:, None], whole, 0) * model.count - rest
                deviation = pa.array((apart * apart).sum(axis=1), mask=~fits)
                yield pa.record_batch([batch["vec_id"], deviation, pa.array(model.project(x).tolist(), pa.list_(pa.float64()))],
                                      ["vec_id", "deviation", "whitened"])

    return vectors.select("vec_id", "x").mapInArrow(apply, "vec_id LONG, deviation LONG, whitened ARRAY<DOUBLE>")


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, x) of all rows with a whole, finite ``embedding``.

    Vectors of another length than most are left out, as null ones are.
    """
    vectors = embeddings.select("vec_id", grid_vector(F.col("embedding")).alias("x")).where("x IS NOT NULL AND size(x) > 0")
    usual = vectors.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return vectors.where(F.size("x") == (usual["length"] if usual else 0))


def whitened_components(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row for each usable vector and component, with how good the fit is.

    ``n`` is the number of different vectors, ``explained`` the component's part of the total
    variance, and ``identity_error`` the largest deviation of the whitened covariance from the
    identity.  Repeated rows are kept.  Without two different vectors there are no components.
    """
    vectors = usable_vectors(embeddings)
    model = fit_whitening(vectors, components)
    if model is None:
        return vectors.selectExpr("vec_id", "0 AS component", "0L AS n", "0L AS deviation", "0D AS whitened",
                                  "0D AS explained", "0D AS identity_error").limit(0)
    parts = F.array(*(F.lit(float(v / model.total_variance)) for v in model.variances))
    return (whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation",
                    "whitened", F.get(parts, F.col("place")).alias("explained"), F.lit(model.identity_error).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 16 whitened components of all embeddings."""
    return whitened_components(read_corpus(spark, data_dir, "embeddings"))
