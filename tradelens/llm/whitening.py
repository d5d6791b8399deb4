"""Whitening of embeddings by shifted Cholesky QR.

The centred vectors X are too many for one machine, but the products of their
columns, the Gram matrix, are not. Each pass sums the Gram matrix of the rows
found so far, takes its Cholesky factor R and makes the columns orthogonal by
solving Q R = X. A small shift keeps the first factor defined for columns that
almost depend on each other; two more passes remove the error it leaves. The
product of the factors has the singular values and directions of X.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

COMPONENTS = 8
PASSES = 3
#: Singular values below this share of the greatest are rounding errors.
LEAST_SHARE = 1e-10
#: Cells of a block of rows that a task works on at once.
BLOCK_CELLS = 1 << 20


@dataclass
class Whitening:
    """What a fit learned: row count, column sums, unit directions in columns, their variances, the total variance."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total: float

    def centre(self, rows: np.ndarray) -> np.ndarray:
        """``rows`` minus the mean; the subtraction is done in whole numbers, so nothing cancels."""
        return (self.n * rows - self.sums) / self.n

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return self.centre(rows) @ self.directions / np.sqrt(self.variances)


def as_rows(vectors: pa.Array, width: int) -> np.ndarray:
    """A matrix of whole numbers; missing last entries are 0."""
    counts = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < counts[:, None]] = vectors.flatten().to_numpy()
    return out


def blocks(column: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """(first row, matrix) of successive runs of rows, so that memory doesn't depend on the batch."""
    step = max(1, BLOCK_CELLS // max(width, 1))
    for start in range(0, len(column), step):
        yield start, as_rows(column.slice(start, step), width)


def summed(vectors: DataFrame, width: int, cells: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum over all rows of the flat array that ``cells`` makes of a matrix of them.

    Each task adds up its own rows; Spark adds up the tasks. What reaches the
    driver has the size of one such array, however many rows there are.
    """
    def partial(batches):
        total = 0
        for batch in batches:
            for _, rows in blocks(batch["vector"], width):
                total = total + cells(rows)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([total])], names=["cells"])

    parts = vectors.select("vector").mapInArrow(partial, f"cells array<{kind}>")
    table = parts.select(F.posexplode("cells").alias("cell", "value")).groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    out = np.zeros(len(table), np.float64 if kind == "double" else np.int64)
    out[table["cell"].to_numpy()] = table["value"].to_numpy()
    return out


def gram_factor(gram: np.ndarray, n: int, shifted: bool) -> np.ndarray:
    """R with R'R = ``gram``; with a shift, or where columns depend on each other, nearly so."""
    width = len(gram)
    eps = np.finfo(float).eps
    if shifted:
        gram = gram + np.eye(width) * 11 * eps * width * (n + width + 1) * max(np.trace(gram), 1.0)
    try:
        return np.linalg.cholesky(gram).T
    except np.linalg.LinAlgError:
        values, vectors = np.linalg.eigh(gram)
        return np.sqrt(np.maximum(values, eps))[:, None] * vectors.T


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The ``components`` directions of greatest variance of ``vectors`` (vector array<long>).

    Directions without variance are left out, so there may be fewer. Repeated
    rows count each time. No rows give None.
    """
    n, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not n:
        return None
    fitted = Whitening(n, summed(vectors, width, lambda rows: rows.sum(axis=0), "long"), np.eye(width), np.ones(width), 0.0)
    factor = np.eye(width)
    for k in range(PASSES):
        def gram(rows, factor=factor):
            q = np.linalg.solve(factor.T, fitted.centre(rows).T)
            return (q @ q.T).ravel()
        if width:
            factor = gram_factor(summed(vectors, width, gram).reshape(width, width), n, k == 0) @ factor
    _, lengths, turned = np.linalg.svd(factor)
    kept = int((lengths > LEAST_SHARE * lengths.max(initial=0)).sum()) if lengths.max(initial=0) > LEAST_SHARE else 0
    kept = min(kept, components)
    fitted.directions, fitted.variances, fitted.total = turned[:kept].T, lengths[:kept] ** 2 / n, float((lengths ** 2).sum() / n)
    return fitted


def identity_error(vectors: DataFrame, fitted: Whitening) -> float:
    """The largest entry of the whitened rows' covariance minus the identity."""
    k = len(fitted.variances)
    if not k:
        return 0.0
    width = len(fitted.sums)
    sums = summed(vectors, width, lambda rows: (lambda w: np.append(w.sum(axis=0), (w.T @ w).ravel()))(fitted.apply(rows))) / fitted.n
    return float(np.abs(sums[k:].reshape(k, k) - np.outer(sums[:k], sums[:k]) - np.eye(k)).max())


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row for each row of ``vectors`` (vec_id long, vector array<long>) and component.

    ``whitened`` is the value on the component, numbered from 1 by falling
    variance, with mean 0 and variance 1 over all rows; ``explained`` is the
    component's share of the variance. ``deviation`` is the exact sum of
    (n x - column sum)^2, null where a long can't hold it.

    Shorter vectors count as filled up with zeros. Rows with a null vector take
    no part; repeated rows and null ids give a result each. Other columns are
    ignored. Without variance, as with one row, there are no components and no
    result.
    """
    vectors = vectors.where("vector is not null").select("vec_id", "vector")
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    fitted = fit(vectors, components)
    if fitted is None or not len(fitted.variances):
        return vectors.sparkSession.createDataFrame([], schema)
    error, width, k = identity_error(vectors, fitted), len(fitted.sums), len(fitted.variances)
    explained = fitted.variances / fitted.total

    def rows_out(batches):
        for batch in batches:
            for start, rows in blocks(batch["vector"], width):
                apart = fitted.n * rows - fitted.sums
                too_large = (apart.astype(float) ** 2).sum(axis=1) > 2.0 ** 62.99
                each = lambda values: np.repeat(values, k)
                yield pa.RecordBatch.from_arrays([
                    batch["vec_id"].slice(start, len(rows)).take(pa.array(each(np.arange(len(rows))))),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(rows))),
                    pa.array(np.full(len(rows) * k, fitted.n)),
                    pa.array(each((apart ** 2).sum(axis=1)), mask=each(too_large)),
                    pa.array(fitted.apply(rows).ravel()), pa.array(np.tile(explained, len(rows))),
                    pa.array(np.full(len(rows) * k, error))], names=[c.split()[0] for c in schema.split(", ")])

    return vectors.mapInArrow(rows_out, schema)


def fixed_point(embedding: Column) -> Column:
    """floor(1024 x) + 100000 of each entry, or null if one is null or not finite."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * 1024) + 100000))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings on their eight components of greatest variance, whitened."""
    rows = spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet")
    return whiten(rows.select(F.col("vec_id").cast("long").alias("vec_id"), fixed_point(F.col("embedding")).alias("vector")))
