"""Whitening of embeddings along the leading eigenvectors of their covariance.

The eigenvectors come from a block Jacobi-Davidson method that never forms the covariance. It only
multiplies it with a few vectors at a time: one pass over the table, in which each partition adds
up its centred rows times their products. From a small subspace, Rayleigh-Ritz takes the best
approximations. For each one whose residual is still above rounding error, a correction equation,
projected to what is orthogonal to all approximations, is solved by a few steps of MINRES and
extends the subspace. Approximations that have settled are locked: they stay in the subspace and get
no more corrections. Only vectors as long as an embedding reach Spark's driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketdeck.llm.storage import keep

COMPONENTS = 32
SETTLED = 64 * np.finfo(float).eps   # residual, as a share of the largest eigenvalue
INNER_STEPS = 6                      # of MINRES for each correction
OUTER_STEPS = 200


def as_matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float, copy=False).reshape(len(column), width)


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    finite = lambda c: c.isNotNull() & (F.abs(c) < float("inf"))   # not a number sorts above infinity
    return F.coalesce(F.forall(vector, finite), F.lit(False))


def column_sums(vectors: DataFrame, width: int, terms: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``terms`` of each batch of rows, a matrix of the same shape for every batch.

    Partitions add up their own batches; their sums are added line by line in a shuffle.
    """
    def partition_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total = total + terms(as_matrix(batch.column("vector"), width))
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"line": range(len(total)), "terms": list(total)})

    def add_up(lines: pa.Table) -> pa.Table:
        # Summed along rows in memory, which numpy does pairwise and so with the least error.
        each = as_matrix(lines.column("terms").combine_chunks(), -1).T.copy()
        return pa.table({"line": lines.column("line")[:1], "terms": [each.sum(axis=1)]})

    kind = "line long, terms array<double>"
    lines = vectors.select("vector").mapInArrow(partition_sums, kind).groupBy("line").applyInArrow(add_up, kind).collect()
    return np.array([line.terms for line in sorted(lines)])


def minres(apply: Callable[[np.ndarray], np.ndarray], b: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions x of apply(x) = b for each column of b, by the given number of steps.

    ``apply`` is symmetric for each column. Columns share the passes but not the subspaces.
    """
    x, beta = np.zeros_like(b), np.linalg.norm(b, axis=0)
    safe = lambda value: np.where(np.abs(value) > 1e-300, value, 1.0)
    before, v, rest = np.zeros_like(b), b / safe(beta), beta.copy()
    older, old = np.zeros_like(b), np.zeros_like(b)          # the last two search directions
    cosines, sines = np.ones((2, b.shape[1])), np.zeros((2, b.shape[1]))
    last = np.zeros_like(beta)
    for _ in range(steps):
        w = apply(v)
        alpha = np.sum(v * w, axis=0)
        w = w - alpha * v - last * before
        following = np.linalg.norm(w, axis=0)
        # The column of the tridiagonal matrix, turned by the last two rotations and a new one.
        far, middle = sines[0] * last, cosines[0] * last
        near = cosines[1] * middle + sines[1] * alpha
        corner = -sines[1] * middle + cosines[1] * alpha
        length = np.hypot(corner, following)
        live = length > 1e-300
        cosine, sine = np.where(live, corner / safe(length), 1.0), np.where(live, following / safe(length), 0.0)
        direction = np.where(live, (v - near * old - far * older) / safe(length), 0.0)
        x = x + cosine * rest * direction
        rest = -sine * rest
        older, old = old, direction
        cosines, sines = np.array([cosines[1], cosine]), np.array([sines[1], sine])
        before, v, last = v, w / safe(following), following
    return x


def independent(new: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormal columns that span what ``new`` adds to an orthonormal ``basis``."""
    norms = np.linalg.norm(new, axis=0)
    new = new[:, norms > 0] / norms[norms > 0]
    for _ in range(3):
        new = new - basis @ (basis.T @ new)
        u, s, _ = np.linalg.svd(new, full_matrices=False)
        new = u[:, s > 1e-10]
    return new


def leading_eigenvectors(multiply: Callable[[np.ndarray], np.ndarray], width: int, count: int,
                         seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their eigenvectors as columns.

    ``multiply`` gives the product of a symmetric matrix without negative eigenvalues and a block of
    columns. Raises an error if residuals don't reach rounding error.
    """
    count = min(count, width)
    block = min(width, count + 4)
    basis = np.linalg.qr(np.random.default_rng(seed).normal(size=(width, block)))[0]
    products = multiply(basis)
    for _ in range(OUTER_STEPS):
        small = basis.T @ products
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, products = basis @ turn, products @ turn
        wanted, theta = basis[:, :count], values[:count]
        residuals = products[:, :count] - wanted * theta
        open_ = np.linalg.norm(residuals, axis=0) > SETTLED * max(values[0], 0)
        if not open_.any():
            return theta, wanted
        if basis.shape[1] + open_.sum() > max(4 * block, 64):
            basis, products = basis[:, :2 * block], products[:, :2 * block]
        # The correction equations of all open approximations, each shifted by its own eigenvalue.
        outside = lambda t: t - wanted @ (wanted.T @ t)
        shifted = lambda t: outside(multiply(outside(t)) - theta[open_] * outside(t))
        new = independent(minres(shifted, -outside(residuals[:, open_]), INNER_STEPS), basis)
        if not new.shape[1]:
            new = independent(residuals[:, open_], basis)
        if not new.shape[1]:
            # Nothing is left outside the subspace: its products are renewed once to shed rounding errors.
            basis = np.linalg.qr(basis)[0]
            products = multiply(basis)
            continue
        basis, products = np.hstack([basis, new]), np.hstack([products, multiply(new)])
    raise RuntimeError(f"eigenvectors did not settle in {OUTER_STEPS} steps")


@dataclass
class Whitening:
    """What a table's vectors are centred, turned and scaled by."""
    n: int
    mean: tuple[np.ndarray, np.ndarray]   # a near value and what it lacks, to centre without rounding
    eigenvectors: np.ndarray              # as columns, by falling eigenvalue
    eigenvalues: np.ndarray
    variance: float                       # the sum of all eigenvalues, also those not asked for

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return vectors - self.mean[0] - self.mean[1]

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ (self.eigenvectors / np.sqrt(self.eigenvalues))


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Fit on all rows of a stored table; ``vector`` has the same length in each and finite entries.

    Directions in which the vectors don't vary have no place among the components, so there can be
    fewer than asked for, and there are none for an empty table.
    """
    width = vectors.select(F.coalesce(F.max(F.size("vector")), F.lit(0))).first()[0]
    fit = Whitening(0, (np.zeros(width), np.zeros(width)), np.zeros((width, 0)), np.zeros(0), 0.0)
    if not width:
        return fit
    total, n = column_sums(vectors, width, lambda x: np.array([x.sum(axis=0), np.full(width, len(x))]))
    fit.n, near = int(n[0]), total / n
    rest, squares = column_sums(vectors, width, lambda x: np.array([(x - near).sum(axis=0), np.square(x - near).sum(axis=0)]))
    fit.mean = near, rest / n
    fit.variance = float(np.sum(squares / n - np.square(rest / n)))

    def multiply(block: np.ndarray) -> np.ndarray:
        def product(x: np.ndarray) -> np.ndarray:
            centred = fit.centred(x)
            return centred.T @ (centred @ block)
        return column_sums(vectors, width, product) / fit.n

    values, found = leading_eigenvectors(multiply, width, components)
    varied = values > width * SETTLED * max(fit.variance, 0)
    fit.eigenvalues, fit.eigenvectors = values[varied], found[:, varied]
    return fit


def identity_error(vectors: DataFrame, fit: Whitening) -> float:
    """The largest entry by which the covariance of the whitened vectors differs from the identity."""
    k = len(fit.eigenvalues)
    if not k:
        return 0.0

    def moments(x: np.ndarray) -> np.ndarray:
        z = fit.apply(x)
        return np.vstack([z.T @ z, z.sum(axis=0)])

    sums = column_sums(vectors, len(fit.eigenvectors), moments) / fit.n
    return float(np.abs(sums[:k] - np.outer(sums[k], sums[k]) - np.eye(k)).max())


def whiten(vectors: DataFrame, fit: Whitening) -> DataFrame:
    """``vectors`` with ``whitened``, an array of one number for each component."""
    shared, width = vectors.sparkSession.sparkContext.broadcast(fit), len(fit.eigenvectors)

    @F.arrow_udf("array<double>")
    def project(column: pa.Array) -> pa.Array:
        found = shared.value.apply(as_matrix(column, width))
        return pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1) * found.shape[1], pa.int32()), found.ravel())

    return vectors.withColumn("whitened", project("vector"))


def whiten_embeddings(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened embeddings on a grid of 1/64, one row for each row and component.

    ``embeddings`` has vec_id and embedding; other columns are ignored. Rows are left out if the
    vector is NULL, holds a NULL or an entry that isn't finite, or is not as long as most are.
    Returns vec_id, component (from 1, by falling eigenvalue), n (rows), deviation (squared distance
    from the mean of the grid values, times n squared, exact; an error if it outgrows a long),
    whitened, explained (the component's share of the variance) and identity_error. Repeated rows
    count each. An empty table, or one whose vectors are all the same, gives an empty result.
    """
    grid = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1000000)
    table = keep(embeddings.where(usable(F.col("embedding"))).select("vec_id", grid.alias("grid")), "grid_vectors")
    most = table.groupBy(F.size("grid").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = most.width if most else 0
    vectors = table.where(F.size("grid") == width).withColumn("vector", F.col("grid").cast("array<double>"))
    fit = fit_whitening(vectors, components)
    sums = vectors.select(F.posexplode("grid").alias("place", "value")).groupBy("place").agg(F.sum("value").alias("sum")).collect()
    explained = F.array(*[F.lit(float(e / fit.variance)) for e in fit.eigenvalues])
    sums = F.array(*[F.lit(row.sum) for row in sorted(sums)]).cast("array<long>")
    apart = F.zip_with("grid", sums, lambda x, s: F.lit(fit.n).cast("long") * x - s)
    return whiten(vectors, fit).select(
        "vec_id", F.aggregate(apart, F.lit(0).cast("long"), lambda total, x: total + x * x).alias("deviation"),
        F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
        explained[F.col("place")].alias("explained"), F.lit(identity_error(vectors, fit)).alias("identity_error"))


def embedding_components(spark: SparkSession, root: str) -> DataFrame:
    """Whitened vectors of the embeddings table."""
    return whiten_embeddings(spark.read.parquet(f"{root}/embeddings.parquet"))
