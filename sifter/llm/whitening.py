"""Whitening components of embeddings by repeated Cholesky QR.

The principal axes of centred rows Y follow from a factor R with Y'Y = R'R. One
Cholesky factor of the Gram matrix loses half the digits, so rows are made
orthogonal again and again: each pass over the table solves the triangular
systems found so far for its rows and sums their Gram matrix, whose factor joins
the product R. The first pass shifts the matrix to keep it positive. The singular
value decomposition of R then gives the components to full precision.

Entries are rounded down to whole multiples of 1 / ``scale`` first. Means and
distances from them are then exact, and equal vectors are equal everywhere.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sifter.session import cut_lineage, ship_package

# Entries times ``scale`` stay within these bounds, so that differences fit 64 bits.
LARGEST = 2.0**61
ROWS = 4096  # rows of one matrix in a task


def solve_rows(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of an upper triangular ``factor``, by substitution in halves."""
    size = len(factor)
    if size <= 16:
        out = np.empty_like(rows)
        for j in range(size):
            out[:, j] = (rows[:, j] - out[:, :j] @ factor[:j, j]) / factor[j, j]
        return out
    half = size // 2
    left = solve_rows(rows[:, :half], factor[:half, :half])
    return np.hstack([left, solve_rows(rows[:, half:] - left @ factor[:half, half:], factor[half:, half:])])


def triangular_factor(gram: np.ndarray, shift: float = 0.0) -> np.ndarray:
    """Upper triangular R with R'R = ``gram`` plus the smallest shift, from ``shift`` on, that makes it positive."""
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, len(gram) * np.finfo(float).eps * np.trace(gram))


@dataclass
class Whitening:
    """Components of n distinct vectors: exact sums, unit rows and their variances, largest first."""

    n: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Rows minus the mean, whose whole part is taken off before rounding can matter."""
        whole = np.array([s // self.n for s in self.sums], np.int64)
        rest = np.array([(s % self.n) / self.n for s in self.sums])
        return (x - whole) - rest

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Exact sums of squares of n * x - sums; None where one needs more than 64 bits."""
        whole = [s // self.n for s in self.sums]
        furthest = max((max(int(x[:, i].max()) - w, w - int(x[:, i].min())) + 1 for i, w in enumerate(whole)), default=0)
        if x.shape[1] * (self.n * furthest) ** 2 < 2**63:
            apart = self.n * (x - np.array(whole)) - np.array([s % self.n for s in self.sums])
            return (apart * apart).sum(axis=1).tolist()
        exact = [sum((self.n * v - s) ** 2 for v, s in zip(row, self.sums, strict=True)) for row in x.tolist()]
        return [d if d < 2**63 else None for d in exact]

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ (self.axes / np.sqrt(self.variances)[:, None]).T


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of the batches with their column x as a matrix."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            part = batch.slice(start, ROWS)
            yield part, part.column("x").flatten().to_numpy().reshape(part.num_rows, -1)


def gram_matrix(fitted: DataFrame, made: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum over all rows of the outer products of ``made`` of them.

    Each task sends one matrix, in rows that are added up in parallel; only the
    sum, of ``size`` squared numbers, comes to the driver.
    """

    def products(batches):
        total = np.zeros((size, size))
        for _, x in _matrices(batches):
            rows = made(x)
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(size), pa.int32()), pa.array([*total], pa.list_(pa.float64()))], names=["i", "part"]
        )

    def added(table: pa.Table) -> pa.Table:
        parts = table.column("part").combine_chunks().flatten().to_numpy().reshape(-1, size)
        return pa.table({"i": table.column("i")[:1], "part": pa.array([parts.sum(axis=0)], pa.list_(pa.float64()))})

    schema = "i int, part array<double>"
    sums = fitted.mapInArrow(products, schema).groupBy("i").applyInArrow(added, schema).collect()
    out = np.zeros((size, size))
    for row in sums:
        out[row.i] = row.part
    return out


def whole_vectors(vectors: DataFrame, vector_col: str, scale: int) -> DataFrame:
    """The usable rows with their vector as a column x of whole numbers, in multiples of 1 / ``scale``.

    NULL vectors and those with NULL or non-finite entries go; shorter vectors end in zeros.
    """
    entry = F.col(f"`{vector_col}`").cast("array<double>")
    usable = vectors.where(
        entry.isNotNull() & F.forall(entry, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    )
    sizes = usable.agg(F.min(F.size(entry)).alias("least"), F.max(F.size(entry)).alias("most")).first()
    bounded = F.transform(entry, lambda c: F.floor(F.greatest(F.least(c * scale, F.lit(LARGEST)), F.lit(-LARGEST))))
    if sizes.least != sizes.most:
        bounded = F.slice(F.concat(bounded, F.array_repeat(F.lit(0).cast("long"), sizes.most)), 1, sizes.most)
    return usable.withColumn("x", bounded)


def fit_whitening(fitted: DataFrame, components: int, passes: int = 3) -> Whitening:
    """Components of the rows' column ``x`` (equal lengths), each row counted as it stands."""
    size = fitted.select(F.size("x")).first()[0]
    # Whole numbers of 64 bits may exceed them in sum.
    entries = fitted.select(F.posexplode("x").alias("i", "c"))
    found = {r.i: r for r in entries.groupBy("i").agg(
        F.count("c").alias("n"), F.sum(F.col("c").cast("decimal(20,0)")).alias("s")
    ).collect()}
    n = found[0].n if found else fitted.count()
    fit = Whitening(n, [int(found[i].s) for i in range(size)], np.eye(size), np.zeros(size), 0.0)

    factors: list[np.ndarray] = []

    def orthogonal(x: np.ndarray) -> np.ndarray:
        rows = fit.centred(x)
        for factor in factors:
            rows = solve_rows(rows, factor)
        return rows

    product = np.eye(size)
    for i in range(passes):
        gram = gram_matrix(fitted, orthogonal, size)
        if not gram.any():
            return Whitening(n, fit.sums, np.eye(size)[:components], np.zeros(min(components, size)), 0.0)
        factor = triangular_factor(gram, 0.0 if i else 11 * (size + 1) * np.finfo(float).eps * np.trace(gram))
        factors = [*factors, factor]
        product = factor @ product
    _, singular, axes = np.linalg.svd(product)
    # What is left of directions without any variance is rounding.
    singular[singular <= 8 * size * np.finfo(float).eps * singular[:1]] = 0.0
    variances = singular**2 / n
    return Whitening(n, fit.sums, axes[:components], variances[:components], float(variances.sum()))


def whiten_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 4, scale: int = 256
) -> DataFrame:
    """Project vectors on their leading whitening components.

    The components are fitted to each distinct vector once, so copies have no
    weight. Returns one row per usable vector and component (numbered from 1 by
    falling variance, as many as the vectors have entries, ``components`` at most):
    vec_id; n, the number of distinct vectors; deviation, the exact squared distance
    from the mean times n squared (NULL beyond 64 bits); whitened, the coordinate in
    standard deviations; explained, the component's share of all variance; and
    identity_error, how far the coordinates' covariance over the fitted vectors is
    from the identity.

    NULL vectors and those with NULL or non-finite entries give no rows; vectors
    shorter than the longest count as ending in zeros. Components without variance
    have whitened NULL and explained 0, or NULL if nothing varies. Repeated rows and
    NULL ids stay, an empty table gives no rows, other columns are not read.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    usable = whole_vectors(vectors.select(F.col(f"`{id_col}`").cast("long").alias("vec_id"), vector_col), vector_col, scale)
    usable = usable.select("vec_id", "x")
    schema = (
        "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
    fitted = cut_lineage(usable.select("x").distinct(), "vectors")
    if fitted.isEmpty():
        return spark.createDataFrame([], schema)
    fit = fit_whitening(fitted, components)
    varied = int((fit.variances > 0).sum())
    known = Whitening(fit.n, fit.sums, fit.axes[:varied], fit.variances[:varied], fit.total_variance)
    error = None
    if varied:
        error = float(np.abs(gram_matrix(fitted, known.whiten, varied) / fit.n - np.eye(varied)).max())
    shares = (fit.variances / fit.total_variance).tolist() if varied else [None] * len(fit.variances)

    def project(batches):
        for part, x in _matrices(batches):
            found = known.whiten(x)
            deviations = pa.array(fit.deviations(x), pa.int64())
            for i, share in enumerate(shares):
                same = [pa.repeat(pa.scalar(v, t), len(x)) for v, t in (
                    (i + 1, pa.int32()), (fit.n, pa.int64()), (share, pa.float64()), (error, pa.float64())
                )]
                whitened = pa.array(found[:, i]) if i < varied else pa.nulls(len(x), pa.float64())
                yield pa.RecordBatch.from_arrays(
                    [part.column("vec_id"), same[0], same[1], deviations, whitened, same[2], same[3]],
                    names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    return usable.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The store's ``embeddings`` on their four leading whitening components."""
    return whiten_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
