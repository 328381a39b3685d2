"""Whitens vectors: centred, turned to their principal components, each scaled to
unit variance.

The covariance matrix is not decomposed directly, as squaring loses half of the
digits. Instead the centred rows are orthogonalised by repeated Cholesky
factors of their Gram matrix: each pass solves the rows against the factors found
so far and sums a new Gram matrix, the first with a small shift that keeps the
factor from breaking down. The singular values and vectors of the composed
triangular factor are those of the rows. Between tasks and the driver only
matrices as wide as a vector travel, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curalink.llm.common import replace_columns
from curalink.llm.vectors import matrix, scaled_floor, usable_vectors
from curalink.session import ship_package
from curalink.tables import read_table

COMPONENTS = 32
#: Passes over the rows; the third one is for what rounding left in the second.
PASSES = 3
#: Numbers are measured in whole steps of this fraction, from an offset, and held
#: within LIMIT steps either way.
SCALE, OFFSET, LIMIT = 64, 1_000_000, 1 << 31
#: Components with less than this share of the greatest standard deviation are
#: directions in which the rows do not vary.
LEAST_SHARE = 1e-10


@dataclass
class Whitening:
    """Rows x of n with sums S become (x - S / n) @ weights."""

    n: int
    sums: np.ndarray
    weights: np.ndarray
    explained: np.ndarray


def steps(vectors: pa.Array, length: int) -> np.ndarray:
    return scaled_floor(matrix(vectors, length), SCALE, LIMIT) + OFFSET


def column_sums(rows: DataFrame, vector_col: str, length: int) -> tuple[int, np.ndarray]:
    """The number of rows and the exact sum of each dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = 0, np.zeros(length, "int64")
        for batch in batches:
            n, sums = n + batch.num_rows, sums + steps(batch.column(vector_col), length).sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, length)), pa.array(np.append(n, sums))], ["dimension", "total"])

    found = rows.select(vector_col).mapInArrow(add, "dimension bigint, total bigint")
    totals = dict(found.groupBy("dimension").agg(F.sum("total")).collect())  # one row per dimension
    return totals.get(-1, 0), np.array([totals.get(i, 0) for i in range(length)], "int64")


def centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """x - S / n with a single rounding."""
    return (n * x - sums) / n


def gram(rows: DataFrame, vector_col: str, length: int, prepare: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The Gram matrix of the prepared rows. Each task adds up its own."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            if batch.num_rows:
                prepared = prepare(steps(batch.column(vector_col), length))
                total = total + prepared.T @ prepared
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(list(total), pa.list_(pa.float64()))], ["line", "numbers"])

    found = rows.select(vector_col).mapInArrow(multiply, "line bigint, numbers array<double>")
    lines = found.groupBy("line").agg(vector_to_array(Summarizer.sum(array_to_vector("numbers")))).collect()
    return np.array([numbers for _, numbers in sorted(lines)])


def solved(rows: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    """rows @ inverse(factor) for one upper triangular factor after the other."""
    for factor in factors:
        result = np.zeros_like(rows)
        for i in range(len(factor)):
            result[:, i] = (rows[:, i] - result[:, :i] @ factor[:i, i]) / factor[i, i]
        rows = result
    return rows


def triangular(products: np.ndarray, n: int, shifted: bool) -> np.ndarray:
    """The upper Cholesky factor of a Gram matrix of n rows. A shift in proportion to
    the rounding error is added in the first pass, and where there is no factor
    without it."""
    size = len(products)
    shift = 11 * (n * size + size * (size + 1)) * np.finfo("float64").eps * np.linalg.norm(products, 2)
    if not shifted:
        try:
            factor = np.linalg.cholesky(products).T
            if factor.diagonal().min() ** 2 > shift:
                return factor
        except np.linalg.LinAlgError:
            pass
    return np.linalg.cholesky(products + shift * np.eye(size)).T


def square_root(products: np.ndarray) -> np.ndarray:
    """A factor R with R' R equal to a Gram matrix of any rank."""
    values, vectors = np.linalg.eigh(products)
    return np.sqrt(np.maximum(values, 0))[:, None] * vectors.T


def fit(rows: DataFrame, vector_col: str, length: int, components: int = COMPONENTS) -> Whitening:
    """The whitening of all given rows, up to a number of components. Directions in
    which they do not vary have no component. Of a component and its opposite, the one
    whose greatest weight is positive is taken."""
    n, sums = column_sums(rows, vector_col, length)
    if n == 0 or length == 0:
        return Whitening(n, sums, np.zeros((length, 0)), np.zeros(0))
    factors: list[np.ndarray] = []
    for number in range(PASSES):
        found = list(factors)
        products = gram(rows, vector_col, length, lambda x: solved(centred(x, n, sums), found))
        if not products.any():
            return Whitening(n, sums, np.zeros((length, 0)), np.zeros(0))
        last = number == PASSES - 1
        factors.append(square_root(products) if last else triangular(products, n, number == 0))
    composed = factors[0]
    for factor in factors[1:]:
        composed = factor @ composed
    _, singular, directions = np.linalg.svd(composed)
    variance = singular**2 / n
    directions = directions[: min(components, int((singular > LEAST_SHARE * singular[0]).sum()))]
    greatest = directions[np.arange(len(directions)), np.abs(directions).argmax(1)]
    weights = (directions * np.sign(greatest)[:, None]).T / np.sqrt(variance[: len(directions)])
    return Whitening(n, sums, weights, variance[: len(directions)] / variance.sum())


def identity_error(rows: DataFrame, vector_col: str, length: int, model: Whitening) -> float:
    """The largest entry by which the covariance of the whitened rows differs from the
    identity, measured on the rows."""
    n, sums, weights = model.n, model.sums, model.weights
    if not weights.size:
        return 0.0
    products = gram(rows, vector_col, length, lambda x: np.column_stack([centred(x, n, sums) @ weights, np.ones(len(x))])) / n
    mean = products[-1, :-1]
    return float(np.abs(products[:-1, :-1] - np.outer(mean, mean) - np.eye(len(mean))).max())


def with_whitened(rows: DataFrame, vector_col: str, length: int, model: Whitening) -> DataFrame:
    """Adds ``whitened``, one number per component, and ``deviation``, the exact sum of
    (n x - S) squared, null where no long holds it. Input columns of these names are
    replaced, others are kept."""
    ship_package(rows.sparkSession)
    n, sums, weights = model.n, model.sums, model.weights

    @F.arrow_udf("struct<whitened:array<double>,deviation:bigint>")
    def whiten(vectors: pa.Array) -> pa.Array:
        x = steps(vectors, length)
        moved = n * x - sums
        fits = np.square(moved, dtype="float64").sum(1) < 2.0**63 * (1 - 1e-9)
        deviation = np.square(np.where(fits[:, None], moved, 0)).sum(1)
        ends = pa.array(np.arange(len(x) + 1) * weights.shape[1], pa.int32())
        whitened = pa.ListArray.from_arrays(ends, pa.array((centred(x, n, sums) @ weights).ravel()))
        return pa.StructArray.from_arrays([whitened, pa.array(deviation, mask=~fits)], ["whitened", "deviation"])

    parts = rows.select(F.struct("*").alias("row"), whiten(vector_col).alias("_found"))
    return parts.select(replace_columns("row", parts, {"whitened": F.col("_found.whitened"), "deviation": F.col("_found.deviation")}))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per usable embedding and component, numbered from 1 by falling variance,
    with the share of the variance that the component explains."""
    ship_package(spark)
    rows, length = usable_vectors(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"), "embedding")
    model = fit(rows, "embedding", length)
    found = with_whitened(rows, "embedding", length, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return found.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.array(*[F.lit(float(share)) for share in model.explained]).cast("array<double>"), F.col("at")).alias("explained"),
        F.lit(identity_error(rows, "embedding", length, model)).alias("identity_error"),
    )
