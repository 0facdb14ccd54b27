"""Embedding whitening with exact covariances from bit planes.

Each dimension of the distinct vectors is cut into bit planes: bit b of all rows in a
block, packed into 64-bit words. The product sum of two dimensions is the sum over
their planes of popcount(plane & plane), weighted by the planes' powers of two, so
every sum is an exact integer. Only one matrix of dimensions x dimensions leaves
the executors; it is centred as integers before its eigenvectors are taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlab.llm.tables import table
from pitchlab.llm.vectors import integer_vectors, matrix
from pitchlab.session import write_and_reload

#: Rows whose bits are packed together.
BLOCK_ROWS = 1 << 14
#: Most bits of a dimension's range in a block, so that weighted counts fit 64 bits.
MOST_BITS = 24
COMPONENTS = 4


class Whitening(NamedTuple):
    """What maps integer vectors to whitened components."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    scales: np.ndarray
    explained: np.ndarray
    identity_error: float | None


def scatter(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact sums of the dimensions and of their pairwise products, as Python integers."""
    rows, dims = x.shape
    least = x.min(axis=0)
    shifted = (x - least).astype(np.uint64)
    bits = max(int(shifted.max()).bit_length(), 1)
    if bits > MOST_BITS:
        raise ValueError(f"a component spreads over more than 2^{MOST_BITS} steps")
    padded = np.zeros((dims, -(-rows // 64) * 64), np.uint64)
    padded[:, :rows] = shifted.T
    planes = np.stack([np.packbits(((padded >> np.uint64(b)) & np.uint64(1)).astype(bool), axis=1).view(np.uint64)
                       for b in range(bits)], axis=1).reshape(dims * bits, -1)
    counts = np.zeros((dims * bits, dims * bits), np.int64)
    for k, plane in enumerate(planes):
        counts[k, k:] = np.bitwise_count(planes[k:] & plane).sum(axis=1, dtype=np.int64)
    counts = np.triu(counts) + np.triu(counts, 1).T
    weights = np.int64(1) << np.arange(bits, dtype=np.int64)
    products = np.einsum("aibj,i,j->ab", counts.reshape(dims, bits, dims, bits), weights, weights).astype(object)
    sums = (np.bitwise_count(planes).sum(axis=1, dtype=np.int64).reshape(dims, bits) @ weights).astype(object)
    least = least.astype(object)
    products += np.outer(least, sums) + np.outer(sums, least) + rows * np.outer(least, least)
    return sums + rows * least, products


def _partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One task's row count (a = b = -1), sums (a = -1) and product sums of dimensions a <= b."""
    total, waiting, rows = None, [], 0

    def added(total, blocks):
        x = np.concatenate(blocks)
        sums, products = scatter(x)
        return (len(x), sums, products) if total is None else (total[0] + len(x), total[1] + sums, total[2] + products)

    for batch in batches:
        for start in range(0, len(batch), BLOCK_ROWS):
            waiting.append(matrix(batch.column("x").slice(start, BLOCK_ROWS)))
            rows += len(waiting[-1])
            if rows >= BLOCK_ROWS:
                total, waiting, rows = added(total, waiting), [], 0
    if rows:
        total = added(total, waiting)
    if total:
        n, sums, products = total
        a, b = np.triu_indices(len(sums))
        values = [n, *sums, *products[a, b]]
        yield pa.RecordBatch.from_arrays(
            [pa.array([-1, *[-1] * len(sums), *a], pa.int32()), pa.array([-1, *range(len(sums)), *b], pa.int32()),
             pa.array([Decimal(int(v)) for v in values], pa.decimal128(38, 0))],
            ["a", "b", "total"],
        )


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The whitening of the distinct vectors ``x``; None without vectors.

    A component without variance has no scale: its whitened values are null.
    """
    distinct = vectors.select("x").distinct()
    partial = distinct.mapInArrow(_partial_sums, "a int, b int, total decimal(38,0)")
    totals = {(r.a, r.b): int(r.total) for r in partial.groupBy("a", "b").agg(F.sum("total").alias("total")).collect()}
    if not totals:
        return None
    n = totals.pop((-1, -1))
    dims = 1 + max(b for _, b in totals)
    sums = np.array([totals[-1, d] for d in range(dims)], object)
    centred = np.array([[n * totals[min(a, b), max(a, b)] - sums[a] * sums[b] for b in range(dims)] for a in range(dims)], object)
    covariance = (centred / (n * n)).astype(float)
    values, directions = np.linalg.eigh(covariance)
    order = np.argsort(-values, kind="stable")[:components]
    values, directions = values[order], directions[:, order]
    directions *= np.sign(directions[np.abs(directions).argmax(axis=0), np.arange(len(order))])
    trace = float(np.trace(covariance))
    varied = values > trace * 1e-12
    scales = np.where(varied, 1 / np.sqrt(np.where(varied, values, 1)), np.nan)
    whitener = (directions * scales)[:, varied]
    error = np.abs(whitener.T @ covariance @ whitener - np.eye(whitener.shape[1]))
    explained = values / trace if trace else np.full(len(order), np.nan)
    return Whitening(n, sums, directions, scales, explained, float(error.max()) if error.size else None)


def _projected(fit: Whitening):
    """Each vector's distance from the mean and its whitened components, one row for each component."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = fit.sums.astype(np.int64)
        k = len(fit.scales)
        for batch in batches:
            centred = matrix(batch.column("x")) * fit.n - sums
            fits = (centred.astype(float) ** 2).sum(axis=1) < 2.0 ** 63
            deviation = pa.array((centred ** 2).sum(axis=1), mask=~fits)
            whitened = (centred / fit.n) @ fit.directions * fit.scales
            row = pa.array(np.repeat(np.arange(len(batch)), k))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(row), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(batch))),
                 deviation.take(row), pa.array(whitened.ravel(), from_pandas=True)],
                ["vec_id", "component", "deviation", "whitened"],
            )

    return run


def whitened(rows: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """The first whitened components of every embedding, one row for each.

    ``rows`` has vec_id and embedding; other columns are ignored. Components are the
    eigenvectors of the covariance of the distinct vectors in whole steps, by falling
    variance. Returns vec_id, component, n (distinct vectors), deviation (squared
    distance from the mean, times n squared; null beyond a long), whitened, explained
    (share of all variance) and identity_error (how far the covariance of the whitened
    components is from the identity). Repeated rows and ids keep their rows; vectors
    that ``integer_vectors`` leaves out have none, and without any the result is empty.
    """
    vectors = write_and_reload(integer_vectors(rows.select("vec_id", "embedding")), rows.sparkSession, "vectors")
    fit = fit_whitening(vectors, components)
    if fit is None:
        fit = Whitening(0, np.zeros(0, object), np.zeros((0, 0)), np.zeros(0), np.zeros(0), None)
    projected = vectors.mapInArrow(_projected(fit), "vec_id bigint, component int, deviation bigint, whitened double")
    explained = F.array(*[F.lit(None if np.isnan(e) else float(e)).cast("double") for e in fit.explained])
    return projected.select(
        "vec_id", "component", F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("component") - 1).cast("double").alias("explained"),
        F.lit(fit.identity_error).cast("double").alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the four whitened directions in which embeddings vary most."""
    return whitened(table(spark, folder, "embeddings"))
