"""Hard negatives for training embedding models, by an exact search over an inverted multi-index.

Vectors are cut into two halves, each with its own codebook; a row's cell is its pair of
nearest codewords. For an anchor, no row of a cell can score more than the sum of two
half bounds: the product with the codeword, plus the anchor's length times the greatest
distance of a row from that codeword. A heap merges the two sorted lists of half
bounds, so an anchor visits cells by falling bound.

A search has two passes. The first visits the best cells, up to ``PROBE`` rows, and
gives each wanted window of scores a least score to beat. The second goes on until
the next bound is below that: what is left cannot hold a better row. Cells are cut
into blocks of bounded size, which anchors pass one by one.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlab.llm.vectors import integer_vectors, matrix
from pitchlab.session import write_and_reload

#: Most rows that codebooks are fitted on; all rows are indexed.
SAMPLE = 16_384
#: Rows of an average cell, and most codewords of a half.
CELL_ROWS, MOST_CODEWORDS = 1_024, 256
#: Rows of an average block of a large cell.
BLOCK_ROWS = 8_192
#: Rows that an anchor sees before its windows have a least score.
PROBE = 4_096
POSITIVES, NEGATIVES = 5, 10
#: A negative's score lies between these percentages of the positive's.
LEAST, MOST = 30, 90

FAR = 1 << 62


class Index(NamedTuple):
    """Rows with their cells, and what is needed to choose cells."""

    rows: DataFrame
    codebooks: tuple[np.ndarray, np.ndarray]
    radii: tuple[np.ndarray, np.ndarray]
    counts: np.ndarray


def codebook(points: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """``k`` centres of the points, or fewer if fewer points differ."""
    points = points.astype(float)
    distinct = np.unique(points, axis=0)
    centres = distinct[np.random.default_rng(0).permutation(len(distinct))[:k]]
    for _ in range(rounds):
        nearest, _ = nearest_codeword(points, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        counts = np.bincount(nearest, minlength=len(centres))
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def nearest_codeword(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centre of each point and the distance to it."""
    nearest = ((centres ** 2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
    return nearest, np.linalg.norm(points - centres[nearest], axis=1)


def _in_cells(codebooks: tuple[np.ndarray, np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        half = codebooks[0].shape[1]
        for batch in batches:
            x = matrix(batch.column("x")).astype(float)
            (a, first), (b, second) = (
                nearest_codeword(part, centres) for part, centres in zip((x[:, :half], x[:, half:]), codebooks)
            )
            cell = pa.array((a * len(codebooks[1]) + b).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, cell, pa.array(first), pa.array(second)], [*batch.schema.names, "cell", "first", "second"]
            )

    return run


def build_index(vectors: DataFrame) -> Index:
    """Every row of ``vectors`` (vec_id, label, x) in its cell."""
    spark = vectors.sparkSession
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("x").toArrow()
    points = matrix(sample.column("x").combine_chunks())
    half = points.shape[1] // 2
    k = min(max(int((vectors.count() / CELL_ROWS) ** 0.5), 2), MOST_CODEWORDS)
    codebooks = codebook(points[:, :half], k), codebook(points[:, half:], k)
    rows = write_and_reload(
        vectors.mapInArrow(_in_cells(codebooks), "vec_id bigint, label int, x array<bigint>, cell int, first double, second double"),
        spark, "cells",
    )
    shape = len(codebooks[0]), len(codebooks[1])
    counts, radii = np.zeros(shape, np.int64), (np.zeros(shape[0]), np.zeros(shape[1]))
    for r in rows.groupBy("cell").agg(F.count("*").alias("n"), F.max("first").alias("a"), F.max("second").alias("b")).collect():
        a, b = divmod(r.cell, shape[1])
        counts[a, b] = r.n
        radii[0][a], radii[1][b] = max(radii[0][a], r.a), max(radii[1][b], r.b)
    return Index(rows.select("vec_id", "label", "x", "cell"), codebooks, radii, counts)


def cells_by_bound(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """Pairs (i, j) with first[i] + second[j], by falling sum."""
    a, b = np.argsort(-first), np.argsort(-second)
    heap = [(-(first[a[0]] + second[b[0]]), 0, 0)]
    while heap:
        bound, i, j = heapq.heappop(heap)
        yield -bound, int(a[i]), int(b[j])
        if j + 1 < len(b):
            heapq.heappush(heap, (-(first[a[i]] + second[b[j + 1]]), i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (-(first[a[i + 1]] + second[b[0]]), i + 1, 0))


def _visits(index: Index, probing: bool):
    """The blocks each anchor visits: the probed ones, or those after them that may hold a better row."""
    codebooks, radii, counts = index.codebooks, index.radii, index.counts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        half = codebooks[0].shape[1]
        for batch in batches:
            x = matrix(batch.column("x")).astype(float)
            bounds = [
                part @ centres.T + np.linalg.norm(part, axis=1)[:, None] * radius
                for part, centres, radius in zip((x[:, :half], x[:, half:]), codebooks, radii)
            ]
            for k, lows in enumerate(batch.column("lows").to_pylist()):
                seen, cells, blocks = 0, [], []
                for bound, a, b in cells_by_bound(bounds[0][k], bounds[1][k]):
                    probed = seen < PROBE
                    # The margin is for rounding; scores are integers.
                    if not probed and (probing or bound + 0.5 < min(lows)):
                        break
                    seen += counts[a, b]
                    if probed == probing and counts[a, b]:
                        n = -(-int(counts[a, b]) // BLOCK_ROWS)
                        cells += [a * counts.shape[1] + b] * n
                        blocks += range(n)
                if cells:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(cells, pa.int32()), pa.array(blocks, pa.int32()),
                         *batch.slice(k, 1).take(pa.array([0] * len(cells))).columns],
                        ["cell", "block", *batch.schema.names],
                    )

    return run


def products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two integer matrices."""
    largest = float(np.abs(x).max(initial=0)) * float(np.abs(y).max(initial=0)) * x.shape[1]
    return (x.astype(float) @ y.T.astype(float)).astype(np.int64) if largest < 2.0 ** 53 else x @ y.T


def _scored(same: bool, keep: int):
    """The best rows of each block for every window of the anchors that visit it; a block's rows come before its anchors."""

    def best(anchors: pa.RecordBatch, ids: np.ndarray, labels: np.ndarray, x: np.ndarray) -> Iterator[pa.RecordBatch]:
        scores = products(matrix(anchors.column("x")), x)
        out = []
        for row, anchor, label, lows, highs in zip(
            scores, *(anchors.column(c).to_pylist() for c in ("vec_id", "label", "lows", "highs"))
        ):
            able = np.flatnonzero(((labels == label) == same) & (ids != anchor) & (row >= min(lows)))
            able = able[np.argsort(-row[able], kind="stable")]
            falling = -row[able]
            for window, (low, high) in enumerate(zip(lows, highs)):
                start = np.searchsorted(falling, -high, "left")
                stop = min(start + keep, np.searchsorted(falling, -low, "right"))
                out += [(anchor, window, int(ids[i]), int(row[i])) for i in able[start:stop]]
        if out:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int32(), pa.int64(), pa.int64()))],
                ["anchor_id", "window", "vec_id", "score"],
            )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, members, ready = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in ("cell", "block", "visitor")], axis=1)
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(keys)] if len(keys) else [0]
            for start, stop in zip(cuts[:-1], cuts[1:]):
                run_ = batch.slice(start, stop - start)
                if tuple(keys[start][:2]) != block:
                    block, members, ready = tuple(keys[start][:2]), [], None
                if not keys[start][2]:
                    members.append(run_)
                    continue
                if not members:
                    continue
                if ready is None:
                    rows = pa.Table.from_batches(members).combine_chunks()
                    ids = rows.column("vec_id").to_numpy()
                    order = np.argsort(ids, kind="stable")
                    ready = ids[order], rows.column("label").to_numpy()[order], matrix(rows.column("x").combine_chunks())[order]
                for at in range(0, len(run_), 256):
                    yield from best(run_.slice(at, 256), *ready)

    return run


def _leading(found: DataFrame, keep: int) -> DataFrame:
    """The best rows of every window; of equal scores the least vec_id comes first."""
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= keep)


def search(index: Index, anchors: DataFrame, same: bool, keep: int) -> DataFrame:
    """The ``keep`` best rows in every window of scores of the anchors.

    ``anchors`` has vec_id, label, x and the windows' bounds ``lows`` and ``highs``.
    ``same``: whether rows must have the anchor's label or another one. Returns
    anchor_id, window (its place), vec_id, score and rank.
    """
    spark = anchors.sparkSession
    cut = -(-index.counts.ravel() // BLOCK_ROWS)
    large = spark.createDataFrame([(int(c), int(cut[c])) for c in np.flatnonzero(cut > 1)], "cell int, blocks int")
    block = F.pmod(F.xxhash64("vec_id", "x"), F.coalesce("blocks", F.lit(1))).cast("int")
    # At most one row for each pair of codewords.
    rows = index.rows.join(F.broadcast(large), "cell", "left").select(
        "cell", block.alias("block"), F.lit(0).alias("visitor"), "vec_id", "label", "x",
        *[F.lit(None).cast("array<bigint>").alias(c) for c in ("lows", "highs")],
    )
    ddl = "cell int, block int, vec_id bigint, label int, x array<bigint>, lows array<bigint>, highs array<bigint>"

    def visit(anchors: DataFrame, probing: bool) -> DataFrame:
        visits = anchors.mapInArrow(_visits(index, probing), ddl)
        visits = visits.select("cell", "block", F.lit(1).alias("visitor"), "vec_id", "label", "x", "lows", "highs")
        both = rows.union(visits).repartition("cell", "block").sortWithinPartitions("cell", "block", "visitor")
        return both.mapInArrow(_scored(same, keep), "anchor_id bigint, window int, vec_id bigint, score bigint")

    probed = write_and_reload(_leading(visit(anchors, True), keep).drop("rank"), spark, "probed")
    full = probed.groupBy("anchor_id", "window").agg(F.count("*").alias("n"), F.min("score").alias("least")).filter(F.col("n") == keep)
    raised = full.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.map_from_entries(F.collect_list(F.struct("window", "least"))).alias("least"))
    certain = anchors.join(raised, "vec_id", "left").select(
        "vec_id", "label", "x",
        F.transform("lows", lambda low, at: F.greatest(low, F.try_element_at("least", at))).alias("lows"), "highs",
    )
    return _leading(probed.union(visit(certain, False)), keep)


def hard_negatives(rows: DataFrame, is_anchor: Column) -> DataFrame:
    """Negatives that score close below the positives of each anchor.

    ``rows`` has vec_id, embedding and label; other columns are ignored. An anchor's
    positives are the best-scoring other rows of its label, its negatives for a
    positive the best-scoring rows of other labels within a share of that positive's
    score. Scores are inner products of the vectors in whole steps; of equal scores the
    lesser vec_id comes first. Returns anchor_id, positive_id, rank, negative_id,
    positive_score and negative_score. Rows without vec_id or label and those that
    ``integer_vectors`` leaves out take no part. Rows of a repeated vec_id count one by
    one, but as an anchor one of them stands for all, and none is its own partner.
    """
    spark = rows.sparkSession
    rows = rows.select("vec_id", F.col("label").cast("int").alias("label"), "embedding")
    vectors = write_and_reload(integer_vectors(rows.filter("vec_id is not null and label is not null")), spark, "vectors")
    anchors = vectors.filter(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "x")).alias("one")).select("vec_id", "one.*")
    anchors = write_and_reload(anchors, spark, "anchors")
    if anchors.isEmpty():
        return spark.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint")
    index = build_index(vectors)

    everything = anchors.withColumn("lows", F.array(F.lit(-FAR))).withColumn("highs", F.array(F.lit(FAR)))
    positives = write_and_reload(search(index, everything, True, POSITIVES), spark, "positives")
    # A positive with a score below 0 has an empty window.
    windows = positives.filter("score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("p")
    ).select(
        "vec_id", F.expr(f"transform(p, q -> (q.score * {LEAST} + 99) div 100)").alias("lows"),
        F.expr(f"transform(p, q -> q.score * {MOST} div 100)").alias("highs"),
    )
    negatives = search(index, anchors.join(windows, "vec_id"), False, NEGATIVES)
    return negatives.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"}).join(
        positives.select("anchor_id", (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")),
        ["anchor_id", "window"],
    ).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
