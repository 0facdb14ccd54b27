"""K-means for many groups of rows at once.

Every group has its own centres and is split alone, but all groups and all starts
share each pass over the rows: tasks add up their rows per group, start and cluster,
and only these sums reach the driver. Coordinates are whole numbers of a small unit,
so sums are exact and the result does not depend on how rows are partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlab.session import write_and_reload

#: Coordinates are counted in steps of 1 / UNIT.
UNIT = 1 << 24
#: Distinct rows of a group among which starts are drawn.
SEED_ROWS = 256
#: Most memory for centres and seed rows; more groups than fit are done in several passes.
GROUP_BYTES = 64 << 20
#: Passes after which a fit counts as failed; ordinary ones end far below.
MOST_PASSES = 10_000
#: Rows whose distances are taken at a time.
CHUNK = 8_192
#: Squared distances that differ by a smaller share of the squared lengths are taken again, one by one.
DOUBT = 1e-12


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _squares(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of every row to every centre."""
    return np.stack([np.square(x - c).sum(axis=1) for c in centres], axis=1)


def _nearest(x: np.ndarray, centres: Sequence[np.ndarray]) -> list[np.ndarray]:
    """The nearest centre of every row, for each of several sets of centres.

    One matrix product tells it for nearly all rows. Where it finds two centres about
    equally near, the squared distances themselves decide.
    """
    every = np.concatenate(centres)
    squares = np.square(every).sum(axis=1)
    rough = squares[:, None] - 2 * (every @ x.T)
    doubt = DOUBT * (np.square(x).sum(axis=1) + squares.max())
    out = []
    for c, far in zip(centres, np.split(rough, np.cumsum([len(c) for c in centres])[:-1])):
        nearest = far.argmin(axis=0)
        close = np.flatnonzero((far <= far.min(axis=0) + doubt).sum(axis=0) > 1)
        if len(close):
            nearest[close] = _squares(x[close], c).argmin(axis=1)
        out.append(nearest)
    return out


def _added(x: np.ndarray, centres: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Number and sum of the rows nearest to each centre, for each of several sets of centres."""
    cuts = np.cumsum([0, *map(len, centres)])
    own = np.zeros((cuts[-1], len(x)))
    for at, nearest in zip(cuts, _nearest(x.astype(np.float64), centres)):
        own[at + nearest, np.arange(len(x))] = 1
    # Sums of whole numbers are exact as doubles up to 2 ** 53, and much faster.
    kind = np.float64 if float(np.abs(x).max(initial=1)) * len(x) < 2 ** 53 else np.int64
    sums = own.astype(kind) @ np.column_stack([np.ones(len(x), np.int64), x]).astype(kind)
    return np.split(sums.astype(np.int64), cuts[1:-1])


def _start(x: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """``k`` rows, each drawn with a chance that grows with its squared distance to those drawn before."""
    chosen = [int(rng.integers(len(x)))]
    while len(chosen) < k:
        far = _squares(x, x[chosen]).min(axis=1)
        chosen.append(int(rng.choice(len(x), p=far / far.sum())))
    return x[chosen]


def _by_group(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Name, places and coordinates of each group's rows in a batch, a chunk at a time."""
    names = batch.column("group").dictionary_encode()
    codes = names.indices.to_numpy()
    for code, name in enumerate(names.dictionary.to_pylist()):
        places = np.flatnonzero(codes == code)
        for i in range(0, len(places), CHUNK):
            some = places[i:i + CHUNK]
            yield name, some, _matrix(batch.column("x").take(pa.array(some)))


def _sums(points: DataFrame, centres: dict[tuple[str, int], np.ndarray]) -> dict[tuple[str, int], dict[int, tuple[int, np.ndarray]]]:
    """Number and sum of the rows nearest to each centre, for every group and start."""
    starts: dict[str, list[int]] = {}
    for group, start in centres:
        starts.setdefault(group, []).append(start)

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[tuple[str, int, int], np.ndarray] = {}
        for batch in batches:
            for group, _, x in _by_group(batch):
                if group not in starts:
                    continue
                for start, sums in zip(starts[group], _added(x, [centres[group, i] for i in starts[group]])):
                    for c in np.flatnonzero(sums[:, 0]):
                        key = group, start, int(c)
                        total[key] = total.get(key, 0) + sums[c]
        columns = list(zip(*total)) or [[], [], []]
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int32()), pa.array(columns[2], pa.int32()),
             pa.array([v.tolist() for v in total.values()], pa.list_(pa.int64()))], ["group", "start", "cluster", "sums"])

    size = 1 + max(c.shape[1] for c in centres.values())
    parts = points.mapInArrow(added, "group string, start int, cluster int, sums array<bigint>")
    whole = parts.groupBy("group", "start", "cluster").agg(
        F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(size)]).alias("sums"))
    out: dict[tuple[str, int], dict[int, tuple[int, np.ndarray]]] = {key: {} for key in centres}
    for r in whole.collect():
        width = centres[r.group, r.start].shape[1]
        out[r.group, r.start][r.cluster] = r.sums[0], np.array(r.sums[1:width + 1], np.float64)
    return out


def _settled(points: DataFrame, seed: int, starts: int, fewer: bool) -> dict[str, np.ndarray]:
    """Each group's centres from its best start."""
    order = Window.partitionBy("group").orderBy(F.xxhash64("x"), "x")
    drawn = points.select("group", "k", "x").distinct().withColumn("n", F.row_number().over(order)).filter(F.col("n") <= SEED_ROWS)
    rows: dict[str, list] = {}
    ks = {}
    for r in drawn.orderBy("group", "n").collect():
        rows.setdefault(r.group, []).append(r.x)
        ks[r.group] = r.k
    seeds = {g: np.array(x, np.float64) for g, x in rows.items() if fewer or len(x) >= ks[g]}
    moving = {(g, s): _start(x, min(ks[g], len(x)), np.random.default_rng([seed, s])) for g, x in seeds.items() for s in range(starts)}
    best: dict[str, tuple[float, int, np.ndarray]] = {}
    for _ in range(MOST_PASSES):
        if not moving:
            return {g: centres for g, (_, _, centres) in best.items()}
        after = {}
        for (group, start), sums in _sums(points, moving).items():
            old = moving[group, start]
            new = np.array([sums[c][1] / sums[c][0] if c in sums else old[c] for c in range(len(old))])
            for c in set(range(len(old))) - set(sums):
                # An empty cluster begins anew at the row farthest from all centres.
                new[c] = seeds[group][_squares(seeds[group], new).min(axis=1).argmax()]
            if not np.array_equal(new, old):
                after[group, start] = new
                continue
            # The more the centres explain, the less is left within the clusters.
            explained = math.fsum(float(np.square(total).sum()) / n for n, total in sums.values())
            if group not in best or (-explained, start) < best[group][:2]:
                best[group] = -explained, start, new
        moving = after
    raise RuntimeError(f"k-means has not settled after {MOST_PASSES} passes")


def cluster_groups(
    rows: DataFrame, by: Sequence[str], keys: Sequence[str], seed: int = 2025, starts: int = 10, fewer: bool = False
) -> DataFrame:
    """Split each group of rows into its own clusters.

    ``rows`` has the columns ``by`` that name the group, ``keys`` that name the row, k
    (clusters wanted, the same within a group, at most ``SEED_ROWS``) and x (coordinates
    without NULLs, of one length within a group). Returns by, keys and cluster, numbered
    from 0. Every row belongs to the cluster with the nearest mean; of several starts the
    one with the least squared distances is kept. A group with fewer distinct rows than k
    gets NULL or, with ``fewer``, a cluster for each of them. No group influences another.
    """
    whole = F.transform("x", lambda v: F.round(v * UNIT).cast("bigint"))
    points = write_and_reload(
        rows.select(*by, *keys, "k", F.to_json(F.struct(*by)).alias("group"), whole.alias("x")), rows.sparkSession, "points")
    size = points.agg(F.count_distinct("group").alias("groups"), F.max("k").alias("k"), F.max(F.size("x")).alias("x")).first()
    passes = math.ceil((size.groups or 1) * ((size.k or 1) * starts + SEED_ROWS) * 8 * (size.x or 1) / GROUP_BYTES)
    schema = points.drop("k", "group", "x").withColumn("cluster", F.lit(None).cast("int")).schema

    def labelled(some: DataFrame) -> DataFrame:
        centres = _settled(some, seed, starts, fewer)

        def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clusters = np.full(len(batch), -1, np.int32)
                for group, places, x in _by_group(batch):
                    if group in centres:
                        clusters[places] = _squares(x, centres[group]).argmin(axis=1)
                names = [*by, *keys]
                yield pa.RecordBatch.from_arrays(
                    [*batch.select(names).columns, pa.array(clusters, mask=clusters < 0)], [*names, "cluster"])

        return some.mapInArrow(label, schema)

    parts = [points.filter(F.pmod(F.xxhash64("group"), F.lit(passes)) == i) for i in range(passes)]
    return reduce(DataFrame.union, [labelled(p) for p in parts])


def cluster_sweep(rows: DataFrame, ks: Sequence[int], seed: int = 2025, starts: int = 10) -> list[tuple[int, float, float]]:
    """For each k up to the number of distinct rows: k, squared distances within clusters, and mean silhouette.

    ``rows`` has x (coordinates without NULLs, of one length). All k and starts share each
    pass over the rows; the start that explains most is kept. The silhouette is on squared Euclidean distance and comes from the sums of
    the clusters, without comparing every pair of rows; a row alone in its cluster has 0.
    """
    whole = F.transform("x", lambda v: F.round(v * UNIT).cast("bigint"))
    points = write_and_reload(rows.select(F.lit("all").alias("group"), whole.alias("x")), rows.sparkSession, "points")
    drawn = points.select("x").distinct().orderBy(F.xxhash64("x"), "x").limit(max(SEED_ROWS, *ks)).collect()
    seeds = np.array([r.x for r in drawn], np.float64)
    fits = [(k, s) for k in ks if k <= len(seeds) for s in range(starts)]
    moving = {("all", i): _start(seeds, k, np.random.default_rng([seed, s])) for i, (k, s) in enumerate(fits)}
    best: dict[int, tuple[float, int, np.ndarray, np.ndarray]] = {}
    for _ in range(MOST_PASSES):
        if not moving:
            break
        after = {}
        for key, sums in _sums(points, moving).items():
            old = moving[key]
            new = np.array([sums[c][1] / sums[c][0] if c in sums else old[c] for c in range(len(old))])
            for c in set(range(len(old))) - set(sums):
                new[c] = seeds[_squares(seeds, new).min(axis=1).argmax()]
            if np.array_equal(new, old):
                k, start = fits[key[1]]
                explained = math.fsum(float(np.square(total).sum()) / n for n, total in sums.values())
                if k not in best or (-explained, start) < best[k][:2]:
                    best[k] = -explained, start, new / UNIT, np.array([sums[c][0] for c in range(len(old))], np.float64)
            else:
                after[key] = new
        moving = after
    if moving:
        raise RuntimeError(f"k-means has not settled after {MOST_PASSES} passes")
    settled = {k: fit[2:] for k, fit in best.items()}

    def measured(found: Callable[[int, np.ndarray, np.ndarray], np.ndarray], size: int) -> dict[int, np.ndarray]:
        """For each k, the sums of what ``found`` tells of the rows, from their squared distances to the centres."""

        def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = {k: np.zeros(size) for k in settled}
            for batch in batches:
                for _, _, x in _by_group(batch):
                    for k, (centres, _) in settled.items():
                        squares = _squares(x / UNIT, centres)
                        total[k] += found(k, squares, squares.argmin(axis=1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(total), pa.int32()), pa.array([v.tolist() for v in total.values()], pa.list_(pa.float64()))], ["k", "sums"])

        parts = points.mapInArrow(added, "k int, sums array<double>").groupBy("k").agg(
            *[F.sum(F.get("sums", F.lit(i))) for i in range(size)])
        return {r[0]: np.array(r[1:]) for r in parts.collect()}

    most = max(settled, default=0)
    # Squared distances to its mean within every cluster.
    within = measured(lambda k, squares, own: np.bincount(own, squares.min(axis=1), most), most)

    def silhouettes(k: int, squares: np.ndarray, own: np.ndarray) -> np.ndarray:
        sizes, place = settled[k][1], np.arange(len(own))
        # Mean squared distance to a cluster's rows: to its mean, plus theirs to it.
        means = squares + within[k][:k] / sizes
        inner = means[place, own] * sizes[own] / np.maximum(sizes[own] - 1, 1)
        means[place, own] = np.inf
        outer = means.min(axis=1)
        greater = np.maximum(inner, outer)
        return np.array([np.where((sizes[own] > 1) & (greater > 0), (outer - inner) / np.where(greater > 0, greater, 1), 0).sum()])

    sums = measured(silhouettes, 1)
    return [(k, float(within[k].sum()), float(sums[k][0] / settled[k][1].sum())) for k in ks if k in settled]
