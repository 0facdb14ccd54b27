"""Similarity join of documents on their five-word shingles.

Two documents link when their sets of shingles overlap by the wanted share
(Jaccard similarity). The join is exact:

1. Documents with equal sets are one class.
2. All shingles get one order, by the number of classes that have them. Similar
   sets must share a shingle among their first, rarest ones, so only these
   prefixes are indexed, without shingles that no other class has.
3. Classes that share a prefix shingle are candidates, if their sizes and the
   shingles' positions allow the similarity. Bitmaps of the sets rule out most
   pairs; the whole sets of the rest are compared.

A shingle may be shared by very many classes. Members of such buckets are first
compared with a few leaders only. Members that are then still in different
components are compared with each other, so every link between components is
found without comparing all pairs of a large family of copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlab.llm.components import components
from pitchlab.llm.tables import small, table
from pitchlab.llm.text_blocks import BLOCK_BYTES, blocks, lower, mix, runs_hash, words
from pitchlab.session import SMALL_BATCHES, settings, write_and_reload

SHINGLE = 5
#: Least similarity as a fraction.
SHARE = (3, 4)
#: A shingle is common if one in so many sets of a block has it. Common ones come last in the order, so few are sent.
COMMON = 64
#: Most common shingles, the others are counted like rare ones. The order decides speed, not results.
MOST_COMMON = 1 << 19
#: Leaders that each class is compared with before components are formed.
LEADERS = 8
SHINGLES_PER_GROUP = 4_000_000
#: A group is sorted in so many slices, since sorting takes many times the memory of what is sorted.
SLICES = 8


def shingle_sets(
    batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Blocks of rows with the sorted distinct shingle hashes of each text."""
    for rows, data, offsets in blocks(batches, column, limit):
        begins, _, hashes = words(lower(data), offsets)
        runs = runs_hash(hashes, SHINGLE)
        at = np.searchsorted(begins, offsets)
        yield rows, [
            np.unique(runs[a:b - SHINGLE + 1]) if b - a >= SHINGLE else runs_hash(hashes[a:b], b - a)[: int(b > a)]
            for a, b in zip(at[:-1], at[1:])
        ]


def set_key(shingles: np.ndarray) -> int:
    """One number for a set of shingles."""
    return int(mix(mix(shingles).sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def _signatures(batches):
    for rows, sets in shingle_sets(batches):
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), rows.column("text_hash"), pa.array([len(s) for s in sets], pa.int64()),
             pa.array(map(set_key, sets), pa.int64())],
            ["doc_id", "text_hash", "n_shingles", "key"],
        )


def _common_shingles(batches):
    """Shingles that many different sets of a block have, with that number."""
    for _, sets in shingle_sets(batches):
        distinct = {set_key(s): s for s in sets}
        found, counts = np.unique(np.concatenate([*distinct.values(), np.zeros(0, np.uint64)]), return_counts=True)
        often = counts >= max(3, len(distinct) // COMMON)
        yield pa.RecordBatch.from_arrays(
            [pa.array(found[often].view(np.int64)), pa.array(counts[often].astype(np.int64))], ["shingle", "n"]
        )


def prefix_length(n: np.ndarray) -> np.ndarray:
    """So many first shingles of sets of ``n`` must hold one of any similar set."""
    return n - -(-n * SHARE[0] // SHARE[1]) + 1


#: A set of shingles: its key, its size and how many of its shingles aren't common.
SET = np.dtype([("key", np.int64), ("n", np.int32), ("rare", np.int32)])
#: Ranks from here on belong to common shingles, lesser ones are numbers of sets.
COMMON_RANK = 1 << 31
PACKED = pa.schema([("part", pa.int32()), *[(c, pa.binary()) for c in ("sets", "lengths", "shingles", "ranks")]])
PACKED_DDL = "part int, sets binary, lengths binary, shingles binary, ranks binary"


def _packed(part: np.ndarray, owner: np.ndarray, sets: np.ndarray, shingles: np.ndarray, ranks: np.ndarray) -> pa.RecordBatch:
    """One row for each part, with its shingles and the sets that have them; ``owner`` rises."""
    order = np.argsort(part, kind="stable")
    parts, cuts = np.unique(part[order], return_index=True)
    out = {name: [] for name in PACKED.names}
    for k, own in zip(parts, np.split(order, cuts[1:])):
        used, lengths = np.unique(owner[own], return_counts=True)
        for name, value in zip(PACKED.names, (int(k), sets[used], lengths.astype(np.int32), shingles[own], ranks[own])):
            out[name].append(value if name == "part" else value.tobytes())
    return pa.RecordBatch.from_pydict(out, PACKED)


def _unpacked(packed: Iterator[pa.RecordBatch], shingle: type) -> list[np.ndarray]:
    """Sets, number of shingles of each, shingles and ranks of all rows of a part."""
    types = {"sets": SET, "lengths": np.int32, "shingles": shingle, "ranks": np.uint32}
    rows = [[np.frombuffer(b.as_buffer(), kind) for b in batch.column(c)] for batch in packed for c, kind in types.items()]
    return [np.concatenate([x for found in rows[i::len(types)] for x in found]) for i in range(len(types))]


def _dealt(common: np.ndarray, ranks: np.ndarray, n_parts: int):
    """Shingles of each distinct set in a block, half of each hash, packed by the part that the other half names.

    Of the common ones, only those that the set's prefix needs are sent.
    """

    def run(batches):
        for _, found in shingle_sets(batches):
            distinct = {set_key(s): s for s in found if len(s)}
            if not distinct:
                continue
            n = np.array([len(s) for s in distinct.values()])
            shingles, owner = np.concatenate([*distinct.values()]), np.repeat(np.arange(len(n)), n)
            rank = np.zeros(len(shingles), np.uint32)
            if len(common):
                at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
                rank = np.where(common[at] == shingles, ranks[at], rank)
            rare = np.bincount(owner[rank == 0], minlength=len(n))
            known = np.flatnonzero(rank)
            known = known[np.lexsort((rank[known], owner[known]))]
            place = np.arange(len(known)) - np.searchsorted(owner[known], owner[known])
            sent = rank == 0
            sent[known[place < (prefix_length(n) - rare)[owner[known]]]] = True
            sets = np.zeros(len(n), SET)
            sets["key"], sets["n"], sets["rare"] = list(distinct), n, rare
            part = ((shingles[sent] >> np.uint64(32)) % np.uint64(n_parts)).astype(np.int32)
            yield _packed(part, owner[sent], sets, shingles[sent].astype(np.uint32), rank[sent])

    return run


def _counted(n_parts: int):
    """A part's shingles that several sets have, ranked by their number and packed by set."""

    def run(key: tuple[pa.Scalar, ...], packed: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, lengths, shingles, ranks = _unpacked(packed, np.uint32)
        first = np.zeros(len(sets), bool)
        first[np.unique(sets["key"], return_index=True)[1]] = True
        once = np.repeat(first, lengths)
        owner = np.repeat(np.arange(len(sets), dtype=np.int32), lengths)
        found = []
        for i in range(SLICES):
            at = np.flatnonzero(once & (shingles % np.uint32(SLICES) == i))
            _, same, counts = np.unique(
                ranks[at].astype(np.uint64) << np.uint64(32) | shingles[at], return_inverse=True, return_counts=True)
            n = counts[same]
            at, n = at[n > 1], n[n > 1]
            found.append((at, np.where(ranks[at] > 0, ranks[at], n).astype(np.uint32)))
        at, ranks = map(np.concatenate, zip(*found))
        order = np.argsort(at)
        at, ranks = at[order], ranks[order]
        owner = owner[at]
        # The part's number makes the halved hashes of different parts differ again.
        whole = mix(shingles[at] | np.uint64(key[0].as_py()) << np.uint64(32))
        yield _packed((sets["key"][owner].view(np.uint64) % np.uint64(n_parts)).astype(np.int32), owner, sets, whole, ranks)

    return run


def _prefixes(packed: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles in the prefixes of a part's sets that other sets have too, with their places."""
    sets, lengths, shingles, ranks = _unpacked(packed, np.uint64)
    _, first, same = np.unique(sets["key"], return_index=True, return_inverse=True)
    sets, owners = sets[first], np.repeat(same.astype(np.int32), lengths)
    for i in range(SLICES):
        some = np.flatnonzero(owners % SLICES == i)
        some = some[np.lexsort((shingles[some], ranks[some], owners[some]))]
        owner = owners[some]
        # Shingles of one set only come first; they take places but need no entry.
        alone = sets["rare"] - np.bincount(owner[ranks[some] < COMMON_RANK], minlength=len(sets))
        place = np.arange(len(owner)) - np.searchsorted(owner, owner) + alone[owner]
        inside = place < prefix_length(sets["n"].astype(np.int64))[owner]
        owner = owner[inside]
        yield pa.RecordBatch.from_pydict({
            "shingle": shingles[some][inside].view(np.int64), "key": sets["key"][owner], "n": sets["n"][owner],
            "place": place[inside].astype(np.int32),
        })


def _own_texts(batches):
    """Rows whose text has the set that ``key`` names; another text of a repeated doc_id does not."""
    for rows, sets in shingle_sets(batches):
        own = pa.array(map(set_key, sets), pa.int64())
        yield rows.select(["key", "text"]).filter(pc.equal(own, rows.column("key")))


def _sketches(batches):
    """A bitmap of each set that ``key`` names: two to four bits a shingle, one set for each shingle's hash."""
    for rows, sets in shingle_sets(batches):
        bits = []
        for s in sets:
            marks = np.zeros(max(64, 1 << (2 * len(s) - 1).bit_length()), bool)
            marks[s % np.uint64(len(marks))] = True
            bits.append(np.packbits(marks).tobytes())
        own = pa.array(map(set_key, sets), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [rows.column("key"), pa.array([len(s) for s in sets], pa.int64()), pa.array(bits, pa.binary())],
            ["key", "n", "bits"],
        ).filter(pc.equal(own, rows.column("key")))


def _not_ruled_out(batches):
    """Pairs whose bitmaps allow the similarity: each bit that only one set has is a shingle that the other lacks."""
    for batch in batches:
        hit = []
        for m, a, n, b in zip(*(batch.column(c).to_pylist() for c in ("a_n", "a_bits", "b_n", "b_bits"))):
            x, y = (np.unpackbits(np.frombuffer(bits, np.uint8)).view(bool) for bits in (a, b))
            width = min(len(x), len(y))
            x, y = x.reshape(-1, width).any(axis=0), y.reshape(-1, width).any(axis=0)
            common = min(m - int((x & ~y).sum()), n - int((y & ~x).sum()))
            hit.append(common * SHARE[1] >= SHARE[0] * (m + n - common))
        yield batch.select(["u", "v"]).filter(pa.array(hit, pa.bool_()))


def _similar(batches):
    """Pairs of texts whose sets are similar enough."""
    for batch in batches:
        sets = [chain.from_iterable(s for _, s in shingle_sets(iter([batch]), c)) for c in ("a_text", "b_text")]
        hit = []
        for x, y in zip(*sets):
            if len(x) > len(y):
                x, y = y, x
            common = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
            hit.append(common * SHARE[1] >= SHARE[0] * (len(x) + len(y) - common))
        yield batch.select(["u", "v"]).filter(pa.array(hit, pa.bool_()))


def _beside(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Pairs (u, v) of keys with the columns of ``values`` for both, as a_* and b_*."""
    a, b = (
        values.select(F.col("key").alias(key), *[F.col(c).alias(f"{side}_{c}") for c in values.columns if c != "key"])
        for key, side in (("u", "a"), ("v", "b"))
    )
    return pairs.join(a, "u").join(b, "v")


def _one_text_each(docs: DataFrame, signed: DataFrame, keys: DataFrame) -> DataFrame:
    """The classes ``keys`` with a text of one document each, or more if a row is repeated."""
    wanted = write_and_reload(
        signed.join(keys.distinct(), "key", "left_semi").groupBy("key")
        .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("one")).select("key", "one.doc_id", "one.text_hash"),
        docs.sparkSession, "candidates",
    )
    wanted = small(wanted, wanted.count(), 24).withColumnRenamed("doc_id", "wanted_id")
    return docs.join(wanted, "text_hash").filter(F.col("doc_id").eqNullSafe(F.col("wanted_id"))).select("key", "text")


def _verified(pairs: DataFrame, sketches: DataFrame, docs: DataFrame, signed: DataFrame) -> DataFrame:
    """The candidate pairs (u, v) of class keys whose sets are similar.

    Bitmaps rule most pairs out, so that few whole texts are moved.
    """
    spark = docs.sparkSession
    left = write_and_reload(
        _beside(pairs, sketches).select("u", "v", "a_n", "a_bits", "b_n", "b_bits").mapInArrow(_not_ruled_out, "u bigint, v bigint"),
        spark, "possible",
    )
    texts = write_and_reload(
        _one_text_each(docs, signed, left.select(F.explode(F.array("u", "v")).alias("key")))
        .mapInArrow(_own_texts, "key bigint, text string").dropDuplicates(["key"]),
        spark, "candidate-texts",
    )
    similar = _beside(left, texts).select("u", "v", "a_text", "b_text").mapInArrow(_similar, "u bigint, v bigint")
    return write_and_reload(similar, spark, "similar")


def shared_prefixes(docs: DataFrame, n_shingles: int) -> DataFrame:
    """The rarest shingles of each class of equal sets, as far as similar sets must share one and other classes have them.

    ``n_shingles`` is the number of shingles in all ``docs``. Returns shingle, key
    and size n of the class, and the shingle's place in the class's order.
    """
    common = (
        docs.mapInArrow(_common_shingles, "shingle bigint, n bigint")
        .groupBy("shingle").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "shingle").limit(MOST_COMMON)
    ).toPandas()
    shingles = common["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(shingles)
    ranks = (COMMON_RANK + len(order) - order).astype(np.uint32)
    n_parts = max(8, n_shingles // SHINGLES_PER_GROUP)
    return (
        docs.mapInArrow(_dealt(shingles[order], ranks, n_parts), PACKED_DDL)
        .groupBy("part").applyInArrow(_counted(n_parts), PACKED_DDL)
        .groupBy("part").applyInArrow(_prefixes, "shingle bigint, key bigint, n int, place int")
    )


def similarity_classes(docs: DataFrame) -> DataFrame:
    """Each document with the group of documents that similarity links connect it to.

    ``docs`` has doc_id and text; other columns are ignored. Returns doc_id,
    n_shingles and component_id, the least doc_id of the group. Null, empty and
    blank texts link with nothing; equal texts are always in one group. A repeated
    doc_id keeps one row per input row. Rows without a doc_id link like others;
    component_id is null only if no row of the group has one.
    """
    spark = docs.sparkSession
    with settings(spark, SMALL_BATCHES):
        docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
        signed = write_and_reload(
            docs.mapInArrow(_signatures, "doc_id bigint, text_hash bigint, n_shingles bigint, key bigint"), spark, "signatures"
        )
        prefixes = write_and_reload(shared_prefixes(docs, signed.agg(F.sum("n_shingles")).first()[0] or 0), spark, "prefixes")
        buckets = prefixes.groupBy("shingle").agg(F.count("*").alias("members")).filter("members > 1")
        shared = write_and_reload(prefixes.join(buckets, "shingle"), spark, "shared-prefixes")
        sketches = write_and_reload(
            _one_text_each(docs, signed, shared.select("key"))
            .mapInArrow(_sketches, "key bigint, n bigint, bits binary").dropDuplicates(["key"]),
            spark, "sketches",
        )
        # A bucket is led by its member that shares most with others, such as the text that a family was copied from.
        degree = shared.groupBy("key").agg(F.sum("members").alias("degree"))
        heads = shared.join(degree, "key").groupBy("shingle").agg(F.max(F.struct("degree", "key", "n", "place")).alias("head"))
        led = (
            shared.join(heads, "shingle").filter(F.col("key") != F.col("head.key"))
            .filter(_possible(F.col("n"), F.col("place"), F.col("head.n"), F.col("head.place")))
            .groupBy("key").agg(F.collect_set(F.struct("head.degree", "head.key")).alias("heads"))
            .select("key", F.explode(F.slice(F.sort_array("heads", asc=False), 1, LEADERS)["key"]).alias("leader"))
        )
        pairs = led.select(F.least("key", "leader").alias("u"), F.greatest("key", "leader").alias("v")).distinct()
        links = _verified(pairs, sketches, docs, signed)
        found = components(links)

        rest = write_and_reload(_across(shared, found), spark, "pairs")
        if not rest.isEmpty():
            found = components(links.union(_verified(rest, sketches, docs, signed)))

    labelled = signed.join(found.withColumnRenamed("node", "key"), "key", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.coalesce("component", "key")).alias("component"),
    )
    least = labelled.filter("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return labelled.join(least, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _possible(n: Column, place: Column, other_n: Column, other_place: Column) -> Column:
    """Whether two sets can be similar whose first common shingle has these places."""
    need, whole = SHARE
    after = F.least(n - place, other_n - other_place).cast("long")
    return (
        (n.cast("long") * whole >= other_n.cast("long") * need) & (other_n.cast("long") * whole >= n.cast("long") * need)
        & (after * (need + whole) >= (n.cast("long") + other_n) * need)
    )


def _across(shared: DataFrame, found: DataFrame) -> DataFrame:
    """Candidate pairs of classes that share a prefix shingle but are not connected yet."""
    entries = shared.join(found.withColumnRenamed("node", "key"), "key", "left").select(
        "shingle", "n", "place", "key", F.coalesce("component", "key").alias("component")
    )
    mixed = entries.groupBy("shingle").agg(F.min("component").alias("a"), F.max("component").alias("b")).filter("a != b")
    open_ = write_and_reload(entries.join(mixed.select("shingle"), "shingle", "left_semi"), shared.sparkSession, "open")
    x, y = open_.alias("x"), open_.alias("y")
    possible = _possible(F.col("x.n"), F.col("x.place"), F.col("y.n"), F.col("y.place"))
    return x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") < F.col("y.component")) & possible).select(
        F.least("x.key", "y.key").alias("u"), F.greatest("x.key", "y.key").alias("v")
    ).distinct()


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return similarity_classes(table(spark, folder, "documents"))
