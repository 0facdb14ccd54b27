"""Near copies found by the distance of MinHash signatures.

Two documents link when their sets of five-word shingles overlap by the wanted
share (Jaccard similarity). Documents with equal sets are one class with one
signature: short values (symbols), each taken from the least shingle under its own
hash function. Similar sets agree in most symbols.

1. Signatures are cut into chunks. Two signatures within ``DISTANCE`` differing
   symbols have a chunk with one difference at most. Each chunk is therefore entered
   once for every symbol left out: all such pairs meet in a bucket.
2. The two members of a small bucket are a candidate pair. In a larger bucket all
   members are compared with one leader, the one that shares most buckets.
3. Candidates within the distance are confirmed on the whole sets of their texts.
   A member that is close to its leader but not linked to it can only link to another
   such member that differs from the leader in a common shingle. So these members
   meet by the shingles that set them apart from the leader, not all with all.
   Members far from the leader are compared by signature with the rest of the bucket.

A pair of the least similarity exceeds ``DISTANCE`` with a chance below one in a
million; closer pairs are still safer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlab.llm.components import components
from pitchlab.llm.jaccard import set_key, shingle_sets
from pitchlab.llm.tables import small, table
from pitchlab.llm.text_blocks import mix
from pitchlab.session import write_and_reload

#: Least similarity as a fraction.
SHARE = (85, 100)
#: A chunk is one 64-bit number with so many symbols of nine bits, each in a lane of ten.
SYMBOLS, LANE = 6, 10
CHUNKS = 22
#: Most differing symbols of two signatures; must stay below twice the number of chunks.
DISTANCE = 43
#: Text hashed at a time, which takes about fifty times as much memory.
TEXT_BYTES = 1 << 20

_LOW = sum(((1 << LANE - 1) - 1) << LANE * k for k in range(SYMBOLS))
_HIGH = sum(1 << LANE * k + LANE - 1 for k in range(SYMBOLS))
_FACTORS = mix(np.arange(1, CHUNKS * SYMBOLS + 1, dtype=np.uint64)) | np.uint64(1)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The chunks of each set's signature; no set is empty."""
    shingles = np.concatenate(sets)
    lengths = np.array([len(s) for s in sets])
    begins = np.cumsum(lengths) - lengths
    out = np.zeros((len(sets), CHUNKS), np.uint64)
    for k, factor in enumerate(_FACTORS):
        least = mix(np.minimum.reduceat(shingles * factor, begins)) >> np.uint64(64 - LANE + 1)
        out[:, k // SYMBOLS] |= least << np.uint64(LANE * (k % SYMBOLS))
    return out.view(np.int64)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, set key and signature of each document; equal sets of a block are signed once."""
    for rows, sets in shingle_sets(batches, limit=TEXT_BYTES):
        keys = [set_key(s) for s in sets]
        distinct = {k: s for k, s in zip(keys, sets) if len(s)}
        chunks = signatures(list(distinct.values())) if distinct else np.zeros((0, CHUNKS), np.int64)
        place = {k: i for i, k in enumerate(distinct)}
        known = pa.FixedSizeListArray.from_arrays(pa.array(chunks.ravel()), CHUNKS).cast(pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), rows.column("text_hash"), pa.array([len(s) for s in sets], pa.int64()),
             pa.array(keys, pa.int64()), known.take(pa.array([place.get(k) for k in keys], pa.int64()))],
            ["doc_id", "text_hash", "n_shingles", "key", "chunks"],
        )


def _entries(classes: DataFrame) -> DataFrame:
    """A bucket for every chunk of every class with each symbol left out in turn."""
    lanes = [((1 << LANE) - 1) << LANE * k for k in range(SYMBOLS)]
    left_out = [
        F.xxhash64(F.lit(c * SYMBOLS + k), F.col(f"c{c}").bitwiseAND(F.lit(~lane)))
        for c in range(CHUNKS) for k, lane in enumerate(lanes)
    ]
    return classes.select("key", F.explode(F.array(*left_out)).alias("bucket"))


def _differing(a: Column, b: Column) -> Column:
    """How many symbols of two chunks differ: a lane's top bit is set by adding all ones below it."""
    return F.bit_count((a.bitwiseXOR(b) + F.lit(_LOW)).bitwiseAND(F.lit(_HIGH)))


def _close(x: str, y: str) -> Column:
    """Whether the classes of two aliases may be similar, by their sizes and signatures."""
    n, m = F.col(f"{x}.n_shingles"), F.col(f"{y}.n_shingles")
    distance = reduce(Column.__add__, [_differing(F.col(f"{x}.c{c}"), F.col(f"{y}.c{c}")) for c in range(CHUNKS)])
    return (n * SHARE[1] >= m * SHARE[0]) & (m * SHARE[1] >= n * SHARE[0]) & (distance <= DISTANCE)


def _own_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose text has the set that ``key`` names; another text of a repeated doc_id does not."""
    for rows, sets in shingle_sets(batches, limit=TEXT_BYTES):
        yield rows.select(["key", "text"]).filter(pc.equal(pa.array(map(set_key, sets), pa.int64()), rows.column("key")))


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of texts with whether their whole sets are similar enough.

    Where v leads u, ``apart`` holds shingles that only one of them has, those of u
    first: of two sets that link to each other but not both to v, at least one such
    shingle is common and among the first ones of both. ``n_apart`` counts all of them.
    """
    need, whole = SHARE
    for batch in batches:
        sets = [chain.from_iterable(s for _, s in shingle_sets(iter([batch]), c, TEXT_BYTES)) for c in ("a_text", "b_text")]
        linked, sizes, n_apart, apart = [], [], [], []
        for x, y, led in zip(*sets, batch.column("led").to_pylist()):
            added = np.setdiff1d(x, y, assume_unique=True)
            common = len(x) - len(added)
            linked.append(common * whole >= need * (len(added) + len(y)))
            sizes.append(len(x))
            n_apart.append(len(added) + len(y) - common)
            if led:
                added = np.concatenate([added, np.setdiff1d(y, x, assume_unique=True)])
            apart.append(added[: len(x) * (whole - need) // need + 1].view(np.int64) if led else None)
        yield pa.RecordBatch.from_arrays(
            [*batch.select(["u", "v", "led"]).columns, pa.array(linked, pa.bool_()), pa.array(sizes, pa.int64()),
             pa.array(n_apart, pa.int64()), pa.array(apart, pa.list_(pa.int64()))],
            ["u", "v", "led", "linked", "n", "n_apart", "apart"],
        )


def _confirmed(pairs: DataFrame, docs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs (u, v, led) of class keys judged on the whole set of one text of each class."""
    spark = docs.sparkSession
    pairs = write_and_reload(pairs, spark, "close-signatures")
    keys = pairs.select(F.explode(F.array("u", "v")).alias("key")).distinct()
    wanted = write_and_reload(classes.join(keys, "key", "left_semi").select("key", "one.*"), spark, "wanted-texts")
    texts = (
        docs.join(small(wanted, wanted.count(), 24).withColumnRenamed("doc_id", "wanted_id"), "text_hash")
        .filter(F.col("doc_id").eqNullSafe(F.col("wanted_id"))).select("key", "text")
        .mapInArrow(_own_texts, "key bigint, text string").dropDuplicates(["key"])
    )
    texts = write_and_reload(texts, spark, "compared-texts")
    both = pairs.join(texts.select(F.col("key").alias("u"), F.col("text").alias("a_text")), "u").join(
        texts.select(F.col("key").alias("v"), F.col("text").alias("b_text")), "v"
    )
    judged = both.select("u", "v", "led", "a_text", "b_text").mapInArrow(
        _compared, "u bigint, v bigint, led boolean, linked boolean, n bigint, n_apart bigint, apart array<bigint>"
    )
    return write_and_reload(judged, spark, "confirmed")


def _close_pairs(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs whose signatures are within the distance."""
    return (
        pairs.join(classes.alias("a"), F.col("u") == F.col("a.key")).join(classes.alias("b"), F.col("v") == F.col("b.key"))
        .filter(_close("a", "b")).select("u", "v", "led")
    )


def copy_groups(docs: DataFrame) -> DataFrame:
    """Each document with the group of near copies that links connect it to.

    ``docs`` has doc_id and text; other columns are ignored. Returns doc_id,
    n_shingles and component_id, the least doc_id of the group. Null, empty and
    blank texts link with nothing; equal sets are always in one group. A repeated
    doc_id keeps one row per input row. Rows without a doc_id link like others;
    component_id is null only if no row of the group has one. No documents give no rows.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    signed = write_and_reload(
        docs.mapInArrow(_signed, "doc_id bigint, text_hash bigint, n_shingles bigint, key bigint, chunks array<bigint>"),
        spark, "signatures",
    )
    classes = write_and_reload(
        signed.filter("n_shingles > 0").groupBy("key").agg(
            F.min("n_shingles").alias("n_shingles"), F.min("chunks").alias("chunks"),
            F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("one"),
        ).select("key", "n_shingles", F.struct("one.doc_id", "one.text_hash").alias("one"),
                 *[F.col("chunks")[c].alias(f"c{c}") for c in range(CHUNKS)]),
        spark, "set-classes",
    )
    entries = _entries(classes)
    buckets = write_and_reload(
        entries.groupBy("bucket").agg(F.count("*").alias("members"), F.min("key").alias("u"), F.max("key").alias("v"))
        .filter("members > 1"),
        spark, "buckets",
    )
    crowded = buckets.filter("members > 2").select("bucket", "members")
    crowds = write_and_reload(entries.join(small(crowded, crowded.count(), 16), "bucket"), spark, "crowded-buckets")
    shared = crowds.groupBy("key").agg(F.sum("members").alias("shared"))
    leaders = crowds.join(shared, "key").groupBy("bucket").agg(F.max(F.struct("shared", "key")).alias("first"))
    crowds = crowds.select("bucket", "key").join(leaders.select("bucket", F.col("first.key").alias("leader")), "bucket")
    pairs = buckets.filter("members = 2").select("u", "v", F.lit(False).alias("led")).union(
        crowds.filter("key != leader").select("key", "leader", F.lit(True))
    ).distinct()
    judged = _confirmed(_close_pairs(pairs, classes), docs, classes)
    links = judged.filter("linked").select("u", "v")
    found = components(links)

    led = judged.filter("led").select(F.col("v").alias("leader"), F.col("u").alias("key"), "n", "n_apart", "apart")
    rest = _by_differences(led, found).union(_far_from_leader(crowds, led, classes, found)).distinct()
    more = _confirmed(_close_pairs(rest.withColumn("led", F.lit(False)), classes), docs, classes)
    found = components(links.union(more.filter("linked").select("u", "v")))

    labelled = signed.join(found.withColumnRenamed("node", "key"), "key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "key")).alias("component")
    )
    least = labelled.filter("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return labelled.join(least, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _placed(members: DataFrame, found: DataFrame) -> DataFrame:
    """Members with the component of their class."""
    placed = members.join(found.withColumnRenamed("node", "key"), "key", "left")
    return placed.withColumn("component", F.coalesce("component", "key"))


def _by_differences(led: DataFrame, found: DataFrame) -> DataFrame:
    """Pairs of unconnected classes that differ from their common leader in the same shingles.

    ``left`` counts a class's differences from the shared one on: too few of them, and
    the two sets differ too much from each other.
    """
    apart = _placed(led, found).select("key", "component", "n", "n_apart", F.posexplode("apart").alias("at", "shingle"), "leader")
    apart = apart.select(
        "key", "component", "n", "n_apart", (F.col("n_apart") - F.col("at")).alias("left"),
        F.xxhash64("leader", "shingle").alias("difference"),
    )
    mixed = apart.groupBy("difference").agg(F.min("component").alias("a"), F.max("component").alias("b")).filter("a != b")
    apart = write_and_reload(apart.join(mixed.select("difference"), "difference", "left_semi"), led.sparkSession, "differences")
    x, y = apart.alias("x"), apart.alias("y")
    need, whole = SHARE
    common = F.least("x.left", "y.left")
    most_apart = (F.col("x.n") + F.col("y.n")) * (whole - need)
    enough = (F.col("x.n_apart") + F.col("y.n_apart") - 2 * common) * (whole + need) <= most_apart
    same = (F.col("x.difference") == F.col("y.difference")) & (F.col("x.component") < F.col("y.component"))
    return x.join(y, same & enough).select(F.col("x.key").alias("u"), F.col("y.key").alias("v"))


def _far_from_leader(crowds: DataFrame, led: DataFrame, classes: DataFrame, found: DataFrame) -> DataFrame:
    """Close pairs of unconnected classes in a bucket, at least one of them far from its leader."""
    near = led.select("leader", "key", F.lit(True).alias("near"))
    members = _placed(crowds.join(near, ["leader", "key"], "left"), found)
    members = members.withColumn("near", F.coalesce("near", F.col("key") == F.col("leader")))
    open_ = members.groupBy("bucket").agg(
        F.min("component").alias("a"), F.max("component").alias("b"), F.every("near").alias("all_near")
    ).filter("a != b and not all_near")
    members = write_and_reload(
        members.join(open_.select("bucket"), "bucket", "left_semi").join(classes.drop("one"), "key"), led.sparkSession, "open-buckets"
    )
    x, y = members.filter("not near").alias("x"), members.alias("y")
    apart = (F.col("x.component") != F.col("y.component")) & (F.col("y.near") | (F.col("x.key") < F.col("y.key")))
    return x.join(y, (F.col("x.bucket") == F.col("y.bucket")) & apart & _close("x", "y")).select(
        F.col("x.key").alias("u"), F.col("y.key").alias("v")
    )


def copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies; the document with the least doc_id of each is kept."""
    groups = copy_groups(table(spark, folder, "documents"))
    return groups.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))
