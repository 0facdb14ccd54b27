"""Uniform shuffle of a table into shards of exact size.

Every input task is one row of a communication matrix and every shard one
column. The matrix entries, how many rows a task sends to a shard, are drawn
from the multivariate hypergeometric distribution: the law they would have if
all rows were shuffled at once. Each task permutes its own rows and deals them
out by its entries, and every shard permutes what it has received. The result
is a uniform random permutation with shard sizes that differ by one at most.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchlab.llm.tables import packed, small, table, unpacked
from pitchlab.session import write_and_reload

RANK_BITS = (1 << 33) - 1


def draw_hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` items taken without replacement are good, at any population size.

    Inverts the distribution around its mode. Terms beyond 12 standard
    deviations are below the precision of a double.
    """
    low, high = max(0, draws - bad), min(draws, good)
    if low == high:
        return low
    total = good + bad
    mean = draws * good / total
    spread = 12 * (mean * bad / total * (total - draws) / max(total - 1, 1)) ** 0.5 + 12
    low, high = max(low, int(mean - spread)), min(high, int(mean + spread) + 1)
    x = np.arange(low, high, dtype=np.float64)
    steps = np.log((good - x) * (draws - x)) - np.log((x + 1) * (bad - draws + x + 1))
    log_p = np.concatenate([[0.0], np.cumsum(steps)])
    cumulated = np.cumsum(np.exp(log_p - log_p.max()))
    return low + int(np.searchsorted(cumulated, rng.random() * cumulated[-1], side="right"))


def communication_matrix(part_rows: list[int], n_shards: int, seed: int) -> np.ndarray:
    """Rows that each part sends to each shard; columns sum to sizes at most one apart."""
    rng = np.random.default_rng(seed)
    total = sum(part_rows)
    room = [total // n_shards + (k < total % n_shards) for k in range(n_shards)]
    matrix = np.zeros((len(part_rows), n_shards), dtype=np.int64)
    for p, rows in enumerate(part_rows):
        left, others = rows, sum(room)
        for k in range(n_shards):
            others -= room[k]
            matrix[p, k] = draw_hypergeometric(rng, room[k], others, left)
            left -= int(matrix[p, k])
            room[k] -= int(matrix[p, k])
    return matrix


def shuffle_into_shards(docs: DataFrame, n_shards: int = 40, seed: int = 17, rows_per_cell: int = 20_000) -> DataFrame:
    """All rows of ``docs`` in random order, dealt into ``n_shards`` shards.

    Adds ``shard`` (from 0) and ``slot`` (gapless from 0 within the shard); input
    columns of these names are replaced. Nulls, equal rows and long texts are
    dealt like any other row; an empty table stays empty.

    The locally permuted rows are written once under the checkpoint folder, so
    counts and exchange see the same parts even if executors are lost in between.
    Driver memory holds one count per input task and shard. ``rows_per_cell``
    bounds the rows that one task permutes.
    """
    spark = docs.sparkSession
    permuted = (
        packed(docs)
        .withColumn("part", F.spark_partition_id())
        .withColumn("mix", F.rand(seed))
        .sortWithinPartitions("mix")
        .withColumn("rank", F.monotonically_increasing_id().bitwiseAND(RANK_BITS))
        .drop("mix")
    )
    permuted = write_and_reload(permuted, spark, "permuted")
    counts = sorted((r["part"], r["count"]) for r in permuted.groupBy("part").count().collect())
    ends = communication_matrix([n for _, n in counts], n_shards, seed).cumsum(axis=1)
    routes = spark.createDataFrame(
        [(part, row.tolist()) for (part, _), row in zip(counts, ends)], "part int, ends array<bigint>"
    )
    cells = max(1, -(-sum(n for _, n in counts) // (n_shards * rows_per_cell)))
    routed = (
        permuted.join(small(routes, len(counts), 8 * n_shards), "part")
        .withColumn("shard", F.size(F.filter("ends", lambda end: end <= F.col("rank"))))
        .withColumn("mix", F.xxhash64(F.lit(seed), "part", "rank"))
        .withColumn("cell", F.pmod("mix", F.lit(cells)))
    )
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        routed.groupBy("shard", "cell").agg(F.count("*").alias("n"))
        .select("shard", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    )
    order = Window.partitionBy("shard", "cell").orderBy("mix", "part", "rank")
    placed = (
        routed.withColumn("place", F.row_number().over(order))
        .join(small(offsets, n_shards * cells, 24), ["shard", "cell"])
        .withColumn("slot", (F.col("offset") + F.col("place") - 1).cast("long"))
    )
    return placed.select(*unpacked(placed, docs.columns, ["shard", "slot"]))


def shard_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 40 equally long, randomly ordered shards, with a checksum of its text."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    return shuffle_into_shards(docs).select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
