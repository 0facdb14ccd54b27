"""Training corpus preparation: from raw documents to token ids.

Each stage takes the session, the documents that its predecessor kept and the
corpus folder, and returns documents with the same columns (the last adds token
ids). Stages are written as Parquet, so each starts from files.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlab.llm.contamination import benchmark_matches
from pitchlab.llm.jaccard import similarity_classes
from pitchlab.llm.quality import adaptive_limits, with_quality_counts, within_limits
from pitchlab.llm.repeats import whole_characters, without_repeats
from pitchlab.llm.sentencepiece import tokenized
from pitchlab.llm.tables import packed, small, table
from pitchlab.session import FREE_SHUFFLES, output_path, settings, write_and_reload


def frees_shuffles(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """A stage whose inner steps leave no shuffle files behind for the next stage."""

    @wraps(stage)
    def freeing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        with settings(spark, FREE_SHUFFLES):
            return stage(spark, docs, folder)

    return freeing


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules.

    Texts are counted twice, for the limits and for the verdicts, so that none is
    written in between. Documents without words go, and repeated rows share a verdict.
    """
    counted = with_quality_counts(packed(docs).select("row", "row.text", "row.lang", "row.source")).drop("text")
    return within_limits(counted, adaptive_limits(counted)).filter("kept").select("row.*")


def numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Documents as ``row``, each with a written ``row_id`` of its own, even if its doc_id is null or repeated."""
    path = output_path(spark, "numbered")
    packed(docs).select(F.monotonically_increasing_id().alias("row_id"), "row").write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


#: Documents come in order of doc_id, those without one last, and rows that share one by their texts.
ORDER = ("no_id", "doc_id", "text_hash", "row_id")


def places(rows: DataFrame) -> DataFrame:
    """The columns that put numbered documents in order, without their texts."""
    return rows.select(F.col("row.doc_id").isNull().alias("no_id"), "row.doc_id", F.xxhash64("row.text").alias("text_hash"), "row_id")


@frees_shuffles
def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near copies; documents without words are in no group and stay.

    Rows are known by a hash of doc_id and text, so no numbered copy of the texts is written.
    """
    rows = packed(docs).select(F.xxhash64(F.col("row.doc_id").isNull(), "row.doc_id", "row.text").alias("row_id"), "row")
    groups = similarity_classes(rows.select(F.col("row_id").alias("doc_id"), "row.text"))
    groups = groups.groupBy(F.col("doc_id").alias("row_id")).agg(
        F.first("component_id").alias("component_id"), F.count("*").alias("n"), F.max("n_shingles").alias("n_shingles")
    )
    first = places(rows).distinct().join(groups, "row_id").groupBy("component_id").agg(
        F.min(F.struct(*ORDER, "n", "n_shingles")).alias("first")
    )
    first = write_and_reload(
        first.select("first.row_id", ((F.col("first.n") > 1) & (F.col("first.n_shingles") > 0)).alias("repeated")), spark, "first-copies"
    )
    kept = rows.join(small(first, first.count(), 9), "row_id")
    # Of a repeated row, the one that comes first stays.
    repeated = kept.filter("repeated").withColumn("at", F.monotonically_increasing_id())
    repeated = repeated.groupBy("row_id").agg(F.min_by("row", "at").alias("row"))
    return kept.filter("not repeated").select("row.*").union(repeated.select("row.*"))


@frees_shuffles
def new_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without what earlier ones already say; those with nothing new go, and so do null and blank ones."""
    rows = numbered(spark, docs)
    order = places(rows).orderBy(*ORDER).select("row_id", F.monotonically_increasing_id().alias("doc_id"))
    order = write_and_reload(order, spark, "order")
    cut = without_repeats(rows.join(small(order, order.count(), 16), "row_id").select("doc_id", "row.text", "row"))
    cut = cut.select(F.col("row").withField("text", whole_characters(F.col("kept"))).alias("row")).select("row.*")
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.filter(F.col("text").rlike(r"\S")).select(*docs.columns)


def unseen_by_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no phrase with the benchmark; those without words stay."""
    rows = numbered(spark, docs)
    found = benchmark_matches(rows.select("row_id", "row.text"), table(spark, folder, "benchmark"))
    hit = write_and_reload(found.filter("n_hit > 0").select("row_id"), spark, "contaminated")
    return rows.join(small(hit, hit.count(), 8), "row_id", "left_anti").select("row.*")


def with_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their token ids."""
    return tokenized(docs).drop("decoded")


STAGES = [
    ("quality rules", good_documents),
    ("near copies", one_of_each),
    ("repeated passages", new_passages),
    ("benchmark passages", unseen_by_benchmark),
    ("token ids", with_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a corpus folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = write_and_reload(stage(spark, docs, folder), spark, name.replace(" ", "-"))
    return docs
