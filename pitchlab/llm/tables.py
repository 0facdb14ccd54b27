"""Small helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_BYTES = 64 << 20


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed(df: DataFrame, name: str = "row") -> DataFrame:
    """All columns in one struct, so that working columns cannot clash with them."""
    return df.select(F.struct(*[df[f"`{c}`"] for c in df.columns]).alias(name))


def unpacked(df: DataFrame, columns: list[str], added: list[str], name: str = "row") -> list[Column]:
    """The packed columns followed by ``added``; an added column replaces one of its name."""
    taken = {c.lower() for c in added}
    kept = [F.col(name).getField(c).alias(c) for c in columns if c.lower() not in taken]
    return kept + [F.col(c) for c in added]


def small(df: DataFrame, rows: int, bytes_per_row: int) -> DataFrame:
    """``df`` with a broadcast hint if its counted rows stay below the limit."""
    return F.broadcast(df) if rows * bytes_per_row <= BROADCAST_BYTES else df
