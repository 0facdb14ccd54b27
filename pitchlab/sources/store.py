"""Reading and writing store tables kept as Parquet folders.

A store is a folder holding one ``<table>.parquet`` entry per table. Reads
apply the fixed schema from :mod:`pitchlab.schemas`, so every job sees the
same column types, and turn NaN and infinities in double columns into NULL on
the way in (the analytics treat a missing value as NULL only).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from pitchlab.schemas import TABLES


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def clean_double(c: Column) -> Column:
    """NULL for NaN and ±infinity, the value otherwise."""
    return F.when(F.isnan(c) | c.isin(math.inf, -math.inf), F.lit(None)).otherwise(c)


def conform(df: DataFrame, table: str, beside: Sequence[str] = ()) -> DataFrame:
    """Cast ``df`` to the table's schema, in the table's column order, followed by the columns ``beside``."""
    cols = []
    for field in TABLES[table].fields:
        c = F.col(field.name).cast(field.dataType)
        if isinstance(field.dataType, DoubleType):
            c = clean_double(c)
        cols.append(c.alias(field.name))
    return df.select(*cols, *beside)


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One store table with its fixed schema."""
    return conform(spark.read.parquet(table_path(folder, table)), table)


class Store:
    """Lazy access to the tables of one store folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def __getattr__(self, table: str) -> DataFrame:
        if table.startswith("_") or table not in TABLES:
            raise AttributeError(table)
        return read_table(self.spark, self.folder, table)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def exists(self, name: str) -> bool:
        """Whether the store folder holds the table (any Hadoop file system)."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(table_path(self.folder, name))
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(path))

    def table_or_empty(self, name: str) -> DataFrame:
        """The table, or an empty one with its schema when the store lacks it."""
        if self.exists(name):
            return self.table(name)
        return self.spark.createDataFrame([], TABLES[name])
