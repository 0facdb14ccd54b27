"""Cleaning of a whole store: every invalid or orphaned row moves to quarantine."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlab.operators import store as st
from pitchlab.schemas import FOREIGN_KEYS, KEYS, STORE_TABLES, TABLES
from pitchlab.session import output_path
from pitchlab.sources.store import table_path


def judged_rows(rows: DataFrame, table: str, good: dict[str, DataFrame]) -> DataFrame:
    """Every row with ``reasons``: broken rules of its table, and references without a good parent row."""
    rows = st.constraint_violations(rows, table).withColumnRenamed("violations", "reasons").drop("ok", "row_key")
    lost = []
    for child, column, parent, key in FOREIGN_KEYS:
        if child == table and parent in good:
            flag = f"__{column}"
            parents = good[parent].select(F.col(key).alias(column)).distinct().withColumn(flag, F.lit(True))
            rows = rows.join(parents, column, "left")
            lost.append(F.when(F.col(column).isNotNull() & F.col(flag).isNull(), F.lit(f"reference:{column}")))
    if lost:
        reasons = F.concat("reasons", F.filter(F.array(*lost), lambda r: r.isNotNull()))
        rows = rows.withColumn("reasons", F.array_sort(F.array_distinct(reasons)))
    return rows.select(*TABLES[table].fieldNames(), "reasons")


def quarantine_store_rows(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Split a store into good and bad rows; returns the bad ones.

    ``tables`` maps table names to their rows. Tables are taken in the order of their
    references, and only good rows count as parents. So faults spread: a bad season
    makes its matches bad, and these their statistics and events. Writes the good rows
    of every table, and all bad rows whole, with their reasons, to quarantine. Checking
    the good tables again finds nothing. Repeated rows count one by one.
    """
    path = output_path(spark, "clean-store")
    good, bad = {}, []
    for name in [t for t in STORE_TABLES if t in tables]:
        judged = f"{path}/_judged/{name}.parquet"
        judged_rows(tables[name], name, good).write.option("compression", "zstd").parquet(judged)
        rows = spark.read.parquet(judged)
        rows.filter(F.size("reasons") == 0).drop("reasons").write.option("compression", "zstd").parquet(table_path(path, name))
        good[name] = spark.read.parquet(table_path(path, name))
        fields = TABLES[name].fieldNames()
        bad.append(rows.filter(F.size("reasons") > 0).select(
            F.lit(name).alias("table_name"),
            F.concat_ws(",", *[F.col(k).cast("string") for k in KEYS[name]]).alias("row_key"), "reasons",
            F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("row_data"),
        ))
    reduce(DataFrame.union, bad).write.option("compression", "zstd").parquet(f"{path}/_quarantine.parquet")
    return spark.read.parquet(f"{path}/_quarantine.parquet")
