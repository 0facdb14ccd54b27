"""Player features and statistics against their DuckDB statements, plus hand-worked cases."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pitchlab.operators.scaling import sample_per_group, standardize


def test_standardize_population(spark):
    df = spark.createDataFrame([(1, 0.0), (2, 2.0)], "k int, v double")
    assert {r.k: r.v for r in standardize(df, ["v"]).collect()} == {1: -1.0, 2: 1.0}


def test_sample_per_group_exact_and_stable(spark):
    df = spark.range(0, 40).select((F.col("id") % 3).alias("player_id"), F.col("id").alias("match_id"))
    df = df.union(spark.createDataFrame([(7, 1000)], "player_id long, match_id long"))
    a = sample_per_group(df, ["player_id"], ["match_id", "player_id"], n=5)
    counts = {r.player_id: r.c for r in a.filter("sampled").groupBy("player_id").agg(F.count("*").alias("c")).collect()}
    assert counts == {0: 5, 1: 5, 2: 5, 7: 1}
    b = sample_per_group(df.repartition(7), ["player_id"], ["match_id", "player_id"], n=5)
    pick = lambda d: sorted((r.player_id, r.match_id) for r in d.filter("sampled").collect())
    assert pick(a) == pick(b)


def test_sample_per_group_repeated_rows_and_brute_force(spark):
    import hashlib

    # Player 1 has 8 matches, match 3 listed twice; player 2 has 2 matches.
    rows = [(1, m) for m in range(8)] + [(1, 3), (2, 10), (2, 11)]
    df = spark.createDataFrame(rows, "player_id long, match_id long")
    got = sample_per_group(df, ["player_id"], ["match_id", "player_id"], n=5, seed=2024)
    assert got.count() == len(rows)
    flagged = [(r.player_id, r.match_id) for r in got.filter("sampled").collect()]

    def order(m, p):
        return hashlib.md5(f"2024|{m}|{p}".encode()).hexdigest(), m, p

    want = []
    for p in (1, 2):
        keys = sorted({m for q, m in rows if q == p}, key=lambda m: order(m, p))[:5]
        want += [(q, m) for q, m in rows if q == p and m in keys]
    assert sorted(flagged) == sorted(want)
    assert len({m for p, m in flagged if p == 1}) == 5
