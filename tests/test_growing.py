"""How a growing store takes in files and lays out its own."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from pitchlab.plans.growing import GrowingStore


def test_partition_files_do_not_grow_with_tasks(spark, tmp_path):
    """Made-up rows of three seasons from twelve tasks."""
    growing = GrowingStore(spark, str(tmp_path), str(tmp_path / "state"))
    rows = spark.range(0, 600, 1, 12).withColumn("season_id", F.col("id") % 3)
    growing._overwrite("matches", rows, "season_id")
    root = tmp_path / "state" / "store" / "matches.parquet"
    files = [f for _, _, names in os.walk(root) for f in names if f.endswith(".parquet")]
    assert len(files) == 3 and spark.read.parquet(str(root)).count() == 600


def test_merge_broadcasts_small_tables_only(spark, tmp_path, monkeypatch):
    """A million made-up keys take few bytes in a file, yet many in a broadcast."""
    keys = str(tmp_path / "keys")
    spark.range(1_000_000).write.parquet(keys)
    plans = []

    def join(*_):
        rows = spark.read.parquet(keys)
        plans.append(rows.join(spark.read.parquet(keys), "id")._jdf.queryExecution().sparkPlan().toString())

    monkeypatch.setattr(GrowingStore, "_merge", join)
    GrowingStore(spark, str(tmp_path), str(tmp_path / "state")).merge(None)
    join()
    assert "BroadcastHashJoin" not in plans[0] and "BroadcastHashJoin" in plans[1]
