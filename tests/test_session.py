"""Settings of the session while jobs run."""

from __future__ import annotations

import time

from pitchlab.session import FREE_SHUFFLES, settings, write_and_reload


def _shuffle_files(spark) -> int:
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return sum(blocks.apply(i).getName().startswith("shuffle_") for i in range(blocks.size()))


def test_written_steps_leave_no_shuffle_files(spark):
    before = _shuffle_files(spark)
    with settings(spark, FREE_SHUFFLES):
        assert write_and_reload(spark.range(100).repartition(3), spark, "step").count() == 100
    for _ in range(50):
        if _shuffle_files(spark) <= before:
            break
        time.sleep(0.1)
    assert _shuffle_files(spark) <= before
