"""Spark session settings and the shared work folder.

Jobs that write intermediate tables (rating tables, quarantines, stores) put
them under the folder named by ``spark.checkpoint.dir``, which on a cluster is
a shared, durable location. Only a local session without that setting gets a
fresh scratch folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_LOCAL_FOLDERS: dict[str, str] = {}


def build_session(
    master: str = "local[*]",
    app: str = "pitchlab",
    partitions: int = 8,
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """A session with the settings the jobs are written for: UTC, AQE, no UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if checkpoint_dir:
        builder = builder.config(_CHECKPOINT_KEY, checkpoint_dir)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate and output tables.

    Reads ``spark.checkpoint.dir`` from the session. A local session without it
    gets one new scratch folder (also used for checkpoints); a cluster session
    without it is an error, since executor-local folders do not survive the loss
    of an executor.
    """
    sc = spark.sparkContext
    current = sc.getConf().get(_CHECKPOINT_KEY, None)
    if current:
        return current.rstrip("/")
    app = sc.applicationId
    if app in _LOCAL_FOLDERS:
        return _LOCAL_FOLDERS[app]
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {_CHECKPOINT_KEY} to a shared folder for this job")
    folder = tempfile.mkdtemp(prefix="pitchlab-")
    sc.setCheckpointDir(os.path.join(folder, "checkpoints"))
    _LOCAL_FOLDERS[app] = folder
    return folder


def output_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the work folder for one written table."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def write_and_reload(df, spark: SparkSession, name: str, mode: str = "error"):
    """Write ``df`` as Parquet under the work folder and read it back.

    The written table cuts the lineage: later stages restart from durable
    files instead of recomputing the whole plan after an executor loss.
    """
    path = output_path(spark, name)
    df.write.mode(mode).parquet(path)
    return spark.read.parquet(path)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold inside the block only."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


#: Shuffle files of a query go as soon as it has ended. Otherwise they stay until its plan is garbage
#: collected, so a chain of written steps holds the shuffles of all of them at once.
FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

#: Texts go to Python workers a few MB at a time. Batches of thousands of rows are held several times over, on both sides.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}


def folder_state(spark: SparkSession, folder: str) -> tuple:
    """Name, change time and size of every entry of a folder."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(path):
        return ()
    return tuple(sorted((e.getPath().getName(), e.getModificationTime(), e.getLen()) for e in files.listStatus(path)))


_WRITTEN: dict[tuple, str] = {}


def reuse_written(spark: SparkSession, key: tuple, name: str, build) -> DataFrame:
    """Build, write and reload a table once per session and key, then reuse it.

    The key begins with the store folder. A table whose entry in that folder has
    changed since is a new input, so the derived table is built again.
    """
    full_key = (spark.sparkContext.applicationId, name, folder_state(spark, key[0])) + tuple(key)
    path = _WRITTEN.get(full_key)
    if path is None:
        path = output_path(spark, name)
        build().write.parquet(path)
        _WRITTEN[full_key] = path
    return spark.read.parquet(path)
