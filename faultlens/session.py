"""Session helpers: a configured local session and the shared work folder of a job."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

#: Preparing raw readings, the widest of the steps along runs, takes about 5 KB of memory for each row.
ROWS_PER_TASK = 50_000


def local_session(
    cores: int = 8, shuffle_partitions: int = 8, app: str = "faultlens", checkpoint_dir: str | None = None
) -> SparkSession:
    """A local session configured like the cluster one: UTC, AQE on, no UI.

    ``checkpoint_dir`` sets ``spark.checkpoint.dir`` (a static setting, so only when the session
    is first built); tests pass a fresh folder.
    """
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return (
        builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (the cluster's fault-tolerant storage).

    Jobs write their tables, quarantine output and stream progress below it, so every
    executor can read them and they survive the loss of any one machine.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise ValueError("spark.checkpoint.dir is not set; point it at a shared folder")
    return path.rstrip("/")


def job_dir(spark: SparkSession, name: str, fresh: bool = False) -> str:
    """A folder for one job's output under the shared folder; ``fresh`` adds a unique suffix."""
    base = f"{shared_dir(spark)}/faultlens/{name}"
    return f"{base}/{uuid.uuid4().hex}" if fresh else base


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of ``name`` and read again, so its rows and their numbering stay fixed."""
    path = job_dir(df.sparkSession, name, fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tasks_for(rows: DataFrame, each: int = ROWS_PER_TASK) -> int:
    """How many tasks share ``rows`` if one gets ``each`` on average, but no fewer than can run at once.

    Steps that sort or group hold a task's rows in memory. A fixed number of partitions, or one that
    Spark merges until each core has one, would let that memory grow with the table. Rows are counted
    for this, which reads no values of a Parquet table.
    """
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // each))


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """``df``, cached inside the ``with`` block only."""
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()


def collected(df: DataFrame) -> DataFrame:
    """A copy of a small result table (one row per class, scenario, feature or slice) that no longer depends on its input."""
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def source_dir(spark: SparkSession, name: str, source: str) -> str:
    """The folder of one job's output for one source, so that results of several sources live side by side."""
    return job_dir(spark, f"{name}/{hashlib.sha1(source.rstrip('/').encode()).hexdigest()[:16]}")
