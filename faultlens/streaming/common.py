"""Shared pieces of the streaming jobs: sources, batch sinks and latest-per-key views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultlens.operators.prepare import distinct_by_run
from faultlens.session import source_dir, tasks_for

#: Spark skips files dated more than this before the newest one it has seen; its default of a week
#: would silently lose files that arrive late with their old date.
MAX_FILE_AGE = "36500d"
#: Folders that each batch's rows are spread over by their run, so that a few runs are found in a few folders.
PARTS = 64


def stream_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """A table ``<data_dir>/<name>.parquet`` read as a stream of its files.

    A table stored as a single Parquet file is streamed from its folder with a name filter.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.getFileStatus(jpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))


def stream_dir(spark: SparkSession, job: str, source: str) -> str:
    """Stable output and checkpoint folder of a streaming job for one source, so a restarted
    job resumes from its saved progress."""
    return source_dir(spark, f"stream/{job}", source)


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows as ``<table>/batch=<id>``, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{table}/batch={int(batch_id)}")


def part() -> Column:
    return F.pmod(F.xxhash64("run_id"), F.lit(PARTS)).cast("int")


def touched_parts(batch: DataFrame) -> list[int]:
    """The folders in which the runs of ``batch`` lie, at most PARTS."""
    return [r["part"] for r in batch.select(part().alias("part")).distinct().collect()]


def stored_schema(rows: T.StructType) -> T.StructType:
    """The columns of a table that :func:`append_new` writes."""
    return T.StructType([*rows.fields, T.StructField("batch", T.IntegerType()), T.StructField("part", T.IntegerType())])


def stored_rows(spark: SparkSession, table: str, rows: T.StructType, parts: Sequence[int] | None = None) -> DataFrame:
    """The rows of a table that :func:`append_new` wrote; with ``parts``, those folders only."""
    stored = spark.read.schema(stored_schema(rows)).parquet(table)
    return stored if parts is None else stored.filter(F.col("part").isin(list(parts)))


def append_new(rows: DataFrame, table: str, batch_id: int, rereadable: bool = False) -> DataFrame:
    """Store the rows of a micro-batch that no earlier batch brought, once each, and return them.

    Repeats are found by comparing keys with the stored rows of the same runs, so a stream keeps no
    state that grows with all rows ever seen. A batch that is replayed ignores its own first attempt
    and replaces it.

    Set ``rereadable`` if ``rows`` are cheap to read again, as cached ones are: ranges of them are then
    found first, and one shuffle serves both to remove repeats and to write.
    """
    spark, new = rows.sparkSession, rows if rereadable else distinct_by_run(rows)
    if batch_id > 0:
        earlier = stored_rows(spark, table, rows.schema, touched_parts(rows)).filter(F.col("batch") < batch_id)
        earlier = earlier.select(F.col("run_id").alias("_run_id"), F.col("seq").alias("_seq"))
        same = F.col("run_id").eqNullSafe(F.col("_run_id")) & F.col("seq").eqNullSafe(F.col("_seq"))
        new = new.join(earlier, same, "left_anti")
    path = f"{table}/batch={int(batch_id)}"
    # ranges of runs keep the files few, also if one folder's rows need many tasks
    placed, place = new.withColumn("part", part()), ("part", "run_id", "seq")
    if rereadable:
        placed = distinct_by_run(placed, place, tasks=tasks_for(rows), ranges=True)
    else:
        placed = placed.repartitionByRange(*place)
    placed.write.mode("overwrite").partitionBy("part").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query to consume its input, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def latest(spark: SparkSession, table: str, keys, schema: T.StructType | None = None) -> DataFrame:
    """Per key, the row of the highest batch of a batch-folder table."""
    try:
        df = spark.read.parquet(table)
    except Exception:
        if schema is None:
            raise
        return spark.createDataFrame([], schema)
    # the newest batch's row per key, by a partial aggregation rather than a sort of every key group
    values = [c for c in df.columns if c not in keys and c != "batch"]
    newest = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_row"))
    return newest.select(*[F.col(c) if c in keys else F.col("_row")[c].alias(c) for c in df.columns if c != "batch"])
