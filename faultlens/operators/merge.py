"""Keyed merge of batches into a table, safe against reruns and repeated deliveries.

The table is a folder of batch snapshots (``batch=<id>``), each written with overwrite, so
applying a batch again replaces its own folder instead of adding rows. Reading the table keeps,
per key, the row of the highest batch: a later batch replaces an earlier row with the same key
and new keys are inserted; rows are never deleted. This is merge-on-read, expressed with plain
Parquet writes and a per-key selection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

KEYS = ("run_id", "seq")


def apply_batch(batch: DataFrame, table: str, batch_id: int, keys=KEYS) -> None:
    """Upsert ``batch`` into the table at ``table`` as batch ``batch_id`` (idempotent)."""
    rows = batch.dropDuplicates(list(keys))
    rows.write.mode("overwrite").parquet(f"{table.rstrip('/')}/batch={int(batch_id)}")


def read_merged(spark: SparkSession, table: str, keys=KEYS) -> DataFrame:
    """The merged table: per key, the row of the latest batch."""
    df = spark.read.parquet(table)
    latest = Window.partitionBy(*keys).orderBy(F.desc("batch"))
    return df.withColumn("_r", F.row_number().over(latest)).filter(F.col("_r") == 1).drop("_r", "batch")
