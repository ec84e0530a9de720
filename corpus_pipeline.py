"""Turn the raw documents of a data folder into a training corpus.

Documents that are toxic, near copies of another or contaminated by a benchmark leave; personal data
is replaced in the rest; then the sources are mixed to their target weights. Every stage reads what
the one before it wrote, so a lost executor never sends the work back by more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlens.llm import decontaminate, mixing, near_duplicates, privacy, toxicity
from faultlens.llm.jobs import table
from faultlens.llm.tables import written


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Score every document with weights learned from the labelled ones, and drop what is likelier toxic than not."""
    return toxicity.without_toxic(docs, toxicity.train(docs, table(spark, data_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontaminate.without_contaminated(docs, table(spark, data_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data, and terms that would disclose it, by their kind."""
    return privacy.sanitized(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents so that small sources weigh more than their size, and shuffle the copies."""
    return mixing.mix(docs, mixing.tempered_targets(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"pipeline_{name}")
    return docs
