"""The corpus operators applied to the tables of a data folder, with production parameters.

Each job takes ``(spark, data_dir)``, reads whole tables and returns one row per document, unless it
says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlens.llm import (
    copies,
    credentials,
    decontaminate,
    language,
    licenses,
    mixing,
    near_duplicates,
    privacy,
    quality,
    toxicity,
    wordpiece,
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    in_fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold
    return F.coalesce(in_fold, F.lit(False))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of personal data in each document, with the terms that disclose it."""
    found = privacy.find_private(table(spark, data_dir, "documents"), keep=["doc_id"])
    names = F.array(*(F.lit(kind) for kind in privacy.KINDS))

    def listed(spans: Column) -> Column:
        one = F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"]))
        return F.array_join(one, ",")

    def count(kind: str) -> Column:
        own = F.filter("private", lambda s: s["kind"] == privacy.KINDS.index(kind))
        return F.size(own).cast("long").alias(f"n_{kind}")

    base = F.filter("private", lambda s: s["kind"] != privacy.KINDS.index(privacy.TERM))
    return found.select(
        "doc_id",
        *(count(kind) for kind in privacy.KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("private")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is toxic, and whether it is held out from learning."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    weights = toxicity.train(docs, table(spark, data_dir, "labels").where(~held_out(5, 0)))
    scored = toxicity.score(docs, weights, into="score")
    return scored.select("doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The size of each document's set of 5-word shingles and the near-duplicate component it belongs to."""
    classes = near_duplicates.near_duplicate_classes(table(spark, data_dir, "documents"))
    return classes.select("doc_id", "n_shingles", "component_id")


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in a 10-word passage of a benchmark item, and whose."""
    docs, items = table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    found = decontaminate.find_passages(docs.select("doc_id", "text"), items)
    n_hit = F.aggregate("found.hits", F.lit(0).cast("long"), lambda n, hit: n + hit["end"] - hit["start"])
    return found.select(
        "doc_id",
        F.col("found.n_words").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("found.items"), ","), 256).alias("items_sha256"),
        (F.size("found.hits") > 0).alias("contaminated"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays for each document's text: the one with the largest id."""
    return copies.find_copies(table(spark, data_dir, "documents")).withColumnRenamed("digest", "text_sha256")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus mixed so that small sources weigh more than their size: one row per copy, in random order."""
    docs = table(spark, data_dir, "documents")
    return mixing.mix(docs, mixing.tempered_targets(docs))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of each document, whether it fails the fixed limits, and whether it is kept."""
    return quality.quality_verdicts(table(spark, data_dir, "documents"), keep=["doc_id"]).select("doc_id", "quality.*")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, from models that learn outside the held-out quarter."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    found = language.identify(docs.select("doc_id", "text"), language.train(docs.where(~held_out(4, 2))), into="found")
    return found.select("doc_id", held_out(4, 2).alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")


def token_counts(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Words and greedy word pieces of each document.

    ``vocabulary`` is a tokenizer file; by default ``word_bpe_49k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    pieces = wordpiece.load_vocabulary(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return wordpiece.count_tokens(docs, pieces).select("doc_id", "tokens.*")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document names, and the licence sentences that it holds."""
    return licenses.find_licenses(table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "licenses.*")


def secret_report(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Real secrets in ``docs``, judged by a forest that learns from labelled ``findings``: one row per secret, not shown in full."""
    words = credentials.everyday_words(docs)
    judged = credentials.judge(credentials.candidates(docs, path="source"), credentials.train(findings, words), words)
    return judged.where("score >= 0.5").select("doc_id", "number", credentials.hidden(F.col("secret")).alias("secret"), "score")
