"""Mix sources to target weights by repeating every document a Poisson-distributed number of times.

A source that should make up the share w of the result, but holds the size s, needs its documents
repeated w * total / s times on average. Each document draws its own count: a hash of the document
and a seed gives a uniform number, and the inverted Poisson distribution of that rate turns it into
a count. So documents decide independently of each other, on any machine, and a rerun decides the
same. The copies are then shuffled globally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlens.llm.tables import free_name, written


def uniform(seed: int, *columns: Column) -> Column:
    """A number in (0, 1) that depends on the columns and the seed alone."""
    return (F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(1 << 52)) + 0.5) / float(1 << 52)


def tempered_targets(docs: DataFrame, source: str = "source", text: str = "text", power: float = 0.7) -> DataFrame:
    """(source, weight) that lifts small sources: weights follow the sources' characters to a power below 1."""
    size = F.sum(F.coalesce(F.length(text), F.lit(0)))
    return docs.groupBy(F.col(source).alias("source")).agg(F.pow(size, F.lit(power)).alias("weight"))


def _poisson_steps(rate: Column) -> Column:
    """The Poisson distribution function at 0, 1, 2, ... up to where the rest is below any uniform number's step."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20)
    start = F.struct((-rate).alias("log_p"), F.array(F.exp(-rate)).alias("steps"))
    grown = F.aggregate(
        F.sequence(F.lit(1).cast("long"), last),
        start,
        lambda x, k: F.struct(
            (x["log_p"] + F.log(rate) - F.log(k)).alias("log_p"),
            F.concat(x["steps"], F.array(F.element_at(x["steps"], -1) + F.exp(x["log_p"] + F.log(rate) - F.log(k)))).alias("steps"),
        ),
        lambda x: x["steps"],
    )
    return F.when(rate > 0, grown).otherwise(F.array(F.lit(1.0)))


def repetition_rates(docs: DataFrame, targets: DataFrame, source: str = "source", text: str = "text", volume: float = 1.0) -> DataFrame:
    """(source, rate): the mean repetitions that give each source its target share of ``volume`` times the corpus.

    Sizes are characters. ``targets`` (source, weight) need not sum to 1; a source that it does not
    name, or with a null or negative weight, gets rate 0, and one without text too. A source named
    twice gets the sum of its weights. Null is a source like any other.
    """
    size = docs.groupBy(F.col(source).alias("source")).agg(F.sum(F.coalesce(F.length(text), F.lit(0))).alias("size"))
    wanted = targets.groupBy(F.col("source").alias("wanted")).agg(F.sum(F.greatest("weight", F.lit(0.0))).alias("weight"))
    both = written(size.join(wanted, F.col("source").eqNullSafe(F.col("wanted")), "left").where("size > 0"), "sources")
    total = both.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    # one row joins all
    both = both.join(F.broadcast(total))
    rate = F.lit(volume) * F.col("weight") / F.col("all_weight") * F.col("all_size") / F.col("size")
    return both.select("source", F.coalesce(F.when(F.col("all_weight") > 0, rate), F.lit(0.0)).alias("rate"))


def mix(
    docs: DataFrame,
    targets: DataFrame,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
    volume: float = 1.0,
    seed: int = 17,
) -> DataFrame:
    """``docs`` repeated to the target weights and globally shuffled, with each copy's number from 1 in ``copy``.

    A document's count depends on its id, its text's length and the seed, so repeated rows get equal
    counts. Documents of sources with rate 0 do not appear. ``copy`` gains underscores if the name
    is taken; all other columns stay as they are.
    """
    copy, steps, key = free_name(docs, "copy"), free_name(docs, "steps"), free_name(docs, "shuffle_key")
    rates = repetition_rates(docs, targets, source, text, volume)
    # written, so that Spark knows the table's size when it chooses how to join
    rates = written(rates.select(F.col("source").alias(f"{steps}_of"), _poisson_steps(F.col("rate")).alias(steps)), "rates")
    drawn = uniform(seed, F.col(doc_id), F.length(text))
    # an array of one draw, so that a document is hashed once and not at every step
    passed = F.transform(F.array(drawn), lambda u: F.transform(F.filter(F.col(steps), lambda p: p < u), lambda p, i: i + 1))
    copies = docs.join(rates, F.col(source).eqNullSafe(F.col(f"{steps}_of")))
    copies = copies.withColumn(copy, F.explode(F.flatten(passed))).select(*docs.columns, copy)
    copies = copies.withColumn(key, F.xxhash64(F.lit(seed + 1), F.col(doc_id), F.length(text), copy))
    return copies.repartition(key).sortWithinPartitions(key).drop(key)
