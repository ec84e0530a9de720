"""Quality rules: fixed limits first, then robust multivariate outliers by language and source.

Each text gets a vector of statistics. For every language and source, the minimum covariance
determinant estimates where the bulk of the vectors lies: from a robust start, the three quarters of
the documents nearest to the centre give a new centre and covariance, a few times over, so that junk
cannot shift the estimate that it is judged by. Documents whose Mahalanobis distance is beyond all
reason are rejected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlens.llm.tables import free_name, written

_SPACE = " \t\n\x0b\f\r"
#: Each dimension of the vectors with the least standard deviation that an estimate may have, so that a
#: statistic which hardly varies in a source (no symbols at all, say) does not make small values outliers.
DIMENSIONS = {"log_words": 0.5, "word_length": 0.5, "symbols": 0.05, "repeated_lines": 0.1, "repeated_words": 0.1}


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeated_words(words: Column, size: int) -> Column:
    """How many words lie in a ``size``-word window that the text holds twice or more."""
    windows = F.transform(F.sequence(F.lit(1), F.size(words) - (size - 1)), lambda i: F.xxhash64(F.slice(words, i, size)))

    def covered(starts: Column) -> Column:
        step = lambda done, i: F.struct(  # the part of this window beyond the one before
            (i + size).alias("end"), (done["n"] + i + size - F.greatest(i, done["end"])).alias("n")
        )
        return F.aggregate(starts, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), step, lambda done: done["n"])

    def repeated(ordered: Column) -> Column:
        same = lambda i, j: F.coalesce(F.get(ordered, i)["hash"] == F.get(ordered, j)["hash"], F.lit(False))
        starts = F.transform(ordered, lambda w, i: F.when(same(i, i + 1) | ((i > 0) & same(i, F.greatest(i - 1, F.lit(0)))), w["at"]))
        return F.array_sort(F.filter(starts, lambda at: at.isNotNull()))

    def count(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        # most texts repeat nothing and are done after one look at their distinct windows
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), covered(_with(ordered, repeated))).otherwise(0)

    return F.when(F.size(words) >= size, _with(windows, count)).otherwise(0)


def text_statistics(text: Column) -> Column:
    """struct<n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words> of a text, all long.

    Words are stretches without white space and ``word_chars`` their code points; symbols are any of
    ``#*$%&|<>``; a line is a duplicate if it has a word and equals an earlier line; a word repeats if
    it lies in an 8-word window that occurs at least twice, the first occurrence included.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    trimmed = F.btrim(text, F.lit(_SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, rf"[{_SPACE}]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_SPACE)) != "")

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.regexp_replace(text, "[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
            _with(lines, lambda own: F.size(own) - F.size(F.array_distinct(own))).cast("long").alias("n_dup_lines"),
            _repeated_words(words, 8).cast("long").alias("n_repeat_words"),
        )

    return _with(words, counts)


def _vector(s: Callable[[str], Column]) -> dict[str, Column]:
    n = F.greatest(s("n_words"), F.lit(1))
    values = (
        F.log1p(s("n_words")),
        s("word_chars") / n,
        F.sqrt(s("n_symbols") / F.greatest(s("word_chars"), F.lit(1))),
        F.log1p(s("n_dup_lines")) / 4,
        s("n_repeat_words") / n,
    )
    return dict(zip(DIMENSIONS, values, strict=True))


def _distance(names: list[str]) -> Column:
    """Squared Mahalanobis distance of columns x_* from centre m_*, by the Cholesky factor l_i_j of the covariance."""
    parts: list[Column] = []
    for i, x in enumerate(names):
        rest = F.col(f"x_{x}") - F.col(f"m_{x}") - sum((F.col(f"l_{i}_{j}") * parts[j] for j in range(i)), F.lit(0.0))
        parts.append(rest / F.col(f"l_{i}_{i}"))
    return sum((p * p for p in parts), F.lit(0.0))


def _factored(moments: DataFrame, names: list[str]) -> DataFrame:
    """Add the Cholesky factor of the covariances c_i_j, whose variances have at least their least value."""
    out = moments
    for i, x in enumerate(names):
        for j in range(i + 1):
            rest = F.col(f"c_{i}_{j}") - sum((F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)), F.lit(0.0))
            least = DIMENSIONS[x] ** 2
            out = out.withColumn(f"l_{i}_{j}", F.sqrt(F.greatest(rest, F.lit(least))) if i == j else rest / F.col(f"l_{j}_{j}"))
    return out.drop(*(f"c_{i}_{j}" for i in range(len(names)) for j in range(i + 1)))


def _drawn_to_wider(moments: DataFrame, groups: list[str], values: list[str], prior_rows: int) -> DataFrame:
    """``moments`` of groups at every level, each drawn towards the level above.

    A group's own part is (rows / (rows + ``prior_rows``)) squared: among a few rows there is no telling junk
    from the bulk, so they hardly count.
    """
    level = moments.where("n_shared = 0")
    out = level
    for n in range(1, len(groups) + 1):
        above = level.select(*(F.col(g).alias(f"a_{g}") for g in groups[: n - 1]), *(F.col(v).alias(f"a_{v}") for v in values))
        same = [F.col(g).eqNullSafe(F.col(f"a_{g}")) for g in groups[: n - 1]] or F.lit(True)
        own = (F.col("rows") / (F.col("rows") + prior_rows)) ** 2
        drawn = [(own * F.col(v) + (1 - own) * F.col(f"a_{v}")).alias(v) for v in values]
        level = moments.where(F.col("n_shared") == n).join(above, same).select("n_shared", *groups, "rows", *drawn)
        out = out.unionByName(level)
    return out


def outlier_distances(vectors: DataFrame, groups: list[str], part: float = 0.75, rounds: int = 3, prior_rows: int = 100) -> DataFrame:
    """``vectors`` (columns ``groups`` and x_*) with ``distance``: squared Mahalanobis distance within the group.

    The start takes medians as the centre and each dimension's own spread; every round then estimates
    from the ``part`` of the rows that are nearest. Every group's estimate leans on that of all rows which
    share the groups but the last, and so on up to all rows there are: much for a group of a few rows, hardly
    for one of many more than ``prior_rows``. A null group is a group like any other.
    """
    names = list(DIMENSIONS)
    cells = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    values = [*(f"m_{x}" for x in names), *(f"c_{i}_{j}" for i, j in cells)]
    pool = ["n_shared", *groups]
    match = lambda estimates, by: [F.col(f"v.{g}").eqNullSafe(estimates[g]) for g in by]

    def shared(n: int) -> Column:
        own = (F.when(F.lit(i < n), F.col(g)).alias(g) for i, g in enumerate(groups))
        return F.struct(F.lit(n).alias("n_shared"), *own)

    pooled = vectors.select(F.explode(F.array(*(shared(n) for n in range(len(groups) + 1)))).alias("pool"), *(f"x_{x}" for x in names))
    pooled = pooled.select("pool.*", *(f"x_{x}" for x in names))

    def placed(estimates: DataFrame) -> DataFrame:
        joined = pooled.alias("v").join(estimates.alias("e"), match(estimates, pool))
        return joined.select("v.*", *(f"e.{c}" for c in estimates.columns if c not in pool)).withColumn("distance", _distance(names))

    def estimated(moments: DataFrame) -> DataFrame:
        # both tables have a row for each group only, and are written so that Spark knows how small they are
        drawn = _drawn_to_wider(written(moments, "moments"), groups, values, prior_rows)
        return written(_factored(drawn.drop("rows"), names), "estimates")

    middle = [F.percentile_approx(f"x_{x}", F.lit([0.25, 0.5, 0.75]), F.lit(1000)).alias(f"q_{x}") for x in names]
    start = pooled.groupBy(*pool).agg(*middle, F.count("*").alias("rows"))
    spread = {x: (F.col(f"q_{x}")[2] - F.col(f"q_{x}")[0]) / 1.349 for x in names}
    estimates = estimated(
        start.select(
            *pool,
            "rows",
            *(F.col(f"q_{x}")[1].alias(f"m_{x}") for x in names),
            *((spread[names[i]] ** 2 if i == j else F.lit(0.0)).alias(f"c_{i}_{j}") for i, j in cells),
        )
    )
    # the nearest part of a normal sample varies less than the whole: scale its covariance back
    scale = 1 / part
    for _ in range(rounds):
        now = placed(estimates)
        limit = written(now.groupBy(*pool).agg(F.percentile_approx("distance", F.lit(part), F.lit(1000)).alias("limit")), "limits")
        near = now.alias("v").join(limit.alias("e"), match(limit, pool)).where("v.distance <= e.limit").select("v.*")
        moments = near.groupBy(*pool).agg(
            F.count("*").alias("rows"),
            *(F.avg(f"x_{x}").alias(f"m_{x}") for x in names),
            *((scale * F.covar_pop(f"x_{names[i]}", f"x_{names[j]}")).alias(f"c_{i}_{j}") for i, j in cells),
        )
        estimates = estimated(moments)
    own = estimates.where(F.col("n_shared") == len(groups))
    joined = vectors.alias("v").join(own.alias("e"), match(own, groups) or F.lit(True))
    return joined.select(*(f"v.{c}" for c in vectors.columns), _distance(names).alias("distance"))


def quality_verdicts(
    docs: DataFrame,
    text: str = "text",
    groups: tuple[str, ...] = ("lang", "source"),
    keep: list[str] | None = None,
    max_distance: float = 100.0,
) -> DataFrame:
    """The columns ``keep`` of ``docs`` (default: all) with ``quality``: the text's statistics and verdicts.

    ``base_failed``: fewer than 20 words, or over 30 % of the words in repeated windows. ``kept``: neither
    that nor an outlier, whose squared distance within its groups exceeds ``max_distance``. A normal vector
    of five dimensions stays below 20.5 in 99.9 % of cases, but sound texts of a rare kind, such as tables and
    very long documents, lie at 20 to 60: a lower limit drops them too. Texts that failed do not take part in the
    estimates. Null and empty texts have no words and fail.
    """
    keep = docs.columns if keep is None else keep
    into = free_name(docs, "quality")
    own = [F.col(c).alias(f"k_{c}") for c in keep]
    rows = docs.select(*own, *(F.col(g).alias(f"g_{g}") for g in groups), text_statistics(F.col(text)).alias("s"))
    failed = (F.col("s.n_words") < 20) | (100 * F.col("s.n_repeat_words") > 30 * F.col("s.n_words"))
    vector = _vector(lambda name: F.col(f"s.{name}"))
    rows = written(rows.withColumn("base_failed", failed).select("*", *(v.alias(f"x_{k}") for k, v in vector.items())), "quality")
    judged = outlier_distances(rows.where("not base_failed"), [f"g_{g}" for g in groups])
    judged = judged.unionByName(rows.where("base_failed").withColumn("distance", F.lit(None).cast("double")))
    kept = ~F.col("base_failed") & (F.col("distance") <= max_distance)
    return judged.select(
        *(F.col(f"k_{c}").alias(c) for c in keep),
        F.struct("s.*", "base_failed", F.coalesce(kept, F.lit(False)).alias("kept"), "distance").alias(into),
    )
