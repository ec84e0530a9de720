"""Tell real secrets from look-alikes with a random forest.

Long strings of letters and digits are candidates, and so are all values assigned to a name: keys and
passwords, but also hashes, identifiers and plain junk. The forest decides by the candidate's length, how often it changes between kinds of
characters, how much of it everyday words cover, where the document comes from, and the words
beside it. It learns from findings that were labelled true or false.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SIGN = "A-Za-z0-9/+_-"
#: Equals signs that pad a key at its end, unlike those that assign a value.
_PADDING = rf"(?:={{1,2}}(?![={_SIGN}]))?+"
_OTHER = r"\s\"'`<>&,;=:"
#: An assigned value of 4 signs or more, with the blanks and quotes before it, but no web address.
_ASSIGNED = rf"(?<=[=:])>?+[\x20\t]{{0,3}}+[\"'`]{{0,3}}+(?!//|[A-Za-z][A-Za-z0-9+.-]*+://)[^{_OTHER}]{{3,}}[^{_OTHER}.?)]{_PADDING}"
#: Anywhere else 16 signs or more, a digit among them. Possessive repeats keep long runs linear.
_LONG = rf"(?<![{_SIGN}])(?=[A-Za-z/+_-]*+[0-9])[{_SIGN}]{{16,}}+{_PADDING}"
_CANDIDATE = f"{_ASSIGNED}|{_LONG}"
#: The word before a candidate with what joins them, and the word after it.
_BEFORE = r"([\p{L}_]{1,30})[0-9]{0,3}([^\p{L}0-9\n]{1,5})$"
_AFTER = r"^[^\p{L}0-9\n]{0,5}(\p{L}{1,30})"
_MEASURES = ["length", "changes", "digits", "upper", "coverage", "path_depth", "assigned"]
_NEIGHBOURS = ["before", "after", "path_end"]


def candidates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", path: str | None = None) -> DataFrame:
    """(doc_id, secret, number, and what the forest looks at) of every candidate in every text.

    ``number`` counts a document's candidates from 0. ``path`` names a column with the document's path
    or origin. Null and empty texts have no candidates; repeated rows give repeated candidates.
    """
    whole = F.col(text).cast("string")
    origin = F.coalesce(F.lower(F.col(path).cast("string")), F.lit("")) if path else F.lit("")

    def beside(gaps: Column) -> Column:
        """Each candidate with the ends of the texts between it and its neighbours."""
        near = lambda m, i: F.struct(
            m.alias("match"), F.right(F.get(gaps, i), F.lit(40)).alias("left"), F.left(F.get(gaps, i + 1), F.lit(40)).alias("right")
        )
        return F.transform(F.regexp_extract_all(whole, F.lit(_CANDIDATE), F.lit(0)), near)

    # the texts between the candidates go in as an array's element, so that they are cut only once
    each = F.element_at(F.transform(F.array(F.split(whole, _CANDIDATE, -1)), beside), 1)
    found = docs.where(whole.rlike("[0-9=:]")).select(F.col(doc_id).alias("doc_id"), origin.alias("path"), F.posexplode(each).alias("number", "at"))
    return found.select(
        "doc_id",
        "path",
        "number",
        F.regexp_replace("at.match", r"^[>\x20\t\"'`]+", "").alias("secret"),
        F.lower(F.regexp_extract("at.left", _BEFORE, 1)).alias("before"),
        F.regexp_extract("at.left", _BEFORE, 2).alias("joint"),
        F.lower(F.regexp_extract("at.right", _AFTER, 1)).alias("after"),
    )


def described(found: DataFrame, words: list[str]) -> DataFrame:
    """Add the forest's features; ``words`` are everyday words of at least three letters."""
    secret = F.col("secret")
    length = F.length(secret)
    left = lambda pattern: F.length(F.regexp_replace(secret, pattern, ""))
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(secret, "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "0")
    everyday = "(?i)" + "|".join(sorted(words, key=len, reverse=True)) if words else "(?!)"
    return found.select(
        "*",
        length.cast("double").alias("length"),
        (F.length(kinds) / length).alias("changes"),
        (1 - left("[0-9]") / length).alias("digits"),
        (1 - left("[A-Z]") / length).alias("upper"),
        (1 - left(everyday) / length).alias("coverage"),
        F.size(F.split("path", "/")).cast("double").alias("path_depth"),
        F.col("joint").rlike("[=:]").cast("double").alias("assigned"),
        F.regexp_extract("path", r"([a-z]*)[^a-z]*$", 1).alias("path_end"),
    )


def everyday_words(docs: DataFrame, text: str = "text", n: int = 300) -> list[str]:
    """The ``n`` words of at least three letters that most documents have."""
    words = F.array_distinct(F.split(F.lower(F.col(text).cast("string")), "[^a-z]+"))
    counted = docs.select(F.explode(words).alias("word")).where(F.length("word").between(3, 12)).groupBy("word").count()
    return [r.word for r in counted.orderBy(F.desc("count"), "word").limit(n).collect()]


def train(findings: DataFrame, words: list[str], trees: int = 40, depth: int = 8, max_rows: int = 50_000) -> PipelineModel | float:
    """Learn from ``findings``: candidates with a 0/1 ``label``, of which at most ``max_rows`` are used.

    Findings of one kind give no forest, but the score that every candidate then has: that kind's label, or
    0.5 if there are no findings at all. Other labels, null among them, are left out.
    """
    findings = findings.where("label in (0, 1)")
    kinds = [float(r.label) for r in findings.select("label").distinct().collect()]
    if len(kinds) < 2:
        return kinds[0] if kinds else 0.5
    rows = described(findings.orderBy(F.xxhash64("secret", "doc_id", "number")).limit(max_rows), words)
    stages = [
        FeatureHasher(inputCols=_NEIGHBOURS, outputCol="neighbours", numFeatures=256),
        VectorAssembler(inputCols=[*_MEASURES, "neighbours"], outputCol="features", handleInvalid="keep"),
        RandomForestClassifier(labelCol="label", numTrees=trees, maxDepth=depth, seed=7),
    ]
    return Pipeline(stages=stages).fit(rows.withColumn("label", F.col("label").cast("double")))


def judge(found: DataFrame, model: PipelineModel | float, words: list[str]) -> DataFrame:
    """Each candidate with the probability that it is a real secret; ``model`` is what :func:`train` gave."""
    if isinstance(model, float):
        return found.select("doc_id", "number", "secret", F.lit(model).alias("score"))
    return model.transform(described(found, words)).select(
        "doc_id", "number", "secret", vector_to_array("probability")[1].alias("score")
    )


def hidden(secret: Column) -> Column:
    """A secret as it may be shown in reports: its length, and the first four signs if it has 16 or more."""
    shown = F.when(F.length(secret) >= 16, F.substring(secret, 1, 4)).otherwise("")
    return F.concat(shown, F.lit("...("), F.length(secret).cast("string"), F.lit(")"))
