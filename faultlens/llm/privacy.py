"""Find personal data, and the terms around it that would give it away.

Emails, IP addresses, card numbers and phone numbers are found by pattern. Removing them alone may
not protect anyone: if a rare term stands next to one person's address again and again, the term
identifies the person too. How much a term t discloses about a protected value c is their pointwise
mutual information over the whole corpus, relative to the information of c itself:

    disclosure = log(N * n(c, t) / (n(c) * n(t))) / log(N / n(c))

N and n count distinct texts. The score is 1 if t occurs only where c does, and 0 if t says nothing
about c. Terms above a threshold are reported, and redacted, wherever they stand, since they disclose
the value without it too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlens.llm.tables import free_name, written

EMAIL, IP, CARD, PHONE, TERM = "email", "ip", "card", "phone", "term"
KINDS = (EMAIL, IP, CARD, PHONE, TERM)

# A look-behind lets a match begin only where a run of its characters does, or where the match
# before it ended; possessive repeats never go back. So long runs of letters or digits take linear time.
_PATTERNS = {
    EMAIL: r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    IP: r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    CARD: r"[0-9](?:[\x20-]?[0-9])++",
    PHONE: r"\+[0-9][\x20().0-9-]+[0-9]",
}
_NEEDS = {EMAIL: "@", IP: r"[0-9]\.[0-9]", CARD: r"[0-9][\x20-]?[0-9]", PHONE: r"\+[0-9]"}
_BYTE = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]?)?"
_WORD = r"(?<=[^\p{L}\p{N}])\p{L}{3,}+(?=[^\p{L}\p{N}])"


def _matches(text: Column, pattern: str) -> Column:
    """array<struct<start, end, value>> of a pattern's matches, in code points.

    Splitting at the pattern gives the stretches between the matches; their lengths and those of the
    matches add up to the positions.
    """
    pieces = F.zip_with(
        F.split(text, pattern, -1),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")),
    )
    none = F.array().cast("array<struct<start: int, end: int, value: string>>")

    def place(done: Column, piece: Column) -> Column:
        start = done["at"] + piece["gap"]
        end = start + F.coalesce(F.length(piece["value"]), F.lit(0))
        match = F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["found"], F.array(match)).alias("found"))

    start = F.struct(F.lit(0).alias("at"), none.alias("found"))
    placed = F.aggregate(pieces, start, place, lambda done: done["found"])
    return F.filter(placed, lambda match: match["value"].isNotNull())


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the digits pass the check-sum of card numbers."""

    def worth(digit: Column, i: Column) -> Column:
        d = digit.cast("int") * (1 + i % 2)
        return F.when(d > 9, d - 9).otherwise(d)

    values = F.transform(F.split(F.reverse(digits), "(?<=.)(?=.)"), worth)
    return F.aggregate(values, F.lit(0), lambda total, d: total + d) % 10 == 0


_VALID = {
    EMAIL: lambda value: F.lit(True),
    IP: lambda value: value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
    CARD: lambda value: F.length(_digits(value)).between(13, 19) & _luhn(_digits(value)),
    PHONE: lambda value: F.length(_digits(value)).between(9, 15),
}


def personal_spans(text: Column) -> Column:
    """array<struct<kind, start, end, value>> of the values found by pattern, by kind, then start; kind is an index of KINDS."""

    def of(kind: str) -> Column:
        found = F.filter(_matches(text, _PATTERNS[kind]), lambda match: _VALID[kind](match["value"]))
        found = F.transform(found, lambda m: F.struct(F.lit(KINDS.index(kind)).alias("kind"), m["start"], m["end"], m["value"]))
        none = F.array().cast("array<struct<kind: int, start: int, end: int, value: string>>")
        return F.when(text.rlike(_NEEDS[kind]), found).otherwise(none)

    return F.concat(*(of(kind) for kind in KINDS[:-1]))


def _disclosing(near: DataFrame, docs: DataFrame, text: str, min_contexts: int, threshold: float) -> DataFrame:
    """The distinct terms that disclose a value, from all places where values were found."""
    # all numbers are of distinct texts, so that copies neither hide a term nor make it look telling
    copy = F.xxhash64(F.col(text).cast("string")).alias("copy")
    contexts = near.groupBy("value").agg(F.count_distinct("copy").alias("n_value"))
    seen = near.select("copy", "value", "context", F.explode(F.array_distinct("terms.value")).alias("term"))
    together = seen.groupBy("value", "term").agg(F.count_distinct("copy").alias("n_both"), F.count_distinct("context").alias("n_contexts"))
    together = together.where(F.col("n_contexts") >= min_contexts)
    n = docs.where(F.col(text).isNotNull()).agg(F.count_distinct(copy)).first()[0]

    def disclosed(n_term: str) -> Column:
        return F.log(n * F.col("n_both") / (F.col("n_value") * F.col(n_term))) / F.log(n / F.col("n_value")) >= threshold

    # a term is in at least as many texts as have it near some value; that alone rules common words out
    at_least = seen.groupBy("term").agg(F.count_distinct("copy").alias("n_near"))
    pairs = together.join(contexts, "value").where(F.col("n_value") < n).join(at_least, "term").where(disclosed("n_near"))
    pairs = written(pairs, "terms")
    words = F.array_distinct(F.split(F.lower(F.col(text).cast("string")), r"[^\p{L}]+"))

    def spread(pairs: DataFrame, docs: DataFrame) -> DataFrame:
        """(term, n_term): in how many of the texts each term stands."""
        held = docs.select(copy, F.explode(words).alias("term")).join(pairs.select("term").distinct(), "term")
        return held.groupBy("term").agg(F.count_distinct("copy").alias("n_term"))

    # so does a term's number in a sixteenth of the texts, before the others are searched for what is left
    some = spread(pairs, docs.where(F.pmod(copy, F.lit(16)) == 0))
    pairs = written(pairs.join(some, "term", "left").where(F.col("n_term").isNull() | disclosed("n_term")).drop("n_term"), "rare_terms")
    spread = spread(pairs, docs)
    return pairs.join(spread, "term").where(disclosed("n_term")).select("term").distinct()


def find_private(
    docs: DataFrame,
    text: str = "text",
    keep: list[str] | None = None,
    reach: int = 60,
    min_contexts: int = 3,
    threshold: float = 0.8,
    into: str = "private",
) -> DataFrame:
    """The columns ``keep`` of ``docs`` (default: all) with ``into``: array<struct<kind, start, end>>.

    ``kind`` is an index of KINDS; positions are code points, the end exclusive. Spans come by kind,
    then start; those of different kinds may overlap. Terms are words of at least three letters that
    stand within ``reach`` characters of a value in ``min_contexts`` different surroundings or more,
    so copies of one text prove nothing; every occurrence in any text has a span. Null and empty texts
    have no spans. Repeated rows each get their own result; other columns may have any names, and
    ``into`` gains underscores if its name is taken.
    """
    keep = docs.columns if keep is None else keep
    into, key, spans, around, body, holder, held = (
        free_name(docs, c) for c in (into, "row_key", "found_spans", "around", "whole_text", "holder_key", "held_terms")
    )
    whole = F.col(text).cast("string")
    # words need a sign on both sides, so that those cut by the reach don't count; the text's own edges do
    padded = lambda text: F.concat(F.lit(" "), text, F.lit(" "))

    def surroundings(span: Column) -> Column:
        start = F.greatest(span["start"] - reach, F.lit(-1))
        context = F.substring(padded(whole), start + 2, span["end"] - start + reach)
        return F.struct(start.alias("start"), context.alias("context"))

    found = docs.withColumn(spans, F.coalesce(personal_spans(whole), F.array()))
    found = found.withColumn(around, F.transform(spans, surroundings)).withColumn(key, F.monotonically_increasing_id())
    own_text = [] if text in keep else [whole.alias(body)]
    found = written(found.select(*keep, *own_text, key, spans, around), "private")
    whole = F.col(body) if own_text else whole

    each = found.where(F.size(spans) > 0).select(
        F.xxhash64(whole).alias("copy"), F.col(spans).alias("spans"), F.explode(F.arrays_zip(F.col(spans).alias("span"), F.col(around).alias("around"))).alias("one")
    )
    each = each.select("copy", "spans", "one.span.value", "one.around.start", "one.around.context")
    terms = F.transform(
        _matches(F.col("context"), _WORD),
        lambda m: F.struct((m["start"] + F.col("start")).alias("start"), (m["end"] + F.col("start")).alias("end"), F.lower(m["value"]).alias("value")),
    )

    def outside(term: Column) -> Column:
        return ~F.exists("spans", lambda span: (span["start"] < term["end"]) & (term["start"] < span["end"]))

    near = each.select("copy", "value", "context", F.filter(terms, outside).alias("terms"))
    # both written, so that Spark knows their sizes when it chooses how to join: they are mostly small
    telling = written(_disclosing(near, docs, text, min_contexts, threshold), "telling")
    words = F.array_distinct(F.split(F.lower(whole), r"[^\p{L}]+"))
    holders = found.select(F.col(key).alias(holder), F.explode(words).alias("term")).join(telling, "term")
    holders = written(holders.groupBy(holder).agg(F.collect_set("term").alias(held)), "holders")

    def apart(term: Column) -> Column:
        return ~F.exists(spans, lambda span: (span["start"] < term["end"] - 1) & (term["start"] - 1 < span["end"]))

    told = F.filter(_matches(padded(whole), _WORD), lambda m: F.array_contains(held, F.lower(m["value"])) & apart(m))
    told = F.transform(told, lambda m: F.struct(F.lit(KINDS.index(TERM)).alias("kind"), (m["start"] - 1).alias("start"), (m["end"] - 1).alias("end")))
    plain = F.transform(spans, lambda s: F.struct(s["kind"], s["start"], s["end"]))
    out = found.join(holders, F.col(key) == F.col(holder), "left")
    return out.select(*keep, F.concat(plain, F.when(F.col(held).isNotNull(), told).otherwise(F.array())).alias(into))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; overlapping spans give way to the first."""
    labels = F.array(*(F.lit(f"[{kind.upper()}]") for kind in KINDS))

    def step(done: Column, span: Column) -> Column:
        between = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        taken = F.struct(span["end"].alias("at"), F.concat(done["out"], between, F.element_at(labels, span["kind"] + 1)).alias("out"))
        longer = F.struct(F.greatest(done["at"], span["end"]).alias("at"), done["out"].alias("out"))
        return F.when(span["start"] >= done["at"], taken).otherwise(longer)

    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    whole = F.aggregate(
        by_start, start, step, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))
    )
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def sanitized(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with personal data and disclosing terms replaced in the text; nothing else changes."""
    found = find_private(docs, text)
    spans = F.col(found.columns[-1])
    return found.select(*(redact(F.col(c), spans).alias(c) if c == text else c for c in docs.columns))
