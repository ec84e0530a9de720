"""Discretisation of features and information-based feature selection.

Cut points are learned per feature by a greedy entropy search on a stride sample of the sorted
values, all 19 features at once. The sample is reduced once to prefix class counts per distinct
value; each round then scores every candidate split from differences of those counts, in one
scan and a per-feature minimum, rather than rescanning the sample per candidate. Only the chosen
cuts (at most ``n_bins_max - 1`` per feature) travel to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlens.operators.ordered import positions, running_totals

# Scores are compared after rounding, so floating-point noise does not decide mathematical ties.
TIE_DECIMALS = 12


def long_values(df: DataFrame, features, keys=("run_id", "seq"), label: str = "label") -> DataFrame:
    """(keys, label, feature, value) with one row per input row and feature."""
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
    return df.select(*keys, label, F.inline(pairs))


def fitting_values(df: DataFrame, features, label: str = "label", keys=("run_id", "seq")) -> DataFrame:
    """Values used to fit cuts: rows with a label and a finite value."""
    lv = long_values(df, features, keys, label)
    return lv.filter(F.col(label).isNotNull() & F.col("value").isNotNull() & ~F.isnan("value"))


def stride_sample(values: DataFrame, stride: int = 10) -> DataFrame:
    """Rows at positions 0, s, 2s, ... of each feature's values sorted by (value, run_id, seq)."""
    numbered = positions(values, ["feature"], ["value", "run_id", "seq"], "pos")
    return numbered.filter(F.col("pos") % F.lit(stride) == 0).drop("pos")


def stride_samples_without(values: DataFrame, parts: int, part: str, stride: int = 10) -> DataFrame:
    """For each k from 1 to ``parts``, the :func:`stride_sample` of the values whose ``part`` is not k, as feature ``k/<feature>``.

    The values are sorted once: a row's position without part k is its position among all rows less
    the number of rows of part k before it.
    """
    upto = {f"_n{k}": (F.col(part) == k).cast("long") for k in range(1, parts + 1)}
    placed = running_totals(values, ["feature"], ["value", "run_id", "seq"], upto)
    everything = sum((F.col(n) for n in upto), F.lit(0))
    taken = [F.when((F.col(part) != k) & ((everything - F.col(n) - 1) % stride == 0), F.lit(k)) for k, n in enumerate(upto, 1)]
    sampled = placed.withColumn("_without", F.explode(F.array_compact(F.array(*taken))))
    return sampled.withColumn("feature", F.concat_ws("/", "_without", "feature")).drop("_without", part, *upto)


def split_candidates(sample: DataFrame) -> DataFrame:
    """Midpoints of adjacent distinct sampled values per feature: (feature, below, cut)."""
    distinct = sample.select("feature", "value").distinct()
    numbered = positions(distinct, ["feature"], ["value"], "vpos")
    lo = numbered.select("feature", F.col("value").alias("below"), F.col("vpos"))
    hi = numbered.select("feature", F.col("value").alias("above"), (F.col("vpos") - 1).alias("vpos"))
    return lo.join(hi, ["feature", "vpos"]).select(
        "feature", "below", ((F.col("below") + F.col("above")) / F.lit(2.0)).alias("cut")
    )


def cuts_map(cuts: dict[str, list[float]]) -> Column:
    """Literal map feature -> sorted cut array (empty features are left out)."""
    items = [x for f, cs in sorted(cuts.items()) if cs for x in (F.lit(f), F.array(*[F.lit(float(c)) for c in sorted(cs)]))]
    if not items:
        return F.create_map().cast("map<string,array<double>>")
    return F.create_map(*items)


def bin_of(value: Column, cut_array: Column) -> Column:
    """1 + number of cuts <= value (a value equal to a cut goes up)."""
    return F.lit(1) + F.size(F.filter(cut_array, lambda c: c <= value))


def _feature_cuts(feature: Column, cmap: Column) -> Column:
    return F.coalesce(cmap[feature], F.array().cast("array<double>"))


def entropy_cuts(
    train: DataFrame,
    features,
    n_bins_max: int = 5,
    stride: int = 10,
    label: str = "label",
) -> dict[str, list[float]]:
    """Greedy cut search per feature on the stride sample; returns cuts in the order chosen.

    Each round adds, per feature, the candidate whose split gives the lowest weighted label
    entropy over the sample (ties to the lowest cut); rounds go on even without a gain and stop at
    ``n_bins_max - 1`` cuts or when candidates run out.

    The sample is reduced once to prefix class counts: for every distinct sampled value of a
    feature, the array (over the sorted classes) of sample rows with a value up to it. Every
    candidate carries the array of the value just below it, so the class counts of any bin, and
    of both halves a candidate would split it into, are differences of arrays. A round is then
    one scan of the persisted candidates and a per-feature minimum; only the chosen cuts, with
    their arrays, travel to the driver.
    """
    return value_cuts(fitting_values(train, features, label), features, n_bins_max, stride, label)


def value_cuts(
    values: DataFrame, features, n_bins_max: int = 5, stride: int = 10, label: str = "label"
) -> dict[str, list[float]]:
    """:func:`entropy_cuts` for the rows of :func:`fitting_values`; ``feature`` may be any key of a series of values."""
    return sample_cuts(stride_sample(values, stride), features, n_bins_max, label)


def sample_cuts(sample: DataFrame, features, n_bins_max: int = 5, label: str = "label") -> dict[str, list[float]]:
    """:func:`value_cuts` for values that are sampled already."""
    sample = sample.persist(StorageLevel.MEMORY_AND_DISK)
    classes = sorted(r[0] for r in sample.select(label).distinct().collect())
    if not classes:  # nothing to learn from: every feature stays in one bin
        sample.unpersist()
        return {f: [] for f in features}
    candidates = None
    try:
        candidates, totals = _prefix_candidates(sample, classes, label)
        candidates = candidates.persist(StorageLevel.MEMORY_AND_DISK)
        chosen: dict[str, list[tuple[float, list[float]]]] = {f: [] for f in features}
        for _ in range(max(0, n_bins_max - 1)):
            picks = _best_cuts(candidates, chosen, totals)
            if not picks:
                break
            for f, (c, cum) in picks.items():
                chosen[f].append((c, cum))
    finally:
        if candidates is not None:
            candidates.unpersist()
        sample.unpersist()
    return {f: [c for c, _ in cs] for f, cs in chosen.items()}


def _prefix_candidates(sample: DataFrame, classes: list[str], label: str):
    """(candidates, totals): candidates (feature, cut, cum) with ``cum`` the prefix class counts
    at the value below the cut; totals maps each feature to its whole-sample class counts."""
    k = len(classes)
    per_value = sample.groupBy("feature", "value").agg(
        *[F.count_if(F.col(label) == F.lit(c)).cast("double").alias(f"_m{i}") for i, c in enumerate(classes)]
    )
    sums = {f"_c{i}": F.col(f"_m{i}") for i in range(k)}
    sums["_vpos"] = F.lit(1).cast("long")
    cum = running_totals(per_value, ["feature"], ["value"], sums).select(
        "feature", "value", "_vpos", F.array(*[F.col(f"_c{i}") for i in range(k)]).alias("cum")
    )
    lo = cum.select("feature", F.col("value").alias("below"), "_vpos", "cum")
    hi = cum.select("feature", F.col("value").alias("above"), (F.col("_vpos") - 1).alias("_vpos"))
    candidates = lo.join(hi, ["feature", "_vpos"]).select(
        "feature", ((F.col("below") + F.col("above")) / F.lit(2.0)).alias("cut"), "cum"
    )
    totals_rows = per_value.groupBy("feature").agg(*[F.sum(f"_m{i}").alias(f"_t{i}") for i in range(k)]).collect()
    totals = {r["feature"]: [float(r[f"_t{i}"]) for i in range(k)] for r in totals_rows}
    return candidates, totals


def _cost(counts: np.ndarray) -> np.ndarray:
    """n log2 n - sum of n_c log2 n_c for each row of class counts: the entropy cost of one bin, in bits x rows."""

    def xlog2x(n: np.ndarray) -> np.ndarray:
        return n * np.log2(np.maximum(n, 1.0))  # whole numbers, so only 0 is below 1

    return xlog2x(counts.sum(axis=1)) - xlog2x(counts).sum(axis=1)


def _scored_cuts(
    candidates: DataFrame, chosen: dict[str, list[tuple[float, list[float]]]], totals: dict[str, list[float]]
) -> DataFrame:
    """(feature, h, cut, cum): of each batch of candidates, the best not yet chosen one of every feature.

    ``h`` is the weighted entropy after adding the cut. A task is given the present bins of every feature:
    their cuts, the prefix counts at their edges, and what each bin costs.
    """
    bins = {}
    for f, total in totals.items():
        own = sorted(chosen.get(f, []))
        edges = np.array([[0.0] * len(total), *[cum for _, cum in own], total])
        bins[f] = np.array([c for c, _ in own]), edges, _cost(np.diff(edges, axis=0))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = batch.column("feature").dictionary_encode()
            codes, cuts = features.indices.to_numpy(), batch.column("cut").to_numpy()
            cums = batch.column("cum").flatten().to_numpy().reshape(len(cuts), -1)
            found = []
            for code, f in enumerate(features.dictionary.to_pylist()):
                known, edges, costs = bins[f]
                rows = np.flatnonzero(codes == code)
                place = np.searchsorted(known, cuts[rows])
                free = place == np.searchsorted(known, cuts[rows], side="right")
                rows, place = rows[free], place[free]
                if not len(rows):
                    continue
                halves = _cost(cums[rows] - edges[place]) + _cost(edges[place + 1] - cums[rows])
                h = np.round((costs.sum() - costs[place] + halves) / edges[-1].sum(), TIE_DECIMALS)
                first = np.lexsort((cums[rows].sum(axis=1), cuts[rows], h))[0]
                found.append({"feature": f, "h": h[first], "cut": cuts[rows[first]], "cum": cums[rows[first]]})
            yield pa.RecordBatch.from_pylist(found, schema)

    schema = pa.schema({"feature": pa.string(), "h": pa.float64(), "cut": pa.float64(), "cum": pa.list_(pa.float64())})
    return candidates.select("feature", "cut", "cum").mapInArrow(best, "feature string, h double, cut double, cum array<double>")


def _best_cuts(
    candidates: DataFrame, chosen: dict[str, list[tuple[float, list[float]]]], totals: dict[str, list[float]]
) -> dict[str, tuple[float, list[float]]]:
    """Per feature, the not yet chosen candidate with the lowest weighted entropy after adding it."""
    best = _scored_cuts(candidates, chosen, totals).groupBy("feature").agg(F.min(F.struct("h", "cut", "cum")).alias("b"))
    return {r["feature"]: (r["b"]["cut"], list(r["b"]["cum"])) for r in best.collect()}


def cuts_frame(spark, cuts: dict[str, list[float]]) -> DataFrame:
    """Chosen cuts as rows (feature, round, cut), rounds numbered from 1."""
    rows = [(f, i + 1, float(c)) for f, cs in cuts.items() for i, c in enumerate(cs)]
    return spark.createDataFrame(rows, "feature string, round int, cut double")


def cut_bin(value: Column, cuts: list[float]) -> Column:
    """1 + cuts <= value; NULL or NaN goes to bin (cuts + 2)."""
    v = value.cast("double")
    # plain comparisons, which Spark compiles, unlike a filtered array
    bin_ = sum(((v >= F.lit(float(c))).cast("int") for c in sorted(cuts)), F.lit(1))
    return F.when(v.isNull() | F.isnan(v), F.lit(len(cuts) + 2)).otherwise(bin_).cast("int")


def bin_by_cuts(df: DataFrame, cuts: dict[str, list[float]], features) -> DataFrame:
    """Replace each feature by its :func:`cut_bin`."""
    return df.withColumns({f: cut_bin(F.col(f), cuts.get(f, [])) for f in features})


def bin_equal_width(df: DataFrame, features, n_bins: int = 5, fit: DataFrame | None = None) -> DataFrame:
    """Replace each feature by its equal-width bin over [min, max] of ``fit`` (default ``df``).

    Bins are numbered from 0; the maximum goes in the last bin; a constant feature gives 0; NULL
    gives NULL. The 2 x 19 range values are the only figures brought to the driver.
    """
    src = df if fit is None else fit
    aggs = []
    for f in features:
        v = F.when(~F.isnan(F.col(f)), F.col(f))
        aggs += [F.min(v).alias(f"lo_{f}"), F.max(v).alias(f"hi_{f}")]
    r = src.agg(*aggs).first()
    exprs = {}
    for f in features:
        lo, hi = r[f"lo_{f}"], r[f"hi_{f}"]
        v = F.col(f).cast("double")
        if lo is None:
            exprs[f] = F.lit(None).cast("int")
            continue
        if hi == lo:
            exprs[f] = F.when(v.isNotNull() & ~F.isnan(v), F.lit(0)).cast("int")
            continue
        width = (hi - lo) / n_bins
        raw = F.floor((v - F.lit(lo)) / F.lit(width))
        clamped = F.least(F.greatest(raw, F.lit(0)), F.lit(n_bins - 1))
        exprs[f] = F.when(v.isNotNull() & ~F.isnan(v), clamped).cast("int")
    return df.withColumns(exprs)


def label_entropy(df: DataFrame, label: str = "label", by=()) -> DataFrame:
    """Shannon entropy in bits of the non-NULL labels (per ``by`` group)."""
    counts = df.filter(F.col(label).isNotNull()).groupBy(*by, label).agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy(*by).agg(
        (F.log2(F.sum("n")) - F.sum(F.col("n") * F.log2("n")) / F.sum("n")).alias("entropy")
    ).withColumn("entropy", F.greatest(F.col("entropy"), F.lit(0.0)))


def split_entropy(df: DataFrame, cuts: dict[str, list[float]], features, label: str = "label") -> DataFrame:
    """Size-weighted label entropy (bits) inside the bins made by each feature's cuts.

    Rows with a NULL label or value are left out; repeated cut values act once.
    """
    lv = fitting_values(df, features, label)
    binned = lv.withColumn("bin", bin_of(F.col("value"), _feature_cuts(F.col("feature"), cuts_map({f: sorted(set(c)) for f, c in cuts.items()}))))
    counts = binned.groupBy("feature", "bin", label).agg(F.count(F.lit(1)).cast("double").alias("n"))
    per_bin = counts.groupBy("feature", "bin").agg(
        F.sum("n").alias("nb"), F.sum(F.col("n") * F.log2("n")).alias("s")
    )
    return per_bin.groupBy("feature").agg(
        (F.sum(F.col("nb") * F.log2("nb") - F.col("s")) / F.sum("nb")).alias("weighted_entropy")
    )


def feature_mutual_info(binned: DataFrame, features, label: str = "label") -> DataFrame:
    """Mutual information in nats between each binned feature and the label (NULL bin is a value)."""
    return bin_mutual_info(long_bins(binned, features, label=label), label)


def long_bins(binned: DataFrame, features, name=str, label: str = "label") -> DataFrame:
    """(label, feature, bin) of the labelled rows, one for each feature, which ``name`` may rename."""
    pairs = F.array(*[F.struct(F.lit(name(f)).alias("feature"), F.col(f).cast("int").alias("bin")) for f in features])
    return binned.filter(F.col(label).isNotNull()).select(label, F.inline(pairs))


def bin_mutual_info(rows: DataFrame, label: str = "label") -> DataFrame:
    """:func:`feature_mutual_info` for rows of :func:`long_bins`."""
    joint = rows.groupBy("feature", "bin", label).agg(F.count(F.lit(1)).cast("double").alias("n_bc"))
    return _mutual_info(joint, ["feature"], "bin", label, "n_bc").withColumnRenamed("mi_value", "mi")


def _mutual_info(joint: DataFrame, groups, a: str, b: str, n: str) -> DataFrame:
    """MI (nats) from a joint count table, per ``groups``: sum p_ab ln(p_ab / (p_a p_b))."""
    n_a = joint.groupBy(*groups, a).agg(F.sum(n).alias("n_a"))
    n_b = joint.groupBy(*groups, b).agg(F.sum(n).alias("n_b"))
    tot = joint.groupBy(*groups).agg(F.sum(n).alias("n_t"))
    j = joint.join(n_a, [*groups, a], "left").join(n_b, [*groups, b], "left").join(tot, list(groups))
    term = (F.col(n) / F.col("n_t")) * F.log(F.col(n) * F.col("n_t") / (F.col("n_a") * F.col("n_b")))
    return j.groupBy(*groups).agg(F.sum(F.when(F.col(n) > 0, term).otherwise(F.lit(0.0))).alias("mi_value"))


def top_features(mi: DataFrame, k: int) -> list[tuple[str, float]]:
    """The k best (feature, mi), mi descending then name; a list of at most 19 pairs."""
    rows = mi.orderBy(F.desc(F.round("mi", TIE_DECIMALS)), F.asc("feature")).limit(k).collect()
    return [(r["feature"], r["mi"]) for r in rows]
