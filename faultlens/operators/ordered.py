"""Sequence steps in order within groups: neighbours, carried values, running sums and maxima.

:func:`within_groups` is for groups that are small by nature, such as the runs of a telemetry table,
which last a month at most: one window per group.

:func:`along_groups` is for a few groups that each hold a large share of the data (19 features, a
handful of classes). One window per group would put each of them in a single task. Rows are instead
range-partitioned on (group, order) into balanced slices; each slice runs the same window steps
locally, and a table of one row per slice (its first and last row, and what its last group carries
out: running sums, last values, maxima) supplies what the rows at slice boundaries need from earlier
or later slices. Only a slice's first group can continue from an earlier slice and only its last
group into a later one, so that table is bounded by the number of slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultlens.session import collected, tasks_for, written


def running_totals(
    df: DataFrame, groups: list[str], order: list[str], values: dict[str, F.Column], slices: int | None = None
) -> DataFrame:
    """Adds, for every name in ``values``, the inclusive running sum of that expression within
    ``groups`` in ``order``, over balanced slices. ``order`` must make rows unique within a group."""
    if len(groups) == 1:
        return along_groups(df, groups[0], order, running_sum=values, slices=slices)
    staged = df.withColumn("_group", F.struct(*groups))
    return along_groups(staged, "_group", order, running_sum=values, slices=slices).drop("_group")


def positions(df: DataFrame, groups: list[str], order: list[str], name: str = "pos", slices: int | None = None) -> DataFrame:
    """0-based position of each row within its group in ``order`` (unique within a group)."""
    out = running_totals(df, groups, order, {name: F.lit(1).cast("long")}, slices)
    return out.withColumn(name, F.col(name) - F.lit(1))


def within_groups(
    df: DataFrame,
    group: str,
    keys: list[str],
    prev: tuple[str, ...] = (),
    following: tuple[str, ...] = (),
    carry: dict[str, F.Column] | None = None,
    prior_max: dict[str, F.Column] | None = None,
    running_sum: dict[str, F.Column] | None = None,
    edges: bool = False,
) -> DataFrame:
    """Sequence steps within each ``group`` ordered by ``keys`` (ascending, unique within a group).

    Adds ``prev_<c>`` / ``next_<c>`` (the neighbouring row's value, NULL at the group's ends),
    for every ``carry`` name the last non-NULL value of its expression up to and including the row,
    for every ``prior_max`` name the largest value of its expression over the group's earlier rows,
    for every ``running_sum`` name the sum of its expression up to and including the row, and
    with ``edges`` the booleans ``_is_first`` / ``_is_last``. A group must fit one task.
    """
    w = Window.partitionBy(group).orderBy(*keys)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    exprs = {f"prev_{c}": F.lag(c).over(w) for c in prev}
    exprs.update({f"next_{c}": F.lead(c).over(w) for c in following})
    exprs.update({k: F.last(v, ignorenulls=True).over(upto) for k, v in (carry or {}).items()})
    exprs.update({k: F.max(v).over(before) for k, v in (prior_max or {}).items()})
    exprs.update({k: F.sum(v).over(upto) for k, v in (running_sum or {}).items()})
    if edges:
        exprs["_is_first"] = F.lag(F.lit(1)).over(w).isNull()
        exprs["_is_last"] = F.lead(F.lit(1)).over(w).isNull()
    return df.withColumns(exprs)


def slice_ends(rows: DataFrame) -> DataFrame:
    """The first and last row of each group in each slice, among which are those of the slice.

    Finding a slice's ends sorts rows in memory, so the others are left out first.
    """
    return rows.filter(F.col("_lf") | F.col("_ll"))


def along_groups(
    df: DataFrame,
    group: str,
    keys: list[str],
    prev: tuple[str, ...] = (),
    following: tuple[str, ...] = (),
    carry: dict[str, F.Column] | None = None,
    prior_max: dict[str, F.Column] | None = None,
    running_sum: dict[str, F.Column] | None = None,
    edges: bool = False,
    slices: int | None = None,
) -> DataFrame:
    """The columns of :func:`within_groups` for groups of any size, over balanced slices.

    :func:`faultlens.session.tasks_for` gives the number of slices unless ``slices`` does; it counts
    ``df``, so cache rows that are costly to work out. The window after the range exchange needs one hash
    exchange on (slice, group): Spark cannot tell that the slice number is the range partition.
    """
    carry = carry or {}
    prior_max = prior_max or {}
    running_sum = running_sum or {}
    n = slices or tasks_for(df)
    staged = df.withColumns({f"_ev_{k}": v for k, v in carry.items()})
    staged = staged.withColumns({f"_mv_{k}": v for k, v in prior_max.items()})
    staged = staged.withColumns({f"_sv_{k}": v for k, v in running_sum.items()})
    sliced = staged.repartitionByRange(n, *[F.col(c) for c in [group, *keys]]).withColumn("_slice", F.spark_partition_id())
    sliced = sliced.repartition(n, "_slice", group)  # by number, else Spark merges slices until each core has one task
    w = Window.partitionBy("_slice", group).orderBy(*keys)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    local = {f"_lp_{c}": F.lag(c).over(w) for c in prev}
    local.update({f"_ln_{c}": F.lead(c).over(w) for c in following})
    local.update({f"_lc_{k}": F.last(f"_ev_{k}", ignorenulls=True).over(upto) for k in carry})
    local.update({f"_lm_{k}": F.max(f"_mv_{k}").over(before) for k in prior_max})
    local.update({f"_la_{k}": F.max(f"_mv_{k}").over(upto) for k in prior_max})
    local.update({f"_ls_{k}": F.sum(f"_sv_{k}").over(upto) for k in running_sum})
    local["_lf"] = F.lag(F.lit(1)).over(w).isNull()
    local["_ll"] = F.lead(F.lit(1)).over(w).isNull()
    # written, so that the summary and the rows it is joined back to see the same slice numbers
    rows = written(sliced.withColumns(local), "slices")

    # one row per non-empty slice: its first row (with what a preceding slice's last row needs as
    # "next") and its last row (with what the following slice needs as "prev" and as carry-in)
    key_fields = [F.col(group).alias("g"), *[F.col(c).alias(f"k{i}") for i, c in enumerate(keys)]]
    first = F.min(F.struct(*key_fields, *[F.col(c).alias(f"n_{c}") for c in following]))
    last = F.max(
        F.struct(
            *key_fields,
            *[F.col(c).alias(f"p_{c}") for c in prev],
            *[F.col(f"_lc_{k}").alias(f"c_{k}") for k in carry],
            *[F.col(f"_la_{k}").alias(f"m_{k}") for k in prior_max],
            *[F.col(f"_ls_{k}").alias(f"s_{k}") for k in running_sum],
        )
    )
    summary = slice_ends(rows).groupBy("_slice").agg(first.alias("_f"), last.alias("_l"))
    order = Window.orderBy("_slice")
    by_last_group = Window.partitionBy(F.col("_l.g")).orderBy("_slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summary = summary.withColumns(
        {
            **{f"_cum_{k}": F.last(F.col(f"_l.c_{k}"), ignorenulls=True).over(by_last_group) for k in carry},
            **{f"_cmx_{k}": F.max(F.col(f"_l.m_{k}")).over(by_last_group) for k in prior_max},
            **{f"_csm_{k}": F.sum(F.col(f"_l.s_{k}")).over(by_last_group) for k in running_sum},
        }
    )
    pl = F.lag("_l").over(order)
    nf = F.lead("_f").over(order)
    same_prev = F.coalesce(pl["g"] == F.col("_f.g"), F.lit(False))
    same_next = F.coalesce(nf["g"] == F.col("_l.g"), F.lit(False))
    fix_cols = {
        "_fg": F.col("_f.g"),
        "_lg": F.col("_l.g"),
        "_fk": F.struct(*[F.col(f"_f.k{i}") for i in range(len(keys))]),
        "_lk": F.struct(*[F.col(f"_l.k{i}") for i in range(len(keys))]),
        "_hp": same_prev,
        "_hn": same_next,
    }
    fix_cols.update({f"_fp_{c}": F.when(same_prev, pl[f"p_{c}"]) for c in prev})
    fix_cols.update({f"_fn_{c}": F.when(same_next, nf[f"n_{c}"]) for c in following})
    fix_cols.update({f"_ci_{k}": F.when(same_prev, F.lag(f"_cum_{k}").over(order)) for k in carry})
    fix_cols.update({f"_mi_{k}": F.when(same_prev, F.lag(f"_cmx_{k}").over(order)) for k in prior_max})
    fix_cols.update({f"_si_{k}": F.when(same_prev, F.lag(f"_csm_{k}").over(order)) for k in running_sum})
    fix = collected(summary.select("_slice", *[v.alias(k) for k, v in fix_cols.items()]))

    joined = rows.join(F.broadcast(fix), "_slice")
    row_key = F.struct(*[F.col(c) for c in keys])
    slice_first = (F.col(group) == F.col("_fg")) & row_key.eqNullSafe(F.col("_fk"))
    slice_last = (F.col(group) == F.col("_lg")) & row_key.eqNullSafe(F.col("_lk"))
    in_first_group = F.col(group) == F.col("_fg")
    out = {f"prev_{c}": F.when(slice_first, F.col(f"_fp_{c}")).otherwise(F.col(f"_lp_{c}")) for c in prev}
    out.update({f"next_{c}": F.when(slice_last, F.col(f"_fn_{c}")).otherwise(F.col(f"_ln_{c}")) for c in following})
    out.update({k: F.coalesce(F.col(f"_lc_{k}"), F.when(in_first_group, F.col(f"_ci_{k}"))) for k in carry})
    out.update(
        {
            k: F.greatest(F.col(f"_lm_{k}"), F.when(in_first_group, F.col(f"_mi_{k}")))
            for k in prior_max
        }
    )
    out.update(
        {
            # a sum over only NULL values stays NULL, as in a window
            k: F.when(
                F.col(f"_ls_{k}").isNotNull() | (in_first_group & F.col(f"_si_{k}").isNotNull()),
                F.coalesce(F.col(f"_ls_{k}"), F.lit(0)) + F.coalesce(F.when(in_first_group, F.col(f"_si_{k}")), F.lit(0)),
            )
            for k in running_sum
        }
    )
    if edges:
        out["_is_first"] = F.col("_lf") & ~(slice_first & F.col("_hp"))
        out["_is_last"] = F.col("_ll") & ~(slice_last & F.col("_hn"))
    result = joined.withColumns(out)
    helper = [c for c in result.columns if c not in df.columns and c not in out]
    return result.drop(*helper)
