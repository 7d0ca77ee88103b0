"""Distributed statistics helpers: exact quantiles, histograms and scalar attach.

Exact quantiles follow the linear rule: the q-quantile of n sorted values is
the value at position q(n - 1), interpolating between neighbours.

For per-series groups Spark's `percentile` is used directly, since a series
holds at most one value per day. For global or coarse groups (all demand, a
category, a drift period) one group can hold a large share of all rows, so
`exact_quantiles` never buffers a group in one task. It counts rows per
distinct value (combined map-side), sorts the distinct values into ranges of
about equal size, derives each range's row offset from a table with one row
per group and range, and locates the needed ranks with a running count inside
each range (`running_totals`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.joins import BROADCAST_MAX_ROWS, lookup_join
from panelcast.session import stable


def attach(df: DataFrame, stats: DataFrame, on: Sequence[str] = ()) -> DataFrame:
    """Join per-group statistics (one row per group) onto `df`.

    With no keys, `stats` must be a global aggregate (one row by
    construction); it is broadcast without a size check and joined on a
    constant key, so the plan is a broadcast hash join of one row, not a
    cross product. Per-group statistics go through the checked lookup join.
    """
    if on:
        return lookup_join(df, stats, list(on), "left")
    one = F.broadcast(stats.withColumn("_one", F.lit(1)))
    return df.withColumn("_one", F.lit(1)).join(one, ["_one"], "left").drop("_one")


def small(df: DataFrame) -> DataFrame:
    """Keep a small aggregate (value counts, per-group statistics) for reuse within a plan.

    Later steps read it several times; persisting it means the upstream
    pipeline runs once. A lost block is recomputed from lineage.
    """
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def few_groups(df: DataFrame, group_cols: Sequence[str], rows_per_group: int) -> bool:
    """True if tables with `rows_per_group` rows per group of `df` stay under the broadcast bound.

    One count of distinct groups (stopped at the bound) proves the size of
    every per-group table derived from `df`.
    """
    if not group_cols:
        return rows_per_group <= BROADCAST_MAX_ROWS
    limit = BROADCAST_MAX_ROWS // max(1, rows_per_group)
    return df.select(*group_cols).distinct().limit(limit + 1).count() <= limit


def _small_join(df: DataFrame, small_df: DataFrame, on: list[str], broadcast: bool, how: str = "inner") -> DataFrame:
    return df.join(F.broadcast(small_df) if broadcast else small_df, on, how)


def running_totals(df: DataFrame, order_col: str, sum_cols: Sequence[str], group_cols: Sequence[str] = (), small_groups: bool | None = None) -> DataFrame:
    """Inclusive running sums of `sum_cols` in `order_col` order, per group.

    `df` should hold one row per (group, order value), such as value counts.
    Rows are dealt into ranges by group and value, whose bounds come from the
    data, so values in a narrow range still spread over all tasks, and no
    window spans a large group. The ranges are written once: each later step
    must see the same ones. Adds `cum_<col>` columns.
    """
    groups = list(group_cols) or ["_g"]
    src = df if group_cols else df.withColumn("_g", F.lit(0))
    src = stable(src.repartitionByRange(*groups, order_col).withColumn("_range", F.spark_partition_id()))
    if small_groups is None:
        small_groups = few_groups(src, list(group_cols), 2)
    totals = src.groupBy(*groups, "_range").agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    before = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*groups, "_range", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in sum_cols])
    within = Window.partitionBy(*groups, "_range").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    # There are fewer offsets than groups and ranges together.
    out = _small_join(src, offsets, [*groups, "_range"], small_groups)
    out = out.select("*", *[(F.col(f"_o_{c}") + F.sum(c).over(within)).alias(f"cum_{c}") for c in sum_cols])
    out = out.drop("_range", *[f"_o_{c}" for c in sum_cols])
    return out if group_cols else out.drop("_g")


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    group_cols: Sequence[str] = (),
    n_name: str | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Exact linear-interpolated quantiles of non-null `value`, per group.

    Rows are first counted per distinct value (combined map-side), so the
    work after the shuffle scales with distinct values, not rows. With
    `weight`, each row stands for that many copies of its value. Returns one
    row per group with at least one value: the group columns, optionally the
    count as `n_name`, and one column per probability.
    """
    groups = list(group_cols) or ["_g"]
    src = df if group_cols else df.withColumn("_g", F.lit(0))
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    counts = small(
        src.where(F.col(value).isNotNull())
        .groupBy(*groups, F.col(value).alias("_v"))
        .agg(F.sum(w).alias("_c"))
    )
    few = few_groups(counts, list(group_cols), 2 * len(probs))
    ranked = running_totals(counts, "_v", ["_c"], groups, small_groups=few)
    sizes = counts.groupBy(*groups).agg(F.sum("_c").alias("_n"))
    # Ranks needed per group: floor and ceil of q(n - 1) for every q.
    rank_rows = []
    for i, q in enumerate(probs):
        pos = F.lit(float(q)) * (F.col("_n") - 1).cast("double")
        for is_hi, k in ((False, F.floor(pos)), (True, F.ceil(pos))):
            rank_rows.append(
                F.struct(
                    F.lit(i).alias("qi"),
                    (pos - F.floor(pos)).alias("frac"),
                    k.cast("long").alias("_k"),
                    F.lit(is_hi).alias("_is_hi"),
                )
            )
    ranks = sizes.select(*groups, F.explode(F.array(*rank_rows)).alias("r")).select(*groups, "r.*")
    # A distinct value covers ranks [cum - count, cum); join the few wanted ranks to it.
    spans = ranked.select(*groups, "_v", (F.col("cum__c") - F.col("_c")).alias("_lo"), F.col("cum__c").alias("_hi"))
    # The wanted ranks are at most 2 * len(probs) rows per group.
    joined = _small_join(spans, ranks, groups, few)
    hits = joined.where((F.col("_k") >= F.col("_lo")) & (F.col("_k") < F.col("_hi")))
    aggs = []
    for i, name in enumerate(names):
        lo = F.max(F.when((F.col("qi") == i) & ~F.col("_is_hi"), F.col("_v")))
        hi = F.max(F.when((F.col("qi") == i) & F.col("_is_hi"), F.col("_v")))
        frac = F.max(F.when(F.col("qi") == i, F.col("frac")))
        aggs.append((lo + (hi - lo) * frac).alias(name))
    out = hits.groupBy(*groups).agg(*aggs)
    if n_name:
        out = out.join(sizes.withColumnRenamed("_n", n_name), groups, "inner")
    return out if group_cols else out.drop("_g")


def equal_width_bins(df: DataFrame, value: str, n_bins: int, group_cols: Sequence[str] = ()) -> DataFrame:
    """Equal-width histogram of non-null `value` per group, empty bins included.

    The range runs from the group's minimum to maximum; equal ends widen by
    0.5 each way. Edge i is lo + i * width and the last edge is the maximum.
    A bin holds values from its start up to but excluding its end, the last
    bin also its end; a value is moved one bin if floating-point division
    put it on the wrong side of an edge. Returns the group columns, `bin`
    (0-based), `bin_start`, `bin_end`, `n` and the group count `n_total`.
    """
    groups = list(group_cols)
    vals = df.where(F.col(value).isNotNull())
    rng = vals.groupBy(*groups).agg(
        F.min(value).alias("_lo0"), F.max(value).alias("_hi0"), F.count(F.lit(1)).alias("n_total")
    )
    same = F.col("_lo0") == F.col("_hi0")
    rng = rng.select(
        *groups,
        "n_total",
        F.when(same, F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(same, F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(n_bins)))
    last = n_bins - 1

    def edge(i: Column) -> Column:
        return F.when(i >= n_bins, F.col("_hi")).otherwise(F.col("_lo") + i * F.col("_w"))

    binned = attach(vals.select(*groups, F.col(value).alias("_x")), rng.select(*groups, "_lo", "_hi", "_w"), groups)
    raw = F.least(F.greatest(F.floor((F.col("_x") - F.col("_lo")) / F.col("_w")).cast("int"), F.lit(0)), F.lit(last))
    binned = binned.withColumn("_i", raw)
    fixed = (
        F.when(F.col("_x") < edge(F.col("_i")), F.col("_i") - 1)
        .when((F.col("_x") >= edge(F.col("_i") + 1)) & (F.col("_i") != last), F.col("_i") + 1)
        .otherwise(F.col("_i"))
    )
    counts = binned.groupBy(*groups, fixed.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    spine = rng.select(*groups, "n_total", "_lo", "_hi", "_w", F.explode(F.sequence(F.lit(0), F.lit(last))).alias("bin"))
    return spine.join(counts, [*groups, "bin"], "left").select(
        *groups,
        "bin",
        edge(F.col("bin")).alias("bin_start"),
        edge(F.col("bin") + 1).alias("bin_end"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        "n_total",
    )


def pearson(x: Column | str, y: Column | str) -> Column:
    """Pearson r as an aggregate; NULL for a constant column or under two rows."""
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
