"""Distribution drift between a baseline and a current sample of demand.

Samples are a long table (group columns, `period` in {"baseline", "current"},
`value`), so one code path serves one global comparison, one per category or
one per week.

PSI bins the values by baseline deciles; a value between the widened outer
edges falls in bin b = number of inner edges <= value, others fall in no bin
but stay in the denominators. The KS distance compares the two empirical
distribution functions at every distinct value, from running counts built
without a single-task window. P-values come from the aggregated numbers only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast import spec
from panelcast.functions.dates import week_start
from panelcast.functions.distributions import ks_p
from panelcast.functions.joins import lookup_join
from panelcast.functions.stats import attach, equal_width_bins, exact_quantiles, running_totals, small

BASELINE = "baseline"
CURRENT = "current"
EMPTY_SHARE = 1e-4
N_BINS = 10


def status(psi: Column) -> Column:
    return F.when(psi >= 0.2, F.lit("ALERT")).when(psi >= 0.1, F.lit("WARN")).otherwise(F.lit("OK"))


def window_samples(
    panel: DataFrame,
    ref_end: dt.date = spec.REFERENCE_END,
    cur_start: dt.date = spec.CURRENT_START,
    ref_days: int = spec.REFERENCE_DAYS,
    cur_days: int = spec.CURRENT_DAYS,
    value: str = "demand",
    group_cols: list[str] | None = None,
) -> DataFrame:
    """Non-null values of the `ref_days` before `ref_end` and the `cur_days` from `cur_start`."""
    d = F.col(spec.DATE)
    ref = d.between(F.lit(ref_end - dt.timedelta(days=ref_days)), F.lit(ref_end - dt.timedelta(days=1)))
    cur = d.between(F.lit(cur_start), F.lit(cur_start + dt.timedelta(days=cur_days - 1)))
    period = F.when(ref, F.lit(BASELINE)).when(cur, F.lit(CURRENT))
    rows = panel.where((ref | cur) & F.col(value).isNotNull())
    return rows.select(*(group_cols or []), period.alias("period"), F.col(value).cast("double").alias("value"))


def cutoff_samples(panel: DataFrame, split: dt.date, value: str = "demand") -> DataFrame:
    """All non-null values before `split` against all values from it on."""
    period = F.when(F.col(spec.DATE) < F.lit(split), F.lit(BASELINE)).otherwise(F.lit(CURRENT))
    return panel.where(F.col(value).isNotNull()).select(period.alias("period"), F.col(value).cast("double").alias("value"))


def psi_bins(samples: DataFrame, group_cols: list[str] | None = None, pad: float = 1e-8, weight: str | None = None) -> DataFrame:
    """Ten baseline-decile bins per group with both shares, contribution and alert flag.

    Also returns per group the sample sizes and the count of current values
    outside the widened edges (`n_out_of_range`).
    """
    groups = list(group_cols or [])
    gkeys = groups or ["_g"]
    src = samples if groups else samples.withColumn("_g", F.lit(0))
    w = F.col(weight) if weight else F.lit(1)
    probs = [i / N_BINS for i in range(N_BINS + 1)]
    names = [f"e{i}" for i in range(N_BINS + 1)]
    edges = exact_quantiles(src.where(F.col("period") == BASELINE), "value", probs, names, gkeys, weight=weight)
    edges = edges.withColumn("e0", F.col("e0") - F.lit(pad)).withColumn(f"e{N_BINS}", F.col(f"e{N_BINS}") + F.lit(pad))
    inner = F.array(*[F.col(f"e{i}") for i in range(1, N_BINS)])
    v = F.col("value")
    in_range = (v >= F.col("e0")) & (v <= F.col(f"e{N_BINS}"))
    binned = lookup_join(src, edges, gkeys, "inner").withColumn(
        "bin", F.when(in_range, F.size(F.filter(inner, lambda e: e <= v)))
    )
    counts = binned.groupBy(*gkeys, "bin").agg(
        F.sum(F.when(F.col("period") == BASELINE, w)).alias("_r"), F.sum(F.when(F.col("period") == CURRENT, w)).alias("_c")
    )
    sizes = binned.groupBy(*gkeys).agg(
        F.coalesce(F.sum(F.when(F.col("period") == BASELINE, w)), F.lit(0)).cast("long").alias("n_ref"),
        F.coalesce(F.sum(F.when(F.col("period") == CURRENT, w)), F.lit(0)).cast("long").alias("n_cur"),
        F.coalesce(F.sum(F.when((F.col("period") == CURRENT) & ~in_range, w)), F.lit(0)).cast("long").alias("n_out_of_range"),
    )
    spine = edges.select(
        *gkeys,
        F.posexplode(F.array(*[F.struct(F.col(f"e{i}").alias("lo"), F.col(f"e{i + 1}").alias("hi")) for i in range(N_BINS)])).alias(
            "bin", "_e"
        ),
    )
    out = spine.join(counts.where(F.col("bin").isNotNull()), [*gkeys, "bin"], "left").join(sizes, gkeys, "inner")
    r_raw = F.try_divide(F.coalesce(F.col("_r"), F.lit(0)).cast("double"), F.col("n_ref"))
    c_raw = F.try_divide(F.coalesce(F.col("_c"), F.lit(0)).cast("double"), F.col("n_cur"))
    r = F.when(r_raw == 0, F.lit(EMPTY_SHARE)).otherwise(r_raw)
    c = F.when(c_raw == 0, F.lit(EMPTY_SHARE)).otherwise(c_raw)
    contrib = (r - c) * F.log(r / c)
    out = out.select(
        *groups,
        F.col("bin").cast("int").alias("bin"),
        F.col("_e.lo").alias("edge_low"),
        F.col("_e.hi").alias("edge_high"),
        r.alias("ref_pct"),
        c.alias("cur_pct"),
        contrib.alias("_contrib"),
        "n_ref",
        "n_cur",
        "n_out_of_range",
    )
    return out


def psi_detail(bins: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """The bin table: contribution rounded half to even to 4 decimals and its alert flag."""
    rounded = F.bround(F.col("_contrib"), 4)
    return bins.select(
        *(group_cols or []), "bin", "edge_low", "edge_high", "ref_pct", "cur_pct",
        rounded.alias("psi_contrib"), (rounded >= 0.025).alias("alert"),
    )


def psi_score(bins: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """PSI per group: the sum of unrounded contributions, with status and sample sizes."""
    groups = list(group_cols or [])
    agg = bins.groupBy(*groups).agg(
        F.sum("_contrib").alias("psi"),
        F.first("n_ref").alias("n_ref"),
        F.first("n_cur").alias("n_cur"),
        F.first("n_out_of_range").alias("n_out_of_range"),
    )
    return agg.withColumn("status", status(F.col("psi")))


def ks_test(samples: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Two-sample KS distance and two-sided p-value per group.

    Values are counted per distinct value and period; running counts in
    value order give both empirical distribution functions at every value.
    """
    groups = list(group_cols or []) or ["_g"]
    src = samples if group_cols else samples.withColumn("_g", F.lit(0))
    counts = small(
        src.groupBy(*groups, "value").agg(
            F.count(F.when(F.col("period") == BASELINE, 1)).alias("_r"),
            F.count(F.when(F.col("period") == CURRENT, 1)).alias("_c"),
        )
    )
    cum = running_totals(counts, "value", ["_r", "_c"], groups)
    sizes = counts.groupBy(*groups).agg(F.sum("_r").alias("n_ref"), F.sum("_c").alias("n_cur"))
    joined = lookup_join(cum, sizes, groups, "inner")
    gap = F.abs(F.col("cum__r") / F.col("n_ref") - F.col("cum__c") / F.col("n_cur"))
    d = joined.groupBy(*groups).agg(F.max(gap).alias("ks_stat"), F.first("n_ref").alias("n_ref"), F.first("n_cur").alias("n_cur"))
    d = d.where((F.col("n_ref") > 0) & (F.col("n_cur") > 0))
    p = ks_p(F.col("n_ref"), F.col("n_cur"), F.col("ks_stat"))
    keep = list(group_cols or [])
    return d.select(*keep, "ks_stat", p.alias("p_value"), (p < 0.05).alias("drift_detected"), "n_ref", "n_cur")


def drift_summary(samples: DataFrame, pad: float = 1e-8, bins: DataFrame | None = None) -> DataFrame:
    """One-row report: PSI with status, KS distance and p-value, sample sizes.

    `bins` may pass PSI bins already computed from the same samples.
    """
    score = psi_score(psi_bins(samples, pad=pad) if bins is None else bins)
    ks = ks_test(samples).select("ks_stat", F.col("p_value").alias("ks_p_value"), "drift_detected")
    joined = attach(score, ks)
    return joined.select(
        "psi", "status", "ks_stat", "ks_p_value", "drift_detected", "n_ref", "n_cur", "n_out_of_range"
    )


def drift_density(samples: DataFrame, bins: int = 50, q: float = 0.99) -> DataFrame:
    """Per period: density histogram of values capped at that period's own q-quantile."""
    caps = exact_quantiles(samples, "value", [q], ["_cap"], ["period"])
    capped = lookup_join(samples, caps, ["period"], "inner").withColumn("capped", F.least(F.col("value"), F.col("_cap")))
    hist = equal_width_bins(capped, "capped", bins, ["period"])
    density = F.col("n") / (F.col("n_total") * (F.col("bin_end") - F.col("bin_start")))
    return hist.select("period", "bin", "bin_start", "bin_end", density.alias("density"))


def drift_cdf(samples: DataFrame) -> DataFrame:
    """Per period and distinct value: copies, and heights i/(n-1) of its first and last positions."""
    counts = small(samples.groupBy("period", F.col("value").alias("demand_value")).agg(F.count(F.lit(1)).alias("n_ties")))
    cum = running_totals(counts, "demand_value", ["n_ties"], ["period"])
    sizes = counts.groupBy("period").agg(F.sum("n_ties").alias("_n"))
    out = cum.join(sizes, "period", "inner")
    first = F.col("cum_n_ties") - F.col("n_ties")
    last = F.col("cum_n_ties") - 1
    return out.select(
        "period", "demand_value", "n_ties", _height(first).alias("first_height"), _height(last).alias("last_height")
    )


def _height(pos: Column) -> Column:
    """Plotted height i / (n - 1) of sorted position i; 0 for a single value."""
    return F.when(F.col("_n") == 1, F.lit(0.0)).otherwise(pos / (F.col("_n") - 1).cast("double"))


def scenario(panel: DataFrame, kind: str, start: dt.date = spec.CURRENT_START, value: str = "demand") -> DataFrame:
    """What-if adjustment of demand from `start` on: "sudden", "gradual" or "seasonal_shift".

    sudden: x 1.4; gradual: factor falls linearly from 1.0 at `start` to 0.6
    at the last panel day (1 if they coincide); seasonal_shift: Saturdays and
    Sundays x 0.7. Returns the panel keys and `demand_adj`.
    """
    d = F.col(spec.DATE)
    after = d >= F.lit(start)
    v = F.col(value)
    if kind == "sudden":
        adj = F.when(after, v * 1.4).otherwise(v)
        return panel.select(*spec.PANEL_KEYS, adj.alias("demand_adj"))
    if kind == "seasonal_shift":
        adj = F.when(after & (F.weekday(d) >= 5), v * 0.7).otherwise(v)
        return panel.select(*spec.PANEL_KEYS, adj.alias("demand_adj"))
    if kind == "gradual":
        last = panel.agg(F.max(spec.DATE).alias("_last"))
        span = F.datediff(F.col("_last"), F.lit(start)).cast("double")
        factor = F.when(span == 0, F.lit(1.0)).otherwise(1 - 0.4 * F.datediff(d, F.lit(start)).cast("double") / span)
        joined = attach(panel, last)
        adj = F.when(after, v * factor).otherwise(v)
        return joined.select(*spec.PANEL_KEYS, adj.alias("demand_adj"))
    raise ValueError(f"unknown scenario: {kind!r}")


def weekly_samples(panel: DataFrame, baseline_days: int = 91) -> DataFrame:
    """Per Monday-start week: its own values as current, the previous `baseline_days` as baseline.

    Values are counted per (week, value) first; each week's counts then serve
    as baseline for the 13 following weeks, so the copying applies to the
    compact count table (rows carry a `weight`).
    """
    if baseline_days % 7:
        raise ValueError("baseline_days must be whole weeks")
    weeks_back = baseline_days // 7
    vals = panel.where(F.col("demand").isNotNull())
    first_day = panel.agg(F.min(spec.DATE).alias("_first"))
    counts = vals.groupBy(week_start(F.col(spec.DATE)).alias("_wk"), F.col("demand").cast("double").alias("value")).agg(
        F.count(F.lit(1)).alias("weight")
    )
    cur = counts.select(F.col("_wk").alias("week_start"), F.lit(CURRENT).alias("period"), "value", "weight")
    ref = counts.select(
        F.explode(F.sequence(F.lit(1), F.lit(weeks_back))).alias("_k"), "_wk", "value", "weight"
    ).select(F.date_add("_wk", F.col("_k") * 7).alias("week_start"), F.lit(BASELINE).alias("period"), "value", "weight")
    both = attach(cur.unionByName(ref), first_day)
    return both.where(F.datediff(F.col("week_start"), F.col("_first")) >= baseline_days).drop("_first")

