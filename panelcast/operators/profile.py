"""Data-quality and distribution profiles of the panel, returned as tables.

Every profile is an aggregate: partial aggregation runs before the shuffle,
so a store or category holding a large share of rows only adds map-side work.
Global quantiles use `exact_quantiles`, which never buffers one group in one
task; approximate variants use mergeable sketches.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast import spec
from panelcast.functions.dates import day_name
from panelcast.functions.distributions import t_two_sided_p
from panelcast.functions.stats import attach, equal_width_bins, exact_quantiles, pearson, small

N_PANEL_COLUMNS = len(spec.PANEL_COLUMNS)


def _non_null(panel: DataFrame, value: str = "demand") -> DataFrame:
    return panel.where(F.col(value).isNotNull())


def dataset_overview(panel: DataFrame) -> DataFrame:
    """One row: size, date range, distinct counts and flag shares."""
    return panel.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(N_PANEL_COLUMNS).cast("int").alias("n_columns"),
        F.min(spec.DATE).alias("min_date"),
        F.max(spec.DATE).alias("max_date"),
        F.count_distinct("store_id").alias("n_stores"),
        F.count_distinct("sku_id").alias("n_skus"),
        F.count_distinct("category").alias("n_categories"),
        F.bround(F.avg("stockout") * 100, 2).alias("stockout_pct"),
        F.bround(F.avg("promotion") * 100, 2).alias("promotion_pct"),
    )


def missing_profile(panel: DataFrame) -> DataFrame:
    """Percent of NULLs per panel column (NULL for an empty panel); `reported` marks those above zero."""
    cols = spec.PANEL_COLUMNS
    row = panel.agg(
        F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols]
    )
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("_m")) for c in cols])
    long = row.select("_n", F.explode(pairs).alias("p")).select("_n", "p.*")
    pct = F.try_divide(F.col("_m") * 100.0, F.col("_n"))
    return long.select("column_name", pct.alias("missing_pct"), F.coalesce(pct > 0, F.lit(False)).alias("reported"))


def describe_demand(panel: DataFrame) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of demand, 2 decimals."""
    moments = _non_null(panel).agg(
        F.count(F.lit(1)).alias("n_values"),
        F.avg("demand").alias("mean"),
        F.stddev_samp("demand").alias("std"),
        F.min("demand").alias("min_value"),
        F.max("demand").alias("max_value"),
    )
    qs = exact_quantiles(panel, "demand", [0.25, 0.5, 0.75], ["q25", "q50", "q75"])
    both = attach(moments, qs)
    rounded = [F.bround(F.col(c), 2).alias(c) for c in ("mean", "std", "min_value", "q25", "q50", "q75", "max_value")]
    return both.select("n_values", *rounded)


def iqr_fences(panel: DataFrame, value: str = "demand") -> DataFrame:
    """One row: quartiles, 1.5 IQR fences and the value count."""
    qs = exact_quantiles(panel, value, [0.25, 0.75], ["q1", "q3"], n_name="n")
    iqr = F.col("q3") - F.col("q1")
    return qs.select(
        "q1", "q3", (F.col("q1") - 1.5 * iqr).alias("lower_fence"), (F.col("q3") + 1.5 * iqr).alias("upper_fence"), "n"
    )


def _outside(value: str = "demand"):
    v = F.col(value)
    return (v < F.col("lower_fence")) | (v > F.col("upper_fence"))


def iqr_outlier_rate(panel: DataFrame) -> DataFrame:
    """Share of non-null demand strictly outside the global 1.5 IQR fences."""
    fences = iqr_fences(panel)
    flagged = attach(_non_null(panel).select("demand"), fences.select("lower_fence", "upper_fence"))
    n_out = flagged.agg(F.count_if(_outside()).alias("n_outliers"))
    out = attach(fences, n_out)
    return out.select(
        "q1", "q3", "lower_fence", "upper_fence", "n", "n_outliers",
        (F.col("n_outliers") * 100.0 / F.col("n")).alias("outlier_pct"),
    )


def iqr_outlier_split(panel: DataFrame, normal_bins: int = 60, outlier_bins: int = 30) -> DataFrame:
    """Density histograms of normal and outlying values, each over its own range."""
    fences = iqr_fences(panel)
    labelled = attach(_non_null(panel).select("demand"), fences.select("lower_fence", "upper_fence")).withColumn(
        "row_class", F.when(_outside(), F.lit("outlier")).otherwise(F.lit("normal"))
    )
    parts = []
    for cls, bins in (("normal", normal_bins), ("outlier", outlier_bins)):
        h = equal_width_bins(labelled.where(F.col("row_class") == cls), "demand", bins, ["row_class"])
        parts.append(h)
    hist = parts[0].unionByName(parts[1])
    density = F.col("n") / (F.col("n_total") * (F.col("bin_end") - F.col("bin_start")))
    return hist.select("row_class", "bin", "bin_start", "bin_end", "n", density.alias("density"))


def row_classes(panel: DataFrame) -> DataFrame:
    """Stockout, promotion, normal and overlap row counts with shares, which are NULL for an empty panel."""
    so, pr = F.col("stockout") == 1, F.col("promotion") == 1
    row = panel.agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(so).alias("stockout"),
        F.count_if(pr).alias("promotion"),
        F.count_if(so & pr).alias("overlap"),
    ).withColumn("normal", F.col("_n") - F.col("stockout") - F.col("promotion"))
    classes = ["stockout", "promotion", "normal", "overlap"]
    pairs = F.array(*[F.struct(F.lit(c).alias("row_class"), F.col(c).alias("n_rows")) for c in classes])
    long = row.select("_n", F.explode(pairs).alias("p")).select("_n", "p.*")
    return long.select("row_class", "n_rows", F.try_divide(F.col("n_rows") * 100.0, F.col("_n")).alias("pct"))


def target_correlation(panel: DataFrame) -> DataFrame:
    """Pearson r of each numeric column with demand, pairwise deletion, 3 decimals."""
    cols = ["store_id", "sku_id", "price", "promotion", "stockout"]
    row = panel.agg(*[pearson(F.col(c).cast("double"), F.col("demand")).alias(c) for c in cols])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("r")) for c in cols])
    return row.select(F.explode(pairs).alias("p")).select("p.column_name", F.bround(F.col("p.r"), 3).alias("r"))


def correlation_matrix(panel: DataFrame) -> DataFrame:
    """16 Pearson r values among demand, price, promotion and stockout, listwise deletion."""
    cols = ["demand", "price", "promotion", "stockout"]
    rows = panel.select(*[F.col(c).cast("double").alias(c) for c in cols]).dropna()
    aggs = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            if a == b:
                r = F.when(F.var_pop(a) > 0, F.lit(1.0))
            else:
                r = pearson(F.col(a), F.col(b))
            aggs.append(r.alias(f"{a}__{b}"))
    row = rows.agg(*aggs)
    pairs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            src = f"{a}__{b}" if i <= j else f"{b}__{a}"
            pairs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(src).alias("r")))
    return row.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")


def demand_histogram(panel: DataFrame, bins: int = 60) -> DataFrame:
    return equal_width_bins(panel, "demand", bins).select("bin", "bin_start", "bin_end", "n")


def capped_values(panel: DataFrame, q: float = 0.99) -> DataFrame:
    """Non-null demand capped at the global q-quantile, with the cap."""
    cap = exact_quantiles(panel, "demand", [q], ["cap"])
    vals = attach(_non_null(panel), cap)
    return vals.withColumn("capped", F.least(F.col("demand"), F.col("cap")))


def kernel_density(panel: DataFrame, points: int = 300, q: float = 0.99) -> DataFrame:
    """Gaussian KDE of capped demand on `points` grid points from the minimum to the cap.

    Bandwidth is the sample std times n^(-1/5). Values are first counted per
    distinct value; each then adds to the grid points within 40 bandwidths,
    beyond which exp(-d^2 / 2h^2) is exactly 0 in double precision, so the
    sum is exact and the work per value is bounded.
    """
    vals = capped_values(panel, q)
    stats = vals.agg(
        F.count(F.lit(1)).alias("_n"),
        F.stddev_samp("capped").alias("_sd"),
        F.min("capped").alias("_m"),
        F.max("cap").alias("_cap"),
    )
    stats = stats.withColumn("_h", F.col("_sd") * F.pow(F.col("_n").cast("double"), F.lit(-0.2))).withColumn(
        "_step", (F.col("_cap") - F.col("_m")) / F.lit(float(points - 1))
    )
    counts = vals.groupBy(F.col("capped").alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    c = attach(counts, stats.select("_h", "_m", "_step")).where(F.col("_h") > 0)
    reach = F.lit(40.0) * F.col("_h")
    first = F.greatest(F.ceil((F.col("_v") - reach - F.col("_m")) / F.col("_step")), F.lit(0)).cast("int")
    last = F.least(F.floor((F.col("_v") + reach - F.col("_m")) / F.col("_step")), F.lit(points - 1)).cast("int")
    near = c.withColumn("point", F.explode(F.sequence(first, F.greatest(last, first))))
    near = near.where(F.col("point") <= last)
    x = F.col("_m") + F.col("point") * F.col("_step")
    contrib = F.col("_c") * F.exp(-F.pow(x - F.col("_v"), 2) / (2 * F.col("_h") * F.col("_h")))
    sums = near.groupBy("point").agg(F.sum(contrib).alias("_s"))
    grid = stats.select("_n", "_h", "_m", "_step", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    out = grid.join(sums, "point", "left")
    norm = F.col("_n") * F.col("_h") * F.lit(math.sqrt(2 * math.pi))
    density = F.when(F.col("_h") > 0, F.coalesce(F.col("_s"), F.lit(0.0)) / norm)
    return out.select(
        F.col("point").cast("int").alias("point"), (F.col("_m") + F.col("point") * F.col("_step")).alias("x"), density.alias("density")
    )


def category_boxplot(panel: DataFrame, q: float = 0.99) -> DataFrame:
    """Quartiles, whiskers and notches of globally capped demand per category.

    Everything is computed from the capped values counted per (category,
    value): quartiles by weighted exact quantiles, whiskers as the extreme
    distinct values inside the fences.
    """
    vals = capped_values(panel, q)
    counts = small(vals.groupBy("category", "capped").agg(F.count(F.lit(1)).alias("_c")))
    qs = exact_quantiles(counts, "capped", [0.25, 0.5, 0.75], ["q1", "median", "q3"], ["category"], n_name="n", weight="_c")
    iqr = F.col("q3") - F.col("q1")
    fences = qs.select("category", (F.col("q1") - 1.5 * iqr).alias("_lo"), (F.col("q3") + 1.5 * iqr).alias("_hi"))
    joined = attach(counts, fences, ["category"])
    whiskers = joined.groupBy("category").agg(
        F.min(F.when(F.col("capped") >= F.col("_lo"), F.col("capped"))).alias("whisker_low"),
        F.max(F.when(F.col("capped") <= F.col("_hi"), F.col("capped"))).alias("whisker_high"),
    )
    out = qs.join(whiskers, "category", "inner")
    half = 1.57 * (F.col("q3") - F.col("q1")) / F.sqrt(F.col("n").cast("double"))
    return out.select(
        "category", "n", "q1", "median", "q3", "whisker_low", "whisker_high",
        (F.col("median") - half).alias("notch_low"), (F.col("median") + half).alias("notch_high"),
    )


def price_regression(panel: DataFrame) -> DataFrame:
    """OLS of demand on price over all rows with both, with r and the slope's p-value."""
    rows = panel.where(F.col("price").isNotNull() & F.col("demand").isNotNull())
    agg = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("demand", "price").alias("_slope"),
        F.regr_intercept("demand", "price").alias("_icpt"),
        pearson("price", "demand").alias("_r"),
        F.var_pop("price").alias("_vp"),
    )
    ok = (F.col("n") >= 3) & (F.col("_vp") > 0) & F.col("_r").isNotNull()
    r = F.col("_r")
    df = (F.col("n") - 2).cast("double")
    t = F.when(F.abs(r) >= 1, F.lit(float("inf")) * F.signum(r)).otherwise(r * F.sqrt(df / (1 - r * r)))
    return agg.select(
        "n",
        F.when(ok, F.col("_slope")).alias("slope"),
        F.when(ok, F.col("_icpt")).alias("intercept"),
        F.when(ok, r).alias("r"),
        F.when(ok, t_two_sided_p(t, df)).alias("p_value"),
    )


def promo_distribution(panel: DataFrame, bins: int = 50, q: float = 0.99) -> DataFrame:
    """Per promotion flag: density of capped demand and the median of raw demand."""
    vals = capped_values(panel, q)
    med = exact_quantiles(vals, "demand", [0.5], ["median"], ["promotion"])
    hist = equal_width_bins(vals, "capped", bins, ["promotion"])
    density = F.col("n") / (F.col("n_total") * (F.col("bin_end") - F.col("bin_start")))
    return hist.join(med, "promotion", "inner").select(
        "promotion", "bin", "bin_start", "bin_end", density.alias("density"), "median"
    )


def store_sku_matrix(panel: DataFrame) -> DataFrame:
    """Mean non-null demand per series, 1 decimal (the heatmap, in long form)."""
    return panel.groupBy(*spec.SERIES_KEYS).agg(F.bround(F.avg("demand"), 1).alias("avg_demand"))


def stockout_runs(panel: DataFrame, lookback: int = 28) -> DataFrame:
    """Maximal runs of consecutive stockout days per series.

    Runs are numbered by a running count of run starts (gaps and islands);
    the mean demand of the `lookback` days before each start is a trailing
    window value read at the start row.
    """
    w = Window.partitionBy(*spec.SERIES_KEYS).orderBy(spec.DATE)
    so = F.col("stockout") == 1
    starts = so & (F.coalesce(F.lag("stockout").over(w), F.lit(0)) != 1)
    before = F.avg("demand").over(w.rowsBetween(-lookback, -1))
    marked = panel.select(
        *spec.PANEL_KEYS,
        "stockout",
        starts.alias("_start"),
        before.alias("_before"),
    ).withColumn("_run", F.sum(F.col("_start").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = marked.where(F.col("stockout") == 1).groupBy(*spec.SERIES_KEYS, "_run").agg(
        F.min(spec.DATE).alias("start_date"),
        F.max(spec.DATE).alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("n_days"),
        F.max(F.when(F.col("_start"), F.col("_before"))).alias("preceding_mean"),
    )
    return runs.select(*spec.SERIES_KEYS, "start_date", "end_date", "n_days", "preceding_mean")


def approx_daily_quantiles(panel: DataFrame) -> DataFrame:
    """Per day: count and the 0.5, 0.9 and 0.99 quantiles of demand, interpolated between neighbouring ranks.

    Demand is counted in units, so a day has few distinct values however many
    series sell. Their counts are combined before the shuffle and take the
    place of a sketch, which can't interpolate on days with few series.
    """
    q = F.percentile("demand", [0.5, 0.9, 0.99])
    out = _non_null(panel).groupBy(spec.DATE).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(spec.DATE, "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_active_series(panel: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per month, a HyperLogLog estimate of series with positive demand."""
    active = panel.where(F.col("demand") > 0)
    series_hash = F.xxhash64(*[F.col(c) for c in spec.SERIES_KEYS])
    month = F.trunc(F.col(spec.DATE), "month").alias("month_start")
    return active.groupBy(month).agg(F.approx_count_distinct(series_hash, rsd).cast("long").alias("n_active"))


def month_weekday_matrix(panel: DataFrame) -> DataFrame:
    """Mean demand of rows per month and weekday name (stockouts included)."""
    d = F.col(spec.DATE)
    return _non_null(panel).groupBy(F.month(d).alias("month"), day_name(d).alias("day_name")).agg(
        F.avg("demand").alias("avg_demand")
    )
