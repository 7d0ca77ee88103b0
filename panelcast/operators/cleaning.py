"""Per-series gap filling, imputation and outlier clipping.

All fills are running aggregates over the series window in both directions
(`last(..., ignorenulls=True)` over an ascending and a descending frame that
ends at the current row), so each is linear in the series length and needs
no shuffle beyond the series partitioning of the panel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast import spec
from panelcast.functions.stats import attach, exact_quantiles

_RUNNING = (Window.unboundedPreceding, Window.currentRow)


def _asc() -> Window:
    return Window.partitionBy(*spec.SERIES_KEYS).orderBy(F.col(spec.DATE).asc()).rowsBetween(*_RUNNING)


def _desc() -> Window:
    return Window.partitionBy(*spec.SERIES_KEYS).orderBy(F.col(spec.DATE).desc()).rowsBetween(*_RUNNING)


def _previous(c: Column) -> Column:
    """Last non-null value at or before the row."""
    return F.last(c, ignorenulls=True).over(_asc())


def _next(c: Column) -> Column:
    """First non-null value at or after the row."""
    return F.last(c, ignorenulls=True).over(_desc())


def _between(x: Column, x0: Column, y0: Column, x1: Column, y1: Column) -> Column:
    return y0 + (y1 - y0) * (x - x0).cast("double") / (x1 - x0).cast("double")


def interpolate_linear(panel: DataFrame, value: str = "demand", out: str = "demand_interp") -> DataFrame:
    """Linear interpolation by position; leading gaps stay NULL, trailing take the last value.

    Known values include stockout zeros. Adds `out` to the panel columns.
    """
    v = F.col(value)
    pos = F.row_number().over(Window.partitionBy(*spec.SERIES_KEYS).orderBy(spec.DATE))
    df = panel.withColumn("_pos", pos)
    known_pos = F.when(v.isNotNull(), F.col("_pos"))
    df = df.select(
        "*",
        _previous(v).alias("_pv"),
        _previous(known_pos).alias("_pp"),
        _next(v).alias("_nv"),
        _next(known_pos).alias("_np"),
    )
    filled = (
        F.when(v.isNotNull(), v)
        .when(F.col("_pv").isNull(), F.lit(None))
        .when(F.col("_nv").isNull(), F.col("_pv"))
        .otherwise(_between(F.col("_pos"), F.col("_pp"), F.col("_pv"), F.col("_np"), F.col("_nv")))
    )
    return df.withColumn(out, filled.cast("double")).drop("_pos", "_pv", "_pp", "_nv", "_np")


def fill_edges(panel: DataFrame, value: str = "demand", out: str = "demand_filled") -> DataFrame:
    """Previous non-null value, else the next one, else 0."""
    v = F.col(value)
    return panel.withColumn(out, F.coalesce(v, _previous(v), _next(v), F.lit(0.0)))


def impute_demand(panel: DataFrame, value: str = "demand", out: str = "demand_imputed") -> DataFrame:
    """Impute missing demand from neighbouring non-stockout days.

    Among non-stockout rows, numbered by a running count, a gap is filled on
    the straight line between the nearest known values, or takes the nearest
    one at the ends. Stockout rows keep their value and add no distance. What
    is still missing then takes the previous, else next, non-null value over
    all rows, else 0. The result is never NULL and imputing twice changes
    nothing.
    """
    v = F.col(value)
    open_day = F.col("stockout") == 0
    known = open_day & v.isNotNull()
    df = panel.withColumn("_k", F.sum(F.when(open_day, 1).otherwise(0)).over(_asc()))
    df = df.select(
        "*",
        _previous(F.when(known, v)).alias("_pv"),
        _previous(F.when(known, F.col("_k"))).alias("_pk"),
    )
    df = df.select("*", _next(F.when(known, v)).alias("_nv"), _next(F.when(known, F.col("_k"))).alias("_nk"))
    gap_fill = (
        F.when(F.col("_pv").isNull(), F.col("_nv"))
        .when(F.col("_nv").isNull(), F.col("_pv"))
        .otherwise(_between(F.col("_k"), F.col("_pk"), F.col("_pv"), F.col("_nk"), F.col("_nv")))
    )
    first_pass = F.when(open_day & v.isNull(), gap_fill).otherwise(v)
    f = F.col("_f")
    df = df.withColumn("_f", first_pass.cast("double")).drop("_k", "_pv", "_pk", "_nv", "_nk")
    # Later days first: the rows still are in that order, so each series is sorted once less.
    df = df.withColumn("_later", _next(f))
    return df.withColumn(out, F.coalesce(f, _previous(f), F.col("_later"), F.lit(0.0))).drop("_f", "_later")


def winsor_bounds(panel: DataFrame, value: str = "demand", lower: float = 0.01, upper: float = 0.99) -> DataFrame:
    """Per-series exact quantile bounds `lo` and `hi` of non-null values.

    A series holds at most one value per day, so its exact percentile buffer
    is bounded by its length. Grouping by the series keys reuses the panel's
    partitioning.
    """
    q = F.percentile(F.col(value), F.array(F.lit(float(lower)), F.lit(float(upper))))
    return (
        panel.where(F.col(value).isNotNull())
        .groupBy(*spec.SERIES_KEYS)
        .agg(q.alias("_q"))
        .select(*spec.SERIES_KEYS, F.col("_q")[0].alias("lo"), F.col("_q")[1].alias("hi"))
    )


def approx_winsor_bounds(
    panel: DataFrame,
    value: str = "demand",
    lower: float = 0.01,
    upper: float = 0.99,
    accuracy: int = 10_000,
) -> DataFrame:
    """Per-series bounds from a mergeable quantile sketch, rank error about 1/accuracy.

    Memory per group is bounded by the sketch size, not the series length.
    """
    q = F.percentile_approx(F.col(value), [float(lower), float(upper)], accuracy)
    return (
        panel.where(F.col(value).isNotNull())
        .groupBy(*spec.SERIES_KEYS)
        .agg(q.alias("_q"))
        .select(*spec.SERIES_KEYS, F.col("_q")[0].alias("lo"), F.col("_q")[1].alias("hi"))
    )


def clip_to(value: Column, lo: Column, hi: Column) -> Column:
    """Clip a value into [lo, hi]; NULL value stays NULL, a missing bound is ignored."""
    lifted = F.when(lo.isNotNull() & (value < lo), lo).otherwise(value)
    return F.when(hi.isNotNull() & (lifted > hi), hi).otherwise(lifted)


def winsorize(
    panel: DataFrame,
    value: str = "demand",
    out: str = "demand_clipped",
    lower: float = 0.01,
    upper: float = 0.99,
) -> DataFrame:
    """Clip each series to its own quantile bounds, fitted on the same rows.

    The bounds are computed as a window aggregate over the series partition,
    so no join back is needed. Series without values pass through.
    """
    whole = Window.partitionBy(*spec.SERIES_KEYS)
    q = F.percentile(F.col(value), F.array(F.lit(float(lower)), F.lit(float(upper)))).over(whole)
    df = panel.withColumn("_q", q)
    return df.withColumn(out, clip_to(F.col(value), F.col("_q")[0], F.col("_q")[1])).drop("_q")


def winsorize_with(panel: DataFrame, bounds: DataFrame, value: str = "demand", out: str = "demand_clipped") -> DataFrame:
    """Clip with bounds fitted elsewhere (for example on training rows only).

    Series absent from `bounds` pass through unchanged.
    """
    b = bounds.select(*spec.SERIES_KEYS, F.col("lo").alias("_lo"), F.col("hi").alias("_hi"))
    joined = panel.join(b, spec.SERIES_KEYS, "left")
    return joined.withColumn(out, clip_to(F.col(value), F.col("_lo"), F.col("_hi"))).drop("_lo", "_hi")


def cap_quantile(panel: DataFrame, value: str = "demand", q: float = 0.99, out: str = "demand_capped") -> DataFrame:
    """Cap every value at one global exact quantile; adds `out` and `cap`."""
    cap = exact_quantiles(panel, value, [q], ["cap"])
    capped = attach(panel, cap)
    return capped.withColumn(out, F.when(F.col(value) > F.col("cap"), F.col("cap")).otherwise(F.col(value)))
