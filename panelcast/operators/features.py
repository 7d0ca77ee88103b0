"""Calendar, Fourier, lag, rolling, trend, encoding and interaction features.

Window features count rows, not days, which is exact because the panel is
dense. Every frame ends at the row before the current one, so no feature
reads the current or a later row, and all of them share the panel's series
partitioning (one sort per distinct ordering, no extra shuffle).
"""

from __future__ import annotations

import datetime as dt
import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast import spec
from panelcast.functions.dates import day_name, dow, month_abbr
from panelcast.functions.joins import lookup_join
from panelcast.operators import cleaning


def _series() -> Window:
    return Window.partitionBy(*spec.SERIES_KEYS).orderBy(spec.DATE)


def calendar_columns(d: Column) -> list[Column]:
    """The nine calendar features of a date column; flags are 0/1 integers."""
    return [
        dow(d).cast("int").alias("dow"),
        F.month(d).alias("month"),
        F.quarter(d).alias("quarter"),
        F.dayofyear(d).alias("day_of_year"),
        F.weekofyear(d).alias("week_of_year"),
        (dow(d) >= 5).cast("int").alias("is_weekend"),
        (F.dayofmonth(d) == 1).cast("int").alias("is_month_start"),
        (d == F.last_day(d)).cast("int").alias("is_month_end"),
        F.year(d).alias("year"),
    ]


def fourier_columns(d: Column, terms: int = spec.FOURIER_TERMS) -> list[Column]:
    """Weekly and yearly sine and cosine terms of orders 1..terms."""
    week = dow(d).cast("double")
    year = F.dayofyear(d).cast("double")
    cols = []
    for k in range(1, terms + 1):
        cols.append(F.sin(F.lit(2 * math.pi * k / 7.0) * week).alias(f"sin_week_{k}"))
        cols.append(F.cos(F.lit(2 * math.pi * k / 7.0) * week).alias(f"cos_week_{k}"))
    for k in range(1, terms + 1):
        cols.append(F.sin(F.lit(2 * math.pi * k / 365.25) * year).alias(f"sin_year_{k}"))
        cols.append(F.cos(F.lit(2 * math.pi * k / 365.25) * year).alias(f"cos_year_{k}"))
    return cols


def holiday_column(d: Column) -> Column:
    """1 on Dec 20-31, Jan 1-5, Oct 15-31 and every day of July, else 0."""
    m, day = F.month(d), F.dayofmonth(d)
    peak = ((m == 12) & (day >= 20)) | ((m == 1) & (day <= 5)) | ((m == 10) & (day >= 15)) | (m == 7)
    return peak.cast("int")


def distinct_days(panel: DataFrame) -> DataFrame:
    return panel.select(spec.DATE).distinct()


def calendar_features(panel: DataFrame) -> DataFrame:
    d = F.col(spec.DATE)
    return distinct_days(panel).select(spec.DATE, *calendar_columns(d))


def calendar_labels(panel: DataFrame) -> DataFrame:
    d = F.col(spec.DATE)
    return distinct_days(panel).select(spec.DATE, day_name(d).alias("day_name"), month_abbr(d).alias("month_abbr"))


def holiday_flag(panel: DataFrame) -> DataFrame:
    return distinct_days(panel).select(spec.DATE, holiday_column(F.col(spec.DATE)).alias("is_holiday"))


def fourier_features(panel: DataFrame, terms: int = spec.FOURIER_TERMS) -> DataFrame:
    return distinct_days(panel).select(spec.DATE, *fourier_columns(F.col(spec.DATE), terms))


def category_codes(panel: DataFrame) -> DataFrame:
    """Zero-based code of each category present, in code-point order.

    The distinct categories are a small aggregate, so ranking them in one
    window is cheap.
    """
    cats = panel.where(F.col("category").isNotNull()).select("category").distinct()
    return cats.select("category", (F.row_number().over(Window.orderBy("category")) - 1).cast("int").alias("category_enc"))


def encode_category(df: DataFrame, codes: DataFrame) -> DataFrame:
    """Attach `category_enc`; a category without a code is an error, not a new code."""
    joined = lookup_join(df, codes, ["category"], "left")
    guard = F.when(
        F.col("category_enc").isNull() & F.col("category").isNotNull(),
        F.raise_error(F.concat(F.lit("unseen category: "), F.col("category"))),
    ).otherwise(F.col("category_enc"))
    return joined.withColumn("category_enc", guard.cast("int"))


def lag_columns(value: str = "demand", lags=spec.LAG_DAYS) -> list[Column]:
    return [F.lag(F.col(value), n).over(_series()).alias(f"{value}_lag_{n}") for n in lags]


def _frame(w: int, end: int = -1) -> Window:
    return _series().rowsBetween(end - w + 1, end)


def _full(value: Column, w: int, end: int = -1) -> Column:
    """True when the frame of w rows ending at `end` holds w non-null values."""
    return F.count(value).over(_frame(w, end)) == w


def rolling_columns(value: str = "demand", windows=spec.ROLLING_WINDOWS, stats=("mean", "std", "max")) -> list[Column]:
    """Trailing-window statistics over the w rows before the current one.

    NULL unless all w rows exist and are non-null.
    """
    v = F.col(value)
    fns = {"mean": F.avg, "std": F.stddev_samp, "max": F.max}
    cols = []
    for stat in stats:
        for w in windows:
            cols.append(F.when(_full(v, w), fns[stat](v).over(_frame(w))).alias(f"rolling_{stat}_{w}"))
    return cols


def trend_column(value: str = "demand", w: int = 28) -> Column:
    """Mean of the last w rows minus the mean of the w rows before them."""
    v = F.col(value)
    recent = F.avg(v).over(_frame(w, -1))
    earlier = F.avg(v).over(_frame(w, -w - 1))
    return F.when(_full(v, 2 * w), recent - earlier).alias(f"demand_trend_{w}")


def _squares(values: list[Column]) -> Column:
    """Sum of squared distances from the mean; exactly 0 for equal values."""
    away = [v - values[0] for v in values]
    mean = _total(away) / len(values)
    return _total([(a - mean) * (a - mean) for a in away])


def _total(values: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, values)


def add_window_features(df: DataFrame, value: str = "demand", lags=spec.LAG_DAYS, windows=spec.ROLLING_WINDOWS, trend: int = 28) -> DataFrame:
    """Add the columns of `lag_columns`, `rolling_columns` and `trend_column` together.

    Frames share their work: the longest step that divides every window is
    summed up once a row, and wider frames are put together from the sums of
    earlier rows. A missing value makes every sum that holds it NULL.
    """
    step, kept = math.gcd(trend, *windows), df.columns
    before = lambda c, n: F.lag(c, n).over(_series())
    df = df.select("*", *[before(value, n).alias(f"_lag_{n}") for n in sorted({*lags, *range(1, step + 1)})])
    days = [F.col(f"_lag_{n}") for n in range(step, 0, -1)]
    top = F.greatest(*days) if step > 1 else days[0]
    df = df.select(*kept, *[F.col(f"_lag_{n}").alias(f"{value}_lag_{n}") for n in lags], _total(days).alias("_sum_0"), _squares(days).alias("_squares_0"), top.alias("_max_0"))
    kept = [c for c in df.columns if c not in ("_sum_0", "_squares_0", "_max_0")]
    most, widest = max(windows) // step, max(2 * trend, *windows) // step
    earlier = [before(f"_{c}_0", step * i).alias(f"_{c}_{i}") for c, n in (("sum", widest), ("squares", most), ("max", most)) for i in range(1, n)]
    df = df.select("*", *earlier)
    part = lambda c, n, first=0: [F.col(f"_{c}_{i}") for i in range(first, first + n)]
    found = {}
    for w in windows:
        n = w // step
        total = _total(part("sum", n))
        squares = _total(part("squares", n)) + step * _squares([s / step for s in part("sum", n)])
        found[f"rolling_mean_{w}"] = total / w
        found[f"rolling_std_{w}"] = F.sqrt(squares / (w - 1)) if w > 1 else F.lit(None).cast("double")
        found[f"rolling_max_{w}"] = F.when(total.isNotNull(), F.greatest(*part("max", n)) if n > 1 else F.col("_max_0"))
    n = trend // step
    found[f"demand_trend_{trend}"] = _total(part("sum", n)) / trend - _total(part("sum", n, n)) / trend
    return df.select(*kept, *[c.alias(name) for name, c in found.items()])


def lag_features(panel: DataFrame) -> DataFrame:
    return panel.select(*spec.PANEL_KEYS, *lag_columns("demand"))


def rolling_features(panel: DataFrame, stat: str) -> DataFrame:
    return panel.select(*spec.PANEL_KEYS, *rolling_columns("demand", stats=(stat,)))


def demand_trend(panel: DataFrame) -> DataFrame:
    return panel.select(*spec.PANEL_KEYS, trend_column("demand"))


def interaction_features(panel: DataFrame) -> DataFrame:
    """promotion x 7-day lag and weekend flag x 7-day rolling mean; NULL propagates."""
    lag7 = F.lag(F.col("demand"), 7).over(_series())
    roll7 = rolling_columns("demand", windows=(7,), stats=("mean",))[0]
    weekend = (dow(F.col(spec.DATE)) >= 5).cast("int")
    return panel.select(
        *spec.PANEL_KEYS,
        (F.col("promotion") * lag7).alias("promo_x_lag7"),
        (weekend * roll7).alias("weekend_x_roll7"),
    )


def difference(panel: DataFrame, value: str = "demand") -> DataFrame:
    v = F.col(value)
    return panel.select(
        *spec.PANEL_KEYS,
        (v - F.lag(v, 1).over(_series())).alias("diff_1"),
        (v - F.lag(v, 7).over(_series())).alias("diff_7"),
    )


def standardize(panel: DataFrame, cut: dt.date = spec.VALIDATION_START, value: str = "demand") -> DataFrame:
    """Per-series z-scores with mean and population std of days before `cut`.

    A zero std is taken as 1. The statistics are a whole-partition window
    aggregate, so rows after the cut never reach them and nothing is joined.
    """
    whole = Window.partitionBy(*spec.SERIES_KEYS)
    before = F.when(F.col(spec.DATE) < F.lit(cut), F.col(value))
    mean = F.avg(before).over(whole)
    std_raw = F.stddev_pop(before).over(whole)
    df = panel.select(*spec.PANEL_KEYS, value, mean.alias("mean"), std_raw.alias("_s"))
    std = F.when(F.col("_s") == 0, F.lit(1.0)).otherwise(F.col("_s"))
    return df.select(*spec.PANEL_KEYS, ((F.col(value) - F.col("mean")) / std).alias("z"), "mean", std.alias("std"))


def sequence_windows(imputed: DataFrame, window: int = 28, value: str = "demand_imputed") -> DataFrame:
    """Each position with `window` earlier positions: their values (oldest first) and the label.

    Built from `window` lag expressions over one window spec; `collect_list`
    over a frame would drop NULLs and is not needed.
    """
    hist = F.array(*[F.lag(F.col(value), k).over(_series()) for k in range(window, 0, -1)])
    pos = F.row_number().over(_series())
    df = imputed.select(*spec.PANEL_KEYS, hist.alias("history"), F.col(value).alias("label"), pos.alias("_pos"))
    return df.where(F.col("_pos") > window).drop("_pos")


# Model inputs of the feature table, in a fixed order.
CALENDAR = ["dow", "month", "quarter", "day_of_year", "week_of_year", "is_weekend", "is_month_start", "is_month_end", "year"]
FOURIER = [f"{fn}_{per}_{k}" for per in ("week", "year") for k in range(1, 4) for fn in ("sin", "cos")]
LAGS = [f"demand_lag_{n}" for n in spec.LAG_DAYS]
ROLLING = [f"rolling_{s}_{w}" for s in ("mean", "std", "max") for w in spec.ROLLING_WINDOWS]
MODEL_INPUTS = (
    ["price", "promotion", "stockout"]
    + CALENDAR
    + FOURIER
    + LAGS
    + ROLLING
    + ["demand_trend_28", "category_enc", "promo_x_lag7", "weekend_x_roll7"]
)


def build_feature_table(panel: DataFrame, codes: DataFrame | None = None) -> DataFrame:
    """The feature table: the panel columns, the raw demand and 39 features.

    demand is imputed, then clipped to per-series 1%/99% quantiles of the
    imputed values; the original is kept as `demand_raw`. All window features
    read the cleaned demand. `codes` fixes the category codes (for example
    those of an earlier build); by default they come from this panel.
    """
    imputed = cleaning.impute_demand(panel, out="_imp")
    cleaned = cleaning.winsorize(imputed, value="_imp", out="_clean")
    base = cleaned.withColumn("demand_raw", F.col("demand")).withColumn("demand", F.col("_clean")).drop("_imp", "_clean")
    d = F.col(spec.DATE)
    # Calendar columns come last, so that the series windows need not carry them.
    feats = add_window_features(base).select("*", *calendar_columns(d), *fourier_columns(d))
    feats = encode_category(feats, category_codes(panel) if codes is None else codes)
    feats = feats.withColumn("promo_x_lag7", F.col("promotion") * F.col("demand_lag_7")).withColumn(
        "weekend_x_roll7", F.col("is_weekend") * F.col("rolling_mean_7")
    )
    return feats.select(*spec.PANEL_COLUMNS, "demand_raw", *[c for c in MODEL_INPUTS if c not in ("price", "promotion", "stockout")])


def model_rows(features: DataFrame, inputs: list[str] | None = None) -> DataFrame:
    """Feature rows usable by a model: every input and the target non-null."""
    cols = inputs or MODEL_INPUTS
    return features.dropna(subset=[*cols, "demand"])
