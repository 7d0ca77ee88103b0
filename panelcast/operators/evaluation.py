"""Scoring, combining and ranking forecasts against actual demand.

Every forecaster's output is a long table (model, store_id, sku_id, date,
prediction); these operators never depend on which model produced a row.
Forecasts are matched to actuals by key and date, never by position.

Scale notes: actual demand at a (series, day) is the current valid feed row,
so actuals need no densified panel; the feed read is restricted to the
forecast date range, which reaches the Parquet scan as a pushed filter. Per
row work joins on (store, SKU, day) once; "all models cover this row" is a
window count over that same partitioning, not a second join. Ensemble weights
and stacking coefficients are model-sized and are the only values that reach
the driver.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast import spec
from panelcast.functions.distributions import t_two_sided_p
from panelcast.functions.joins import lookup_join
from panelcast.functions.stats import attach, equal_width_bins
from panelcast.operators.ingest import ingest_demand_feed
from panelcast.session import stable

FKEYS = ["store_id", "sku_id", "target_date"]
EPS = 1e-8


def current_forecasts(forecasts: DataFrame, runs: DataFrame) -> DataFrame:
    """The forecast each model stands by: per key, the row of the latest ok run that has it.

    Repeated identical rows count once. A partial rerun replaces only the
    keys it covers.
    """
    ok = runs.where(F.col("status") == "ok").select("run_id", "created_at")
    rows = lookup_join(forecasts, ok, ["run_id"], "inner")
    latest = rows.groupBy("model", *FKEYS).agg(
        F.max_by("run_id", "created_at").alias("run_id"), F.max_by("prediction", "created_at").alias("prediction")
    )
    return latest.select("model", "run_id", *FKEYS, "prediction")


def forecast_date_range(forecasts: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    """First and last target day of a forecast table (two scalars to the driver)."""
    row = forecasts.agg(F.min("target_date").alias("lo"), F.max("target_date").alias("hi")).first()
    return (row.lo, row.hi) if row is not None else (None, None)


def actuals(feed: DataFrame, stores: DataFrame, skus: DataFrame, lo: dt.date | None = None, hi: dt.date | None = None) -> DataFrame:
    """Actual demand per series day (`store_id, sku_id, target_date, actual`), non-null only.

    The value is the panel's demand: the current valid feed row of that day.
    With bounds, only those days are read from the feed.
    """
    rows = feed
    if lo is not None and hi is not None:
        rows = feed.where(F.col(spec.DATE).between(F.lit(lo), F.lit(hi)))
    cur = ingest_demand_feed(rows, stores, skus)
    return cur.where(F.col("demand").isNotNull()).select(
        "store_id", "sku_id", F.col(spec.DATE).alias("target_date"), F.col("demand").alias("actual")
    )


def scored_pairs(current: DataFrame, actual: DataFrame) -> DataFrame:
    """Forecast rows with their actual, where both prediction and actual are known."""
    return current.where(F.col("prediction").isNotNull()).join(actual, FKEYS, "inner")


def align_predictions(current: DataFrame, actual: DataFrame) -> DataFrame:
    """Rows that every model covers, with actual and each model's prediction.

    A row is common when its actual is known and every model present in the
    current forecasts has a non-null prediction for it.
    """
    n_models = current.agg(F.count_distinct("model").alias("_models"))
    joined = current.join(actual, FKEYS, "inner")
    covered = F.count("prediction").over(Window.partitionBy(*FKEYS))
    counted = attach(joined.withColumn("_cov", covered), n_models)
    return counted.where(F.col("_cov") == F.col("_models")).select("model", *FKEYS, "actual", "prediction")


def metric_columns(actual: Column | None = None, prediction: Column | None = None) -> list[Column]:
    """n_pairs, rmse, mae and mape (percent, over |actual| > 1e-8) as aggregates."""
    a = F.col("actual") if actual is None else actual
    p = F.col("prediction") if prediction is None else prediction
    e = a - p
    return [
        F.count(F.lit(1)).alias("n_pairs"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
        (F.avg(F.when(F.abs(a) > EPS, F.abs(e) / F.abs(a))) * 100).alias("mape"),
    ]


def forecast_metrics(pairs: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Accuracy per model (and optional extra keys) over scored pairs."""
    return pairs.groupBy("model", *(by or [])).agg(*metric_columns())


def ensemble_weights(aligned: DataFrame) -> DataFrame:
    """Inverse-RMSE weights from each model's RMSE rounded half to even to 4 decimals."""
    rmse = aligned.groupBy("model").agg(F.bround(F.sqrt(F.avg(F.pow(F.col("actual") - F.col("prediction"), 2))), 4).alias("rmse"))
    raw = F.lit(1.0) / (F.col("rmse") + F.lit(EPS))
    return rmse.select("model", "rmse", (raw / F.sum(raw).over(Window.partitionBy())).alias("weight"))


def weighted_ensemble(aligned: DataFrame, weights: DataFrame) -> DataFrame:
    """max(0, sum of weight x prediction) per common row; weights are model-sized."""
    combined = lookup_join(aligned, weights.select("model", "weight"), ["model"], "inner").groupBy(*FKEYS).agg(
        F.first("actual").alias("actual"), F.sum(F.col("weight") * F.col("prediction")).alias("_s")
    )
    return combined.select(*FKEYS, "actual", F.greatest(F.col("_s"), F.lit(0.0)).alias("prediction"))


def evaluate_forecast_runs(aligned: DataFrame) -> DataFrame:
    """Leaderboard rows: each model and the weighted ensemble, scored on common rows."""
    per_model = aligned.groupBy("model").agg(*metric_columns())
    ens = weighted_ensemble(aligned, ensemble_weights(aligned))
    ens_metrics = ens.agg(*metric_columns()).withColumn("model", F.lit("weighted_ensemble"))
    rows = per_model.unionByName(ens_metrics)
    rank = F.row_number().over(Window.orderBy(F.col("rmse").asc_nulls_last(), "model")).cast("int")
    return rows.select("model", F.col("n_pairs").alias("n_rows"), "rmse", "mae", "mape", rank.alias("rank_pos"))


def leaderboard(board: DataFrame, aligned: DataFrame) -> DataFrame:
    """Display leaderboard: metrics rounded to 3 decimals, with the forecast horizon in days."""
    horizon = aligned.agg(F.count_distinct("target_date").cast("int").alias("horizon_days"))
    out = attach(board, horizon)
    return out.select(
        "rank_pos", "model", *[F.bround(c, 3).alias(c) for c in ("rmse", "mae", "mape")], "n_rows", "horizon_days"
    )


def best_model(board: DataFrame) -> DataFrame:
    """Per metric, the model with the smallest non-null value (ties: smaller name)."""
    metrics = ["rmse", "mae", "mape"]
    long = board.select(
        "model",
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("v")) for m in metrics])).alias("x"),
    ).select("model", "x.metric", "x.v")
    best = long.where(F.col("v").isNotNull()).groupBy("metric").agg(F.min_by(F.struct("model", "v"), F.struct("v", "model")).alias("b"))
    return best.select("metric", F.col("b.model").alias("model"), F.col("b.v").alias("best_value"))


def forecast_overlay(current: DataFrame, actual: DataFrame, models: list[str]) -> DataFrame:
    """Actual demand beside each named model's current prediction, per series day."""
    wide = current.groupBy(*FKEYS).pivot("model", models).agg(F.first("prediction"))
    return wide.join(actual, FKEYS, "left").select(*FKEYS, "actual", *models)


def residual_profile(aligned: DataFrame, bins: int = 40) -> DataFrame:
    """Per model: mean and population std of residuals and a histogram of them."""
    res = aligned.withColumn("residual", F.col("actual") - F.col("prediction"))
    stats = res.groupBy("model").agg(F.avg("residual").alias("mean_residual"), F.stddev_pop("residual").alias("std_residual"))
    hist = equal_width_bins(res, "residual", bins, ["model"])
    return hist.join(stats, "model", "inner").select(
        "model", "bin", "bin_start", "bin_end", "n", "mean_residual", "std_residual"
    )


def error_drift(
    pairs: DataFrame,
    ref: tuple[dt.date, dt.date] = (dt.date(2023, 1, 1), dt.date(2023, 3, 31)),
    cur: tuple[dt.date, dt.date] = (dt.date(2023, 4, 1), dt.date(2023, 6, 30)),
) -> DataFrame:
    """Change in mean absolute error between two periods, with a Welch t-test.

    t = (ref_mae - cur_mae) / sqrt(v_ref/n_ref + v_cur/n_cur), negative when
    errors grow; the p-value uses Welch-Satterthwaite degrees of freedom.
    """
    d = F.col("target_date")
    err = F.abs(F.col("actual") - F.col("prediction"))
    in_ref = d.between(F.lit(ref[0]), F.lit(ref[1]))
    in_cur = d.between(F.lit(cur[0]), F.lit(cur[1]))
    g = pairs.groupBy("model").agg(
        F.count(F.when(in_ref, err)).alias("n_ref"),
        F.count(F.when(in_cur, err)).alias("n_cur"),
        F.avg(F.when(in_ref, err)).alias("ref_mae"),
        F.avg(F.when(in_cur, err)).alias("cur_mae"),
        F.var_samp(F.when(in_ref, err)).alias("v_ref"),
        F.var_samp(F.when(in_cur, err)).alias("v_cur"),
    ).where((F.col("n_ref") >= 2) & (F.col("n_cur") >= 2))
    a = F.col("v_ref") / F.col("n_ref")
    b = F.col("v_cur") / F.col("n_cur")
    t = F.try_divide(F.col("ref_mae") - F.col("cur_mae"), F.sqrt(a + b))
    dof = F.try_divide(F.pow(a + b, 2), F.pow(a, 2) / (F.col("n_ref") - 1) + F.pow(b, 2) / (F.col("n_cur") - 1))
    out = g.withColumn("t_stat", t).withColumn("_df", dof)
    p = t_two_sided_p(F.col("t_stat"), F.col("_df"))
    out = out.withColumn("p_value", p)
    return out.select(
        "model",
        "ref_mae",
        "cur_mae",
        ((F.col("cur_mae") - F.col("ref_mae")) * 100 / (F.col("ref_mae") + F.lit(EPS))).alias("mae_change_pct"),
        "t_stat",
        "p_value",
        (F.col("p_value") < 0.05).alias("drift_detected"),
    )


def run_log(runs: DataFrame, forecasts: DataFrame, actual: DataFrame) -> DataFrame:
    """One record per model run: parameters, status, own-forecast accuracy, superseded flag."""
    own = forecasts.dropDuplicates(["run_id", *FKEYS]).where(F.col("prediction").isNotNull())
    pairs = own.join(actual, FKEYS, "inner")
    m = pairs.groupBy("run_id").agg(*metric_columns())
    later = runs.alias("r").join(
        runs.where(F.col("status") == "ok").select(F.col("model").alias("_m"), F.col("created_at").alias("_c")),
        (F.col("_m") == F.col("r.model")) & (F.col("_c") > F.col("r.created_at")),
        "left",
    ).groupBy("r.run_id").agg(F.count("_c").alias("_later"))
    out = runs.join(m, "run_id", "left").join(later, "run_id", "left")
    return out.select(
        "run_id", "model", "family", "status", "params", "created_at",
        F.coalesce(F.col("n_pairs"), F.lit(0)).cast("long").alias("n_pairs"),
        "rmse", "mae", "mape",
        (F.coalesce(F.col("_later"), F.lit(0)) > 0).alias("superseded"),
    )


def _common_row_position(aligned: DataFrame) -> DataFrame:
    """Zero-based position of each common row in (target_date, store_id, sku_id) order.

    Built from per-day and per-(day, store) counts with small windows, so no
    window spans all rows in one task.
    """
    rows = aligned.select(*FKEYS, "actual").distinct()
    per_day = rows.groupBy("target_date").agg(F.count(F.lit(1)).alias("_nd"))
    day_off = per_day.select(
        "target_date",
        F.coalesce(F.sum("_nd").over(Window.orderBy("target_date").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_od"),
    )
    per_store = rows.groupBy("target_date", "store_id").agg(F.count(F.lit(1)).alias("_ns"))
    store_off = per_store.select(
        "target_date",
        "store_id",
        F.coalesce(
            F.sum("_ns").over(Window.partitionBy("target_date").orderBy("store_id").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_os"),
    )
    rn = F.row_number().over(Window.partitionBy("target_date", "store_id").orderBy("sku_id")) - 1
    pos = rows.withColumn("_r", rn).join(day_off, "target_date").join(store_off, ["target_date", "store_id"])
    return pos.select(*FKEYS, "actual", (F.col("_od") + F.col("_os") + F.col("_r")).alias("pos"))


def _nnls_ridge(gram: np.ndarray, rhs: np.ndarray, alpha: float) -> np.ndarray:
    """argmin over c >= 0 of c'(G + aI)c - 2 r'c, by an active-set method (Lawson-Hanson on the normal form)."""
    k = len(rhs)
    q = gram + alpha * np.eye(k)
    passive = np.zeros(k, dtype=bool)
    c = np.zeros(k)
    for _ in range(10 * k + 10):
        grad = rhs - q @ c
        cand = (~passive) & (grad > 1e-12 * max(1.0, np.abs(rhs).max()))
        if not cand.any():
            break
        passive[np.argmax(np.where(cand, grad, -np.inf))] = True
        while True:
            z = np.zeros(k)
            idx = np.where(passive)[0]
            z[idx] = np.linalg.solve(q[np.ix_(idx, idx)], rhs[idx])
            if (z[idx] > 0).all():
                c = z
                break
            neg = idx[z[idx] <= 0]
            step = np.min(c[neg] / (c[neg] - z[neg]))
            c = c + step * (z - c)
            passive &= c > 1e-15
            c[~passive] = 0.0
    return c


def stacking_ensemble(aligned: DataFrame, alpha: float = 1.0, fit_share: float = 0.7) -> tuple[DataFrame, DataFrame]:
    """Non-negative ridge stack of the models, fitted on the earlier share of common rows.

    The free intercept is handled by centring; the centred Gram matrix and
    cross products are Spark aggregates (models x models numbers), solved on
    the driver. Returns (scored rows, coefficients).
    """
    aligned = stable(aligned)
    models = sorted(r.model for r in aligned.select("model").distinct().collect())
    wide = aligned.groupBy(*FKEYS).pivot("model", models).agg(F.first("prediction"))
    pos = _common_row_position(aligned)
    rows = wide.join(pos, FKEYS, "inner")
    m_total = rows.count()
    cut = int(np.floor(fit_share * m_total))
    fit = rows.where(F.col("pos") < cut)
    sums = [F.sum(F.col(a) * F.col(b)).alias(f"g_{i}_{j}") for i, a in enumerate(models) for j, b in enumerate(models) if j >= i]
    sums += [F.sum(F.col(a) * F.col("actual")).alias(f"r_{i}") for i, a in enumerate(models)]
    sums += [F.sum(F.col(a)).alias(f"s_{i}") for i, a in enumerate(models)]
    agg = fit.agg(F.count(F.lit(1)).alias("n"), F.sum("actual").alias("sa"), *sums).first()
    k = len(models)
    n = agg["n"] or 0
    if n == 0:
        coef = np.zeros(k)
        intercept = 0.0
    else:
        mean_p = np.array([agg[f"s_{i}"] / n for i in range(k)])
        mean_a = agg["sa"] / n
        gram = np.zeros((k, k))
        for i in range(k):
            for j in range(i, k):
                gram[i, j] = gram[j, i] = agg[f"g_{i}_{j}"] - n * mean_p[i] * mean_p[j]
        rhs = np.array([agg[f"r_{i}"] - n * mean_p[i] * mean_a for i in range(k)])
        coef = _nnls_ridge(gram, rhs, alpha)
        intercept = float(mean_a - mean_p @ coef)
    stacked = F.lit(intercept)
    for c, name in zip(coef, models):
        stacked = stacked + F.lit(float(c)) * F.col(name)
    scored = rows.where(F.col("pos") >= cut).select(
        *FKEYS, "actual", F.greatest(stacked, F.lit(0.0)).alias("prediction")
    )
    spark = aligned.sparkSession
    coefs = spark.createDataFrame(
        [("intercept", intercept)] + [(mname, float(c)) for mname, c in zip(models, coef)], "term string, value double"
    )
    return scored, coefs
