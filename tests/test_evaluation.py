"""Forecast evaluation operators: reference SQL on sf0.01 and hand-worked cases."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from panelcast.operators import evaluation
from panelcast.operators import evaluation_sql as ES
from panelcast.operators import panel_sql as S
from panelcast.plans import workload as W
from tests.oracle import assert_same, run_sql

FK = ["store_id", "sku_id", "target_date"]
CASES = [
    (W.current_forecasts, ES.CURRENT_FORECASTS_SQL, ["model", *FK]),
    (W.align_predictions, ES.ALIGNED_PREDICTIONS_SQL, ["model", *FK]),
    (W.forecast_metrics, ES.FORECAST_METRICS_SQL, ["model"]),
    (W.series_forecast_metrics, ES.SERIES_FORECAST_METRICS_SQL, ["model", "store_id", "sku_id"]),
    (W.ensemble_weights, ES.ENSEMBLE_WEIGHTS_SQL, ["model"]),
    (W.weighted_ensemble, ES.WEIGHTED_ENSEMBLE_SQL, FK),
    (W.evaluate_forecast_runs, ES.EVALUATE_FORECAST_RUNS_SQL, ["model"]),
    (W.leaderboard, ES.LEADERBOARD_SQL, ["model"]),
    (W.best_model, ES.BEST_MODEL_SQL, ["metric"]),
    (W.forecast_overlay, ES.FORECAST_OVERLAY_SQL, FK),
    (W.run_log, ES.RUN_LOG_SQL, ["run_id"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql, keys):
    assert_same(job(spark, sf001), S.PANEL_CTES + ES.FORECAST_CTES + sql, sf001, keys)


def test_residual_moments_and_histogram(spark, sf001):
    got = W.residual_profile(spark, sf001).toPandas()
    want = run_sql(S.PANEL_CTES + ES.FORECAST_CTES + ES.RESIDUAL_MOMENTS_SQL, sf001).set_index("model")
    for model, g in got.groupby("model"):
        assert len(g) == 40
        assert np.isclose(g["mean_residual"].iloc[0], want.loc[model, "mean_residual"])
        assert np.isclose(g["std_residual"].iloc[0], want.loc[model, "std_residual"])
    aligned = W.align_predictions(spark, sf001).groupBy("model").count().toPandas().set_index("model")
    sums = got.groupby("model")["n"].sum()
    assert (sums.sort_index() == aligned["count"].sort_index()).all()


def test_error_drift_statistics(spark, sf001):
    got = W.error_drift(spark, sf001).toPandas().set_index("model")
    want = run_sql(S.PANEL_CTES + ES.FORECAST_CTES + ES.ERROR_DRIFT_SQL, sf001).set_index("model")
    assert sorted(got.index) == sorted(want.index)
    for c in ["ref_mae", "cur_mae", "mae_change_pct", "t_stat"]:
        assert np.allclose(got.loc[want.index, c], want[c])
    assert ((got["p_value"] >= 0) & (got["p_value"] <= 1)).all()
    assert (got["drift_detected"] == (got["p_value"] < 0.05)).all()


def _pairs(spark, rows):
    return spark.createDataFrame(rows, "model string, store_id long, sku_id long, target_date date, actual double, prediction double")


def test_metrics_hand_worked(spark):
    d = dt.date(2023, 1, 1)
    pairs = _pairs(spark, [("m", 1, 1, d, 10.0, 12.0), ("m", 1, 2, d, 0.0, 1.0), ("m", 1, 3, d, 20.0, 16.0)])
    r = evaluation.forecast_metrics(pairs).first()
    assert r.n_pairs == 3
    assert round(r.rmse, 4) == 2.6458 and round(r.mae, 4) == 2.3333 and round(r.mape, 4) == 20.0


def test_weights_and_ensemble_hand_worked(spark):
    d = dt.date(2023, 1, 1)
    # Model a has errors of 1, model b of 3, on the same two rows.
    aligned = _pairs(
        spark,
        [("a", 1, 1, d, 11.0, 10.0), ("b", 1, 1, d, 11.0, 14.0), ("a", 1, 2, d, 5.0, 6.0), ("b", 1, 2, d, 5.0, 2.0)],
    )
    w = {r.model: r.weight for r in evaluation.ensemble_weights(aligned).collect()}
    assert np.isclose(w["a"], 0.75) and np.isclose(w["b"], 0.25)
    weights = spark.createDataFrame([("a", 1.0, 0.75), ("b", 3.0, 0.25)], "model string, rmse double, weight double")
    rows = _pairs(spark, [("a", 1, 1, d, 0.0, 10.0), ("b", 1, 1, d, 0.0, 20.0)])
    assert np.isclose(evaluation.weighted_ensemble(rows, weights).first().prediction, 12.5)


def test_stacking_meets_kkt(spark, sf001):
    aligned = W.align_predictions(spark, sf001)
    scored, coefs = evaluation.stacking_ensemble(aligned)
    c = {r.term: r.value for r in coefs.collect()}
    models = sorted(k for k in c if k != "intercept")
    wide = aligned.groupBy(*FK).pivot("model", models).agg({"prediction": "first", "actual": "first"}).toPandas()
    wide = wide.sort_values(["target_date", "store_id", "sku_id"]).reset_index(drop=True)
    n_fit = int(np.floor(0.7 * len(wide)))
    fit = wide.iloc[:n_fit]
    X = fit[[f"{m}_first(prediction)" for m in models]].to_numpy()
    y = fit[f"{models[0]}_first(actual)"].to_numpy()
    coef = np.array([c[m] for m in models])
    resid = y - c["intercept"] - X @ coef
    assert abs(resid.sum()) < 1e-6 * len(y) * max(1.0, np.abs(y).mean())
    grad = X.T @ resid - 1.0 * coef  # minus half the gradient of the objective
    scale = np.abs(X.T @ y).max()
    for k in range(len(models)):
        if coef[k] > 1e-9:
            assert abs(grad[k]) < 1e-6 * scale
        else:
            assert grad[k] < 1e-6 * scale
    assert coef.min() >= 0
    assert scored.count() == len(wide) - n_fit
