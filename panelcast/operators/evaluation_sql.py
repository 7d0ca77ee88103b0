"""Reference SQL (DuckDB dialect) for the forecast evaluation operators.

Each body follows `panel_sql.PANEL_CTES` plus `FORECAST_CTES`, which define the
current forecasts `cf`, the non-null actuals `act`, the scored pairs `pairs`
and the common rows `al`.
"""

FORECAST_CTES = """
, ok AS (SELECT run_id, created_at FROM model_runs WHERE status = 'ok'),
fc AS (
  SELECT run_id, model, store_id, sku_id, target_date,
         CASE WHEN isnan(prediction) THEN NULL ELSE prediction END AS prediction
  FROM forecasts
),
cf AS (
  SELECT model, run_id, store_id, sku_id, target_date, prediction FROM (
    SELECT fc.*, row_number() OVER (PARTITION BY model, store_id, sku_id, target_date ORDER BY ok.created_at DESC) AS rn
    FROM fc JOIN ok ON ok.run_id = fc.run_id) WHERE rn = 1
),
act AS (SELECT store_id, sku_id, sale_date AS target_date, demand AS actual FROM valid WHERE demand IS NOT NULL),
pairs AS (
  SELECT cf.model, cf.store_id, cf.sku_id, cf.target_date, act.actual, cf.prediction
  FROM cf JOIN act ON act.store_id = cf.store_id AND act.sku_id = cf.sku_id AND act.target_date = cf.target_date
  WHERE cf.prediction IS NOT NULL
),
common AS (
  SELECT store_id, sku_id, target_date FROM cf GROUP BY ALL
  HAVING count(prediction) = (SELECT count(DISTINCT model) FROM cf)
),
al AS (
  SELECT cf.model, cf.store_id, cf.sku_id, cf.target_date, act.actual, cf.prediction
  FROM cf
  JOIN act ON act.store_id = cf.store_id AND act.sku_id = cf.sku_id AND act.target_date = cf.target_date
  JOIN common c ON c.store_id = cf.store_id AND c.sku_id = cf.sku_id AND c.target_date = cf.target_date
)
"""

_METRICS = """count(*) AS n_pairs, sqrt(avg((actual - prediction) * (actual - prediction))) AS rmse,
  avg(abs(actual - prediction)) AS mae,
  avg(CASE WHEN abs(actual) > 1e-8 THEN abs(actual - prediction) / abs(actual) END) * 100 AS mape"""

CURRENT_FORECASTS_SQL = " SELECT * FROM cf"

ALIGNED_PREDICTIONS_SQL = " SELECT * FROM al"

FORECAST_METRICS_SQL = f" SELECT model, {_METRICS} FROM pairs GROUP BY model"

SERIES_FORECAST_METRICS_SQL = f" SELECT model, store_id, sku_id, {_METRICS} FROM pairs GROUP BY ALL"

BOARD_CTES = f"""
, pm AS (SELECT model, {_METRICS} FROM al GROUP BY model),
w AS (
  SELECT model, round_even(rmse, 4) AS rmse,
         (1 / (round_even(rmse, 4) + 1e-8)) / sum(1 / (round_even(rmse, 4) + 1e-8)) OVER () AS weight
  FROM pm
),
ens AS (
  SELECT store_id, sku_id, target_date, any_value(actual) AS actual, greatest(sum(weight * prediction), 0.0) AS prediction
  FROM al JOIN w ON w.model = al.model GROUP BY ALL
),
em AS (SELECT 'weighted_ensemble' AS model, {_METRICS} FROM ens),
board AS (
  SELECT model, n_pairs AS n_rows, rmse, mae, mape,
         CAST(row_number() OVER (ORDER BY rmse, model) AS INTEGER) AS rank_pos
  FROM (SELECT * FROM pm UNION ALL SELECT * FROM em)
)
"""

ENSEMBLE_WEIGHTS_SQL = BOARD_CTES + " SELECT model, rmse, weight FROM w"

WEIGHTED_ENSEMBLE_SQL = BOARD_CTES + " SELECT * FROM ens"

EVALUATE_FORECAST_RUNS_SQL = BOARD_CTES + " SELECT * FROM board"

LEADERBOARD_SQL = (
    BOARD_CTES
    + """ SELECT rank_pos, model, round_even(rmse, 3) AS rmse, round_even(mae, 3) AS mae, round_even(mape, 3) AS mape, n_rows,
  (SELECT CAST(count(DISTINCT target_date) AS INTEGER) FROM al) AS horizon_days FROM board"""
)

BEST_MODEL_SQL = (
    BOARD_CTES
    + """, lv AS (
  SELECT model, 'rmse' AS metric, rmse AS v FROM board UNION ALL SELECT model, 'mae', mae FROM board
  UNION ALL SELECT model, 'mape', mape FROM board
)
SELECT metric, arg_min(model, (v, model)) AS model, min(v) AS best_value FROM lv WHERE v IS NOT NULL GROUP BY metric"""
)

FORECAST_OVERLAY_SQL = """
, k AS (SELECT DISTINCT store_id, sku_id, target_date FROM cf)
SELECT k.store_id, k.sku_id, k.target_date, act.actual,
  (SELECT prediction FROM cf WHERE cf.model = 'arima' AND cf.store_id = k.store_id AND cf.sku_id = k.sku_id AND cf.target_date = k.target_date) AS arima,
  (SELECT prediction FROM cf WHERE cf.model = 'sarimax' AND cf.store_id = k.store_id AND cf.sku_id = k.sku_id AND cf.target_date = k.target_date) AS sarimax,
  (SELECT prediction FROM cf WHERE cf.model = 'ridge' AND cf.store_id = k.store_id AND cf.sku_id = k.sku_id AND cf.target_date = k.target_date) AS ridge,
  (SELECT prediction FROM cf WHERE cf.model = 'gbt' AND cf.store_id = k.store_id AND cf.sku_id = k.sku_id AND cf.target_date = k.target_date) AS gbt
FROM k LEFT JOIN act ON act.store_id = k.store_id AND act.sku_id = k.sku_id AND act.target_date = k.target_date
"""

RUN_LOG_SQL = f"""
, own AS (SELECT DISTINCT run_id, store_id, sku_id, target_date, prediction FROM fc WHERE prediction IS NOT NULL),
rp AS (
  SELECT own.run_id, act.actual, own.prediction FROM own
  JOIN act ON act.store_id = own.store_id AND act.sku_id = own.sku_id AND act.target_date = own.target_date
),
rm AS (SELECT run_id, {_METRICS} FROM rp GROUP BY run_id)
SELECT r.run_id, r.model, r.family, r.status, r.params, r.created_at, coalesce(rm.n_pairs, 0) AS n_pairs,
  rm.rmse, rm.mae, rm.mape,
  EXISTS (SELECT 1 FROM model_runs o WHERE o.model = r.model AND o.status = 'ok' AND o.created_at > r.created_at) AS superseded
FROM model_runs r LEFT JOIN rm ON rm.run_id = r.run_id
"""

RESIDUAL_MOMENTS_SQL = """
 SELECT model, avg(actual - prediction) AS mean_residual, stddev_pop(actual - prediction) AS std_residual
 FROM al GROUP BY model
"""

ERROR_DRIFT_SQL = """
, e AS (
  SELECT model, abs(actual - prediction) AS err,
    CASE WHEN target_date BETWEEN DATE '2023-01-01' AND DATE '2023-03-31' THEN 'ref'
         WHEN target_date BETWEEN DATE '2023-04-01' AND DATE '2023-06-30' THEN 'cur' END AS period
  FROM pairs
),
g AS (
  SELECT model,
    count(*) FILTER (WHERE period = 'ref') AS n_ref, count(*) FILTER (WHERE period = 'cur') AS n_cur,
    avg(err) FILTER (WHERE period = 'ref') AS ref_mae, avg(err) FILTER (WHERE period = 'cur') AS cur_mae,
    var_samp(err) FILTER (WHERE period = 'ref') AS v_ref, var_samp(err) FILTER (WHERE period = 'cur') AS v_cur
  FROM e GROUP BY model
)
SELECT model, ref_mae, cur_mae, (cur_mae - ref_mae) * 100 / (ref_mae + 1e-8) AS mae_change_pct,
  (ref_mae - cur_mae) / sqrt(v_ref / n_ref + v_cur / n_cur) AS t_stat
FROM g WHERE n_ref >= 2 AND n_cur >= 2
"""
