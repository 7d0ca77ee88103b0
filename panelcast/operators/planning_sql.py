"""Reference SQL (DuckDB dialect) for the planning figures, after `PANEL_CTES` and `FORECAST_CTES`."""

from panelcast.operators.evaluation_sql import BOARD_CTES

ACCURACY_BY_LEVEL_SQL = """
, named AS (
  SELECT al.*, p.category, p.region FROM al
  JOIN p ON p.store_id = al.store_id AND p.sku_id = al.sku_id AND p.sale_date = al.target_date
),
items AS (
  SELECT *, 'total' AS level, 'all' AS item FROM named
  UNION ALL SELECT *, 'region', region FROM named
  UNION ALL SELECT *, 'category', category FROM named
  UNION ALL SELECT *, 'store', CAST(store_id AS VARCHAR) FROM named
),
days AS (
  SELECT model, level, item, target_date, sum(actual) AS a, sum(prediction) AS f FROM items GROUP BY ALL
)
SELECT model, level, item, count(*) AS n_days, sqrt(avg((a - f) * (a - f))) AS rmse, avg(abs(a - f)) AS mae,
       100 * avg(CASE WHEN abs(a) > 1e-8 THEN abs(a - f) / abs(a) END) AS mape,
       CASE WHEN sum(a) <> 0 THEN 100 * (sum(f) - sum(a)) / sum(a) END AS bias_pct
FROM days GROUP BY model, level, item
"""

SAFETY_STOCK_SQL = BOARD_CTES + """
, days AS (
  SELECT ens.*, p.stockout FROM ens
  JOIN p ON p.store_id = ens.store_id AND p.sku_id = ens.sku_id AND p.sale_date = ens.target_date
),
weeks AS (
  SELECT a.store_id, a.sku_id, a.target_date, sum(b.actual - b.prediction) AS shortfall, sum(b.prediction) AS forecast
  FROM days a JOIN days b ON b.store_id = a.store_id AND b.sku_id = a.sku_id
    AND b.target_date BETWEEN a.target_date AND a.target_date + 6 AND b.stockout = 0
  GROUP BY ALL HAVING count(*) = 7
)
SELECT s.store_id, s.sku_id, count(w.shortfall) AS n_windows, avg(w.forecast) AS mean_forecast,
       CASE WHEN count(w.shortfall) > 0 THEN greatest(0, quantile_cont(w.shortfall, 0.95)) END AS safety_stock
FROM (SELECT DISTINCT store_id, sku_id FROM days) s
LEFT JOIN weeks w ON w.store_id = s.store_id AND w.sku_id = s.sku_id
GROUP BY s.store_id, s.sku_id
"""
