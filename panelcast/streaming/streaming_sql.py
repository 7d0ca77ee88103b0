"""Reference SQL (DuckDB dialect) for the final tables of the streaming jobs.

Bodies follow `panel_sql.PANEL_CTES` (and `evaluation_sql.FORECAST_CTES` for
the accuracy monitor). The stream's final tables equal these batch results.
"""

STREAMED_PANEL_ROWS_SQL = """
SELECT store_id, sku_id, sale_date, demand, price, promotion, stockout, category, region, loaded_at FROM valid
"""

STORE_DAILY_TOTALS_SQL = """
, ct AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id, sku_id, sale_date ORDER BY loaded_at DESC) AS rn
    FROM feed WHERE epoch_us(loaded_at) < CAST(sale_date - DATE '1970-01-01' + 15 AS BIGINT) * 86400000000
  ) WHERE rn = 1
)
SELECT store_id, sale_date, coalesce(sum(demand), 0.0) AS total_demand, count(*) AS n_series,
  count(*) FILTER (WHERE demand IS NULL) AS n_null
FROM ct WHERE demand IS NULL OR demand >= 0 GROUP BY ALL
"""

WEEKLY_ACCURACY_SQL = """
SELECT model, CAST(target_date - (isodow(target_date) - 1) * INTERVAL 1 DAY AS DATE) AS week_start,
  count(*) AS n_pairs, avg(abs(actual - prediction)) AS mae
FROM pairs GROUP BY ALL
"""
