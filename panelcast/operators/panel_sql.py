"""Reference SQL (DuckDB dialect) for the ingestion and panel operators.

Each constant states, in plain SQL over the raw tables `demand_daily`,
`store_master` and `sku_catalog`, what the matching operator returns. Tests run
it in DuckDB and compare the result with the Spark operator. `PANEL_CTES`
defines the common steps; the query constants are bodies that follow it.
"""

# Common table expressions: the NaN-free feed, the current row per key, the
# validated rows with canonical attributes, and the dense panel `p`.
PANEL_CTES = """
WITH feed AS (
  SELECT store_id, sku_id, sale_date,
         CASE WHEN isnan(demand) THEN NULL ELSE demand END AS demand,
         CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
         promotion, stockout, loaded_at
  FROM demand_daily
),
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id, sku_id, sale_date ORDER BY loaded_at DESC) AS rn
    FROM feed) WHERE rn = 1
),
classified AS (
  SELECT c.store_id, c.sku_id, c.sale_date, c.demand, c.price, c.promotion, c.stockout,
         k.category, s.region, c.loaded_at,
         CASE WHEN c.demand < 0 THEN 'negative_demand'
              WHEN s.store_id IS NULL THEN 'unknown_store'
              WHEN k.sku_id IS NULL THEN 'unknown_sku' END AS reason
  FROM cur c
  LEFT JOIN store_master s ON s.store_id = c.store_id
  LEFT JOIN sku_catalog k ON k.sku_id = c.sku_id
),
valid AS (SELECT * EXCLUDE (reason) FROM classified WHERE reason IS NULL),
bounds AS (
  SELECT store_id, sku_id, min(sale_date) AS lo, max(sale_date) AS hi,
         any_value(category) AS category, any_value(region) AS region
  FROM valid GROUP BY store_id, sku_id
),
spine AS (
  SELECT store_id, sku_id, CAST(d AS DATE) AS sale_date, category, region
  FROM bounds, LATERAL unnest(generate_series(lo::TIMESTAMP, hi::TIMESTAMP, INTERVAL 1 DAY)) AS t(d)
),
p AS (
  SELECT sp.store_id, sp.sku_id, sp.sale_date, v.demand, v.price,
         CAST(coalesce(v.promotion, 0) AS INTEGER) AS promotion,
         CAST(coalesce(v.stockout, 0) AS INTEGER) AS stockout,
         sp.category, sp.region
  FROM spine sp LEFT JOIN valid v
    ON v.store_id = sp.store_id AND v.sku_id = sp.sku_id AND v.sale_date = sp.sale_date
)
"""

INGESTED_ROWS_SQL = """
SELECT store_id, sku_id, sale_date, demand, price, promotion, stockout, category, region, loaded_at
FROM valid
"""

QUARANTINED_ROWS_SQL = """
SELECT store_id, sku_id, sale_date, demand, loaded_at, reason FROM classified WHERE reason IS NOT NULL
"""

DENSE_PANEL_SQL = "SELECT * FROM p"

OBSERVED_ROWS_SQL = "SELECT * FROM p WHERE demand IS NOT NULL AND stockout = 0"

SERIES_HEALTH_SQL = """
, loads AS (
  SELECT store_id, sku_id, sale_date, count(DISTINCT loaded_at) AS n_loads,
         count(DISTINCT CASE WHEN CAST(timezone('UTC', loaded_at) AS DATE) - sale_date > 1
                             THEN loaded_at END) AS n_late
  FROM demand_daily GROUP BY ALL
),
ls AS (
  SELECT store_id, sku_id, count(*) FILTER (WHERE n_loads > 1) AS n_restated, sum(n_late) AS n_late
  FROM loads GROUP BY ALL
)
SELECT v.store_id, v.sku_id, min(sale_date) AS first_date, max(sale_date) AS last_date,
       CAST(max(sale_date) - min(sale_date) + 1 AS INTEGER) AS n_days,
       count(*) AS n_rows,
       CAST(max(sale_date) - min(sale_date) + 1 - count(*) AS BIGINT) AS n_gap_days,
       count(*) FILTER (WHERE demand IS NULL) AS n_null_demand,
       count(*) FILTER (WHERE stockout = 1) AS n_stockout_days,
       CAST(any_value(ls.n_restated) AS BIGINT) AS n_restated,
       CAST(any_value(ls.n_late) AS BIGINT) AS n_late
FROM valid v JOIN ls ON ls.store_id = v.store_id AND ls.sku_id = v.sku_id
GROUP BY v.store_id, v.sku_id
"""

LATE_ARRIVAL_PROFILE_SQL = """
, d AS (SELECT DISTINCT store_id, sku_id, sale_date, loaded_at FROM demand_daily),
c AS (
  SELECT store_id, CAST(CAST(timezone('UTC', loaded_at) AS DATE) - sale_date AS INTEGER) AS lag_days,
         count(*) AS n_rows
  FROM d GROUP BY ALL
)
SELECT store_id, lag_days, n_rows,
       n_rows / sum(n_rows) OVER (PARTITION BY store_id) AS share,
       sum(n_rows) OVER (PARTITION BY store_id ORDER BY lag_days) / sum(n_rows) OVER (PARTITION BY store_id) AS cum_share
FROM c
"""
