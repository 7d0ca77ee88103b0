"""Reference SQL (DuckDB dialect) for the cleaning and feature operators.

Each body follows `panel_sql.PANEL_CTES`, which defines the dense panel `p`.
"""

_W = "PARTITION BY store_id, sku_id ORDER BY sale_date"

INTERPOLATED_DEMAND_SQL = f"""
, a AS (
  SELECT *, row_number() OVER ({_W}) AS pos FROM p
),
b AS (
  SELECT *,
    last_value(demand IGNORE NULLS) OVER ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv,
    last_value(CASE WHEN demand IS NOT NULL THEN pos END IGNORE NULLS) OVER ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pp,
    first_value(demand IGNORE NULLS) OVER ({_W} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv,
    first_value(CASE WHEN demand IS NOT NULL THEN pos END IGNORE NULLS) OVER ({_W} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS np
  FROM a
)
SELECT store_id, sku_id, sale_date,
  CAST(CASE WHEN demand IS NOT NULL THEN demand
       WHEN pv IS NULL THEN NULL
       WHEN nv IS NULL THEN pv
       ELSE pv + (nv - pv) * (pos - pp) / (np - pp) END AS DOUBLE) AS demand_interp
FROM b
"""

FILLED_DEMAND_SQL = f"""
SELECT store_id, sku_id, sale_date,
  coalesce(demand,
    last_value(demand IGNORE NULLS) OVER ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
    first_value(demand IGNORE NULLS) OVER ({_W} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING),
    0.0) AS demand_filled
FROM p
"""

IMPUTED_DEMAND_CTE = f"""
, a AS (
  SELECT *, sum(CASE WHEN stockout = 0 THEN 1 ELSE 0 END) OVER ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS k,
         stockout = 0 AND demand IS NOT NULL AS known
  FROM p
),
b AS (
  SELECT *,
    last_value(CASE WHEN known THEN demand END IGNORE NULLS) OVER ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv,
    last_value(CASE WHEN known THEN k END IGNORE NULLS) OVER ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pk,
    first_value(CASE WHEN known THEN demand END IGNORE NULLS) OVER ({_W} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv,
    first_value(CASE WHEN known THEN k END IGNORE NULLS) OVER ({_W} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nk
  FROM a
),
c AS (
  SELECT *, CAST(CASE WHEN stockout = 0 AND demand IS NULL THEN
      CASE WHEN pv IS NULL THEN nv WHEN nv IS NULL THEN pv ELSE pv + (nv - pv) * (k - pk) / (nk - pk) END
    ELSE demand END AS DOUBLE) AS f
  FROM b
),
imp AS (
  SELECT store_id, sku_id, sale_date, demand, price, promotion, stockout, category, region,
    coalesce(f,
      last_value(f IGNORE NULLS) OVER ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
      first_value(f IGNORE NULLS) OVER ({_W} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING),
      0.0) AS demand_imputed
  FROM c
)
"""

IMPUTED_DEMAND_SQL = IMPUTED_DEMAND_CTE + "SELECT store_id, sku_id, sale_date, demand_imputed FROM imp"

WINSOR_BOUNDS_SQL = """
SELECT store_id, sku_id, quantile_cont(demand, 0.01) AS lo, quantile_cont(demand, 0.99) AS hi
FROM p WHERE demand IS NOT NULL GROUP BY store_id, sku_id
"""

WINSORIZED_DEMAND_SQL = """
, b AS (
  SELECT store_id, sku_id, quantile_cont(demand, 0.01) AS lo, quantile_cont(demand, 0.99) AS hi
  FROM p WHERE demand IS NOT NULL GROUP BY store_id, sku_id
)
SELECT p.store_id, p.sku_id, p.sale_date,
  CASE WHEN demand IS NULL THEN NULL WHEN lo IS NULL THEN demand ELSE least(greatest(demand, lo), hi) END AS demand_clipped
FROM p LEFT JOIN b ON b.store_id = p.store_id AND b.sku_id = p.sku_id
"""

CAPPED_DEMAND_SQL = """
, c AS (SELECT quantile_cont(demand, 0.99) AS cap FROM p)
SELECT store_id, sku_id, sale_date,
  CASE WHEN demand IS NULL THEN NULL ELSE least(demand, cap) END AS demand_capped, cap
FROM p, c
"""

CALENDAR_FEATURES_SQL = """
SELECT DISTINCT sale_date,
  CAST(isodow(sale_date) - 1 AS INTEGER) AS dow,
  CAST(month(sale_date) AS INTEGER) AS month,
  CAST(quarter(sale_date) AS INTEGER) AS quarter,
  CAST(dayofyear(sale_date) AS INTEGER) AS day_of_year,
  CAST(weekofyear(sale_date) AS INTEGER) AS week_of_year,
  CAST(isodow(sale_date) >= 6 AS INTEGER) AS is_weekend,
  CAST(day(sale_date) = 1 AS INTEGER) AS is_month_start,
  CAST(sale_date = last_day(sale_date) AS INTEGER) AS is_month_end,
  CAST(year(sale_date) AS INTEGER) AS year
FROM p
"""

CALENDAR_LABELS_SQL = """
SELECT DISTINCT sale_date, dayname(sale_date) AS day_name, strftime(sale_date, '%b') AS month_abbr FROM p
"""

HOLIDAY_FLAG_SQL = """
SELECT DISTINCT sale_date,
  CAST((month(sale_date) = 12 AND day(sale_date) >= 20) OR (month(sale_date) = 1 AND day(sale_date) <= 5)
       OR (month(sale_date) = 10 AND day(sale_date) >= 15) OR month(sale_date) = 7 AS INTEGER) AS is_holiday
FROM p
"""


def _fourier_sql() -> str:
    cols = []
    for k in (1, 2, 3):
        cols.append(f"sin(2 * pi() * {k} * (isodow(sale_date) - 1) / 7.0) AS sin_week_{k}")
        cols.append(f"cos(2 * pi() * {k} * (isodow(sale_date) - 1) / 7.0) AS cos_week_{k}")
    for k in (1, 2, 3):
        cols.append(f"sin(2 * pi() * {k} * dayofyear(sale_date) / 365.25) AS sin_year_{k}")
        cols.append(f"cos(2 * pi() * {k} * dayofyear(sale_date) / 365.25) AS cos_year_{k}")
    return "SELECT DISTINCT sale_date, " + ", ".join(cols) + " FROM p"


FOURIER_FEATURES_SQL = _fourier_sql()

CATEGORY_CODES_SQL = """
SELECT category, CAST(row_number() OVER (ORDER BY category) - 1 AS INTEGER) AS category_enc
FROM (SELECT DISTINCT category FROM p WHERE category IS NOT NULL)
"""

LAG_FEATURES_SQL = f"""
SELECT store_id, sku_id, sale_date,
  lag(demand, 1) OVER ({_W}) AS demand_lag_1, lag(demand, 7) OVER ({_W}) AS demand_lag_7,
  lag(demand, 14) OVER ({_W}) AS demand_lag_14, lag(demand, 28) OVER ({_W}) AS demand_lag_28,
  lag(demand, 56) OVER ({_W}) AS demand_lag_56
FROM p
"""


def _rolling_sql(fn: str, name: str) -> str:
    cols = []
    for w in (7, 14, 28):
        frame = f"OVER ({_W} ROWS BETWEEN {w} PRECEDING AND 1 PRECEDING)"
        cols.append(f"CASE WHEN count(demand) {frame} = {w} THEN {fn}(demand) {frame} END AS rolling_{name}_{w}")
    return "SELECT store_id, sku_id, sale_date, " + ", ".join(cols) + " FROM p"


ROLLING_MEAN_SQL = _rolling_sql("avg", "mean")
ROLLING_STD_SQL = _rolling_sql("stddev_samp", "std")
ROLLING_MAX_SQL = _rolling_sql("max", "max")

DEMAND_TREND_SQL = f"""
SELECT store_id, sku_id, sale_date,
  CASE WHEN count(demand) OVER ({_W} ROWS BETWEEN 56 PRECEDING AND 1 PRECEDING) = 56 THEN
    avg(demand) OVER ({_W} ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
    - avg(demand) OVER ({_W} ROWS BETWEEN 56 PRECEDING AND 29 PRECEDING) END AS demand_trend_28
FROM p
"""

INTERACTION_FEATURES_SQL = f"""
SELECT store_id, sku_id, sale_date,
  promotion * lag(demand, 7) OVER ({_W}) AS promo_x_lag7,
  CAST(isodow(sale_date) >= 6 AS INTEGER) *
    CASE WHEN count(demand) OVER ({_W} ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) = 7
         THEN avg(demand) OVER ({_W} ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS weekend_x_roll7
FROM p
"""

DIFFERENCE_SQL = f"""
SELECT store_id, sku_id, sale_date,
  demand - lag(demand, 1) OVER ({_W}) AS diff_1, demand - lag(demand, 7) OVER ({_W}) AS diff_7
FROM p
"""

STANDARDIZED_DEMAND_SQL = """
, s AS (
  SELECT store_id, sku_id, avg(demand) AS mean,
         CASE WHEN stddev_pop(demand) = 0 THEN 1.0 ELSE stddev_pop(demand) END AS std
  FROM p WHERE sale_date < DATE '2023-01-01' AND demand IS NOT NULL GROUP BY ALL
)
SELECT p.store_id, p.sku_id, p.sale_date, (demand - mean) / std AS z, mean, std
FROM p LEFT JOIN s ON s.store_id = p.store_id AND s.sku_id = p.sku_id
"""

SEQUENCE_WINDOWS_SQL = (
    IMPUTED_DEMAND_CTE
    + ", sq AS (SELECT store_id, sku_id, sale_date, ["
    + ", ".join(f"lag(demand_imputed, {k}) OVER ({_W})" for k in range(28, 0, -1))
    + f"] AS history, demand_imputed AS label, row_number() OVER ({_W}) AS pos FROM imp)"
    + " SELECT store_id, sku_id, sale_date, history, label FROM sq WHERE pos > 28"
)

TEMPORAL_SPLIT_SQL = """
SELECT store_id, sku_id, sale_date,
  CASE WHEN sale_date < DATE '2023-01-01' THEN 'train'
       WHEN sale_date < DATE '2023-07-01' THEN 'validation' ELSE 'test' END AS split
FROM p
"""

FRACTION_SPLIT_SQL = f"""
, a AS (
  SELECT store_id, sku_id, sale_date, CAST(row_number() OVER ({_W}) - 1 AS INTEGER) AS pos,
         count(*) OVER (PARTITION BY store_id, sku_id) AS n
  FROM p
)
SELECT store_id, sku_id, sale_date, pos,
  CASE WHEN pos < floor(CAST(0.7 AS DOUBLE) * n) THEN 'train' WHEN pos < floor(CAST(0.85 AS DOUBLE) * n) THEN 'validation' ELSE 'test' END AS split
FROM a
"""

NAIVE_BASELINE_METRICS_SQL = (
    IMPUTED_DEMAND_CTE
    + f"""
, bd AS (
  SELECT store_id, sku_id, quantile_cont(demand_imputed, 0.01) AS lo, quantile_cont(demand_imputed, 0.99) AS hi
  FROM imp WHERE sale_date < DATE '2023-01-01' GROUP BY ALL
),
cl AS (
  SELECT imp.store_id, imp.sku_id, imp.sale_date,
    CASE WHEN lo IS NULL THEN demand_imputed ELSE least(greatest(demand_imputed, lo), hi) END AS y
  FROM imp LEFT JOIN bd ON bd.store_id = imp.store_id AND bd.sku_id = imp.sku_id
),
pr AS (
  SELECT *, CASE WHEN count(y) OVER ({_W} ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) = 7
                 THEN avg(y) OVER ({_W} ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS pred
  FROM cl
)
SELECT store_id, sku_id, count(*) AS n_rows, sqrt(avg((y - pred) * (y - pred))) AS rmse, avg(abs(y - pred)) AS mae,
  avg(CASE WHEN abs(y) > 1e-8 THEN abs(y - pred) / abs(y) END) * 100 AS mape
FROM pr WHERE sale_date BETWEEN DATE '2023-01-01' AND DATE '2023-06-30' AND pred IS NOT NULL
GROUP BY ALL
"""
)
