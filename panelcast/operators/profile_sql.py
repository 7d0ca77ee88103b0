"""Reference SQL (DuckDB dialect) for the profile and report operators.

Each body follows `panel_sql.PANEL_CTES`, which defines the dense panel `p`.
"""


def _bins_sql(src: str, value: str, n_bins: int, group: str | None) -> str:
    """Equal-width bins of `value` from relation `src`, grouped by `group` (or one group)."""
    g = group or "0"
    return f"""
  rng AS (
    SELECT {g} AS g, count(*) AS n_total,
      CASE WHEN min({value}) = max({value}) THEN min({value}) - 0.5 ELSE min({value}) END AS lo,
      CASE WHEN min({value}) = max({value}) THEN max({value}) + 0.5 ELSE max({value}) END AS hi
    FROM {src} WHERE {value} IS NOT NULL GROUP BY 1
  ),
  rw AS (SELECT *, (hi - lo) / {n_bins} AS w FROM rng),
  raw AS (
    SELECT s.*, rw.lo, rw.hi, rw.w,
      least(greatest(CAST(floor((s.{value} - rw.lo) / rw.w) AS INTEGER), 0), {n_bins - 1}) AS i0
    FROM (SELECT {g} AS g, {value} FROM {src} WHERE {value} IS NOT NULL) s JOIN rw ON rw.g = s.g
  ),
  fixed AS (
    SELECT g, CASE WHEN {value} < lo + i0 * w THEN i0 - 1
                   WHEN i0 <> {n_bins - 1} AND {value} >= (CASE WHEN i0 + 1 >= {n_bins} THEN hi ELSE lo + (i0 + 1) * w END) THEN i0 + 1
                   ELSE i0 END AS bin
    FROM raw
  ),
  cnt AS (SELECT g, bin, count(*) AS n FROM fixed GROUP BY ALL),
  bspine AS (SELECT rw.*, CAST(b AS INTEGER) AS bin FROM rw, range(0, {n_bins}) t(b)),
  hist AS (
    SELECT bspine.g, bspine.bin, lo + bspine.bin * w AS bin_start,
      CASE WHEN bspine.bin + 1 >= {n_bins} THEN hi ELSE lo + (bspine.bin + 1) * w END AS bin_end,
      CAST(coalesce(cnt.n, 0) AS BIGINT) AS n, n_total
    FROM bspine LEFT JOIN cnt ON cnt.g = bspine.g AND cnt.bin = bspine.bin
  )"""


DATASET_OVERVIEW_SQL = """
SELECT count(*) AS n_rows, CAST(9 AS INTEGER) AS n_columns, min(sale_date) AS min_date, max(sale_date) AS max_date,
  count(DISTINCT store_id) AS n_stores, count(DISTINCT sku_id) AS n_skus, count(DISTINCT category) AS n_categories,
  round_even(avg(stockout) * 100, 2) AS stockout_pct, round_even(avg(promotion) * 100, 2) AS promotion_pct
FROM p
"""

MISSING_PROFILE_SQL = """
, c AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE store_id IS NULL) AS store_id, count(*) FILTER (WHERE sku_id IS NULL) AS sku_id,
    count(*) FILTER (WHERE sale_date IS NULL) AS sale_date, count(*) FILTER (WHERE demand IS NULL) AS demand,
    count(*) FILTER (WHERE price IS NULL) AS price, count(*) FILTER (WHERE promotion IS NULL) AS promotion,
    count(*) FILTER (WHERE stockout IS NULL) AS stockout, count(*) FILTER (WHERE category IS NULL) AS category,
    count(*) FILTER (WHERE region IS NULL) AS region
  FROM p
),
u AS (UNPIVOT c ON store_id, sku_id, sale_date, demand, price, promotion, stockout, category, region
      INTO NAME column_name VALUE m)
SELECT column_name, m * 100.0 / n AS missing_pct, m * 100.0 / n > 0 AS reported FROM u
"""

DESCRIBE_DEMAND_SQL = """
SELECT count(demand) AS n_values, round_even(avg(demand), 2) AS mean, round_even(stddev_samp(demand), 2) AS std,
  round_even(min(demand), 2) AS min_value, round_even(quantile_cont(demand, 0.25), 2) AS q25,
  round_even(quantile_cont(demand, 0.5), 2) AS q50, round_even(quantile_cont(demand, 0.75), 2) AS q75,
  round_even(max(demand), 2) AS max_value
FROM p WHERE demand IS NOT NULL
"""

_FENCES = """
, f AS (
  SELECT quantile_cont(demand, 0.25) AS q1, quantile_cont(demand, 0.75) AS q3, count(demand) AS n
  FROM p WHERE demand IS NOT NULL
),
fe AS (SELECT q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence, n FROM f)
"""

IQR_OUTLIER_RATE_SQL = (
    _FENCES
    + """
SELECT q1, q3, lower_fence, upper_fence, n,
  (SELECT count(*) FROM p WHERE demand < lower_fence OR demand > upper_fence) AS n_outliers,
  (SELECT count(*) FROM p WHERE demand < lower_fence OR demand > upper_fence) * 100.0 / n AS outlier_pct
FROM fe
"""
)

IQR_OUTLIER_SPLIT_SQL = (
    _FENCES
    + """,
lab AS (
  SELECT demand, CASE WHEN demand < lower_fence OR demand > upper_fence THEN 'outlier' ELSE 'normal' END AS row_class
  FROM p, fe WHERE demand IS NOT NULL
),
nv AS (SELECT demand FROM lab WHERE row_class = 'normal'),
ov AS (SELECT demand FROM lab WHERE row_class = 'outlier'),
"""
    + "normal_h AS (WITH "
    + _bins_sql("nv", "demand", 60, None)
    + " SELECT * FROM hist),"
    + " outlier_h AS (WITH "
    + _bins_sql("ov", "demand", 30, None)
    + " SELECT * FROM hist)"
    + """
SELECT 'normal' AS row_class, bin, bin_start, bin_end, n, n / (n_total * (bin_end - bin_start)) AS density FROM normal_h
UNION ALL
SELECT 'outlier', bin, bin_start, bin_end, n, n / (n_total * (bin_end - bin_start)) FROM outlier_h
"""
)

ROW_CLASSES_SQL = """
, c AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE stockout = 1) AS so, count(*) FILTER (WHERE promotion = 1) AS pr,
         count(*) FILTER (WHERE stockout = 1 AND promotion = 1) AS ov
  FROM p
)
SELECT 'stockout' AS row_class, so AS n_rows, so * 100.0 / n AS pct FROM c
UNION ALL SELECT 'promotion', pr, pr * 100.0 / n FROM c
UNION ALL SELECT 'normal', n - so - pr, (n - so - pr) * 100.0 / n FROM c
UNION ALL SELECT 'overlap', ov, ov * 100.0 / n FROM c
"""


def _corr(a: str, b: str) -> str:
    return f"""CASE WHEN regr_sxx({b}, {a}) * regr_syy({b}, {a}) > 0
      THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END"""


TARGET_CORRELATION_SQL = (
    ", c AS (SELECT "
    + ", ".join(f"{_corr(f'CAST({c} AS DOUBLE)', 'demand')} AS {c}" for c in ["store_id", "sku_id", "price", "promotion", "stockout"])
    + " FROM p), u AS (UNPIVOT c ON store_id, sku_id, price, promotion, stockout INTO NAME column_name VALUE r)"
    + " SELECT column_name, round_even(r, 3) AS r FROM u"
)


def _corr_matrix_sql() -> str:
    cols = ["demand", "price", "promotion", "stockout"]
    parts = []
    for a in cols:
        for b in cols:
            if a == b:
                expr = f"CASE WHEN var_pop({a}) > 0 THEN 1.0 END"
            else:
                expr = _corr(a, b)
            parts.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, {expr} AS r FROM l")
    return (
        ", l AS (SELECT CAST(demand AS DOUBLE) AS demand, CAST(price AS DOUBLE) AS price, "
        "CAST(promotion AS DOUBLE) AS promotion, CAST(stockout AS DOUBLE) AS stockout FROM p "
        "WHERE demand IS NOT NULL AND price IS NOT NULL AND promotion IS NOT NULL AND stockout IS NOT NULL) "
        + " UNION ALL ".join(parts)
    )


CORRELATION_MATRIX_SQL = _corr_matrix_sql()

DEMAND_HISTOGRAM_SQL = ", " + _bins_sql("p", "demand", 60, None) + " SELECT bin, bin_start, bin_end, n FROM hist"

_CAPPED = """
, cq AS (SELECT quantile_cont(demand, 0.99) AS cap FROM p),
cv AS (SELECT p.*, least(demand, cap) AS capped, cap FROM p, cq WHERE demand IS NOT NULL)
"""

KERNEL_DENSITY_SQL = (
    _CAPPED
    + """,
st AS (SELECT count(*) AS n, stddev_samp(capped) * pow(count(*), -0.2) AS h, min(capped) AS m, max(cap) AS cap FROM cv),
grid AS (SELECT CAST(i AS INTEGER) AS point, m + i * (cap - m) / 299.0 AS x, n, h FROM st, range(0, 300) t(i)),
vc AS (SELECT capped AS v, count(*) AS c FROM cv GROUP BY 1)
SELECT point, x,
  CASE WHEN h > 0 THEN (SELECT sum(c * exp(-pow(x - v, 2) / (2 * h * h))) FROM vc) / (n * h * sqrt(2 * pi())) END AS density
FROM grid
"""
)

CATEGORY_BOXPLOT_SQL = (
    _CAPPED
    + """,
q AS (
  SELECT category, count(*) AS n, quantile_cont(capped, 0.25) AS q1, quantile_cont(capped, 0.5) AS median,
         quantile_cont(capped, 0.75) AS q3
  FROM cv GROUP BY category
)
SELECT q.category, n, q1, median, q3,
  (SELECT min(capped) FROM cv WHERE cv.category = q.category AND capped >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
  (SELECT max(capped) FROM cv WHERE cv.category = q.category AND capped <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
  median - 1.57 * (q3 - q1) / sqrt(n) AS notch_low, median + 1.57 * (q3 - q1) / sqrt(n) AS notch_high
FROM q
"""
)

PROMO_DISTRIBUTION_SQL = (
    _CAPPED
    + ", "
    + _bins_sql("cv", "capped", 50, "promotion")
    + """,
med AS (SELECT promotion AS g, quantile_cont(demand, 0.5) AS median FROM cv GROUP BY 1)
SELECT CAST(hist.g AS INTEGER) AS promotion, bin, bin_start, bin_end, n / (n_total * (bin_end - bin_start)) AS density, median
FROM hist JOIN med ON med.g = hist.g
"""
)

STORE_SKU_MATRIX_SQL = """
SELECT store_id, sku_id, round_even(avg(demand), 1) AS avg_demand FROM p GROUP BY ALL
"""

STOCKOUT_RUNS_SQL = """
, a AS (
  SELECT *, CASE WHEN stockout = 1 AND coalesce(lag(stockout) OVER w, 0) <> 1 THEN 1 ELSE 0 END AS st,
         avg(demand) OVER (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS before
  FROM p WINDOW w AS (PARTITION BY store_id, sku_id ORDER BY sale_date)
),
b AS (SELECT *, sum(st) OVER (PARTITION BY store_id, sku_id ORDER BY sale_date ROWS UNBOUNDED PRECEDING) AS run FROM a)
SELECT store_id, sku_id, min(sale_date) AS start_date, max(sale_date) AS end_date, CAST(count(*) AS INTEGER) AS n_days,
  max(CASE WHEN st = 1 THEN before END) AS preceding_mean
FROM b WHERE stockout = 1 GROUP BY store_id, sku_id, run
"""

MONTH_WEEKDAY_MATRIX_SQL = """
SELECT CAST(month(sale_date) AS INTEGER) AS month, dayname(sale_date) AS day_name, avg(demand) AS avg_demand
FROM p WHERE demand IS NOT NULL GROUP BY ALL
"""

_DAILY = ", dm AS (SELECT sale_date, avg(demand) AS avg_demand FROM p WHERE demand IS NOT NULL AND stockout = 0 GROUP BY 1)"

DAILY_MEAN_SQL = _DAILY + " SELECT * FROM dm"

SEASON_WEEKDAY_SQL = (
    _DAILY
    + """,
wd AS (SELECT CAST(isodow(sale_date) - 1 AS INTEGER) AS dow, avg(avg_demand) AS avg_demand FROM dm GROUP BY 1),
sp AS (SELECT CAST(i AS INTEGER) AS dow, ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][i + 1] AS day_name FROM range(0, 7) t(i))
SELECT sp.dow, sp.day_name, wd.avg_demand FROM sp LEFT JOIN wd ON wd.dow = sp.dow
"""
)

SEASON_MONTH_SQL = _DAILY + " SELECT CAST(month(sale_date) AS INTEGER) AS month, avg(avg_demand) AS avg_demand FROM dm GROUP BY 1"

SEASON_WEEK_SQL = (
    _DAILY
    + " SELECT CAST(weekofyear(sale_date) AS INTEGER) AS week_of_year, avg(avg_demand) AS avg_demand,"
    + " weekofyear(sale_date) BETWEEN 48 AND 52 AS holiday_season FROM dm GROUP BY 1, 3"
)

SEASON_YEAR_WEEK_SQL = (
    _DAILY
    + " SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(weekofyear(sale_date) AS INTEGER) AS week_of_year,"
    + " avg(avg_demand) AS avg_demand FROM dm GROUP BY 1, 2"
)

PROMO_LIFT_SQL = """
, m AS (SELECT avg(demand) FILTER (WHERE promotion = 1) AS mean_promo, avg(demand) FILTER (WHERE promotion = 0) AS mean_other
        FROM p WHERE demand IS NOT NULL)
SELECT mean_promo, mean_other, round_even(mean_promo / (mean_other + 1e-8) - 1, 3) * 100 AS promo_lift_pct FROM m
"""

RESAMPLE_DEMAND_SQL = """
, lv AS (
  SELECT 'D' AS freq, sale_date AS period_end, demand FROM p
  UNION ALL SELECT 'W', CAST(sale_date + (6 - (isodow(sale_date) - 1)) * INTERVAL 1 DAY AS DATE), demand FROM p
  UNION ALL SELECT 'M', last_day(sale_date), demand FROM p
),
t AS (SELECT freq, period_end, coalesce(sum(demand), 0.0) AS demand FROM lv GROUP BY ALL),
b AS (SELECT freq, min(period_end) AS lo, max(period_end) AS hi FROM t GROUP BY 1),
sp AS (
  SELECT 'D' AS freq, CAST(d AS DATE) AS period_end FROM b, LATERAL unnest(generate_series(lo::TIMESTAMP, hi::TIMESTAMP, INTERVAL 1 DAY)) s(d) WHERE freq = 'D'
  UNION ALL SELECT 'W', CAST(d AS DATE) FROM b, LATERAL unnest(generate_series(lo::TIMESTAMP, hi::TIMESTAMP, INTERVAL 7 DAY)) s(d) WHERE freq = 'W'
  UNION ALL SELECT 'M', last_day(CAST(d AS DATE)) FROM b, LATERAL unnest(generate_series(date_trunc('month', lo)::TIMESTAMP, date_trunc('month', hi)::TIMESTAMP, INTERVAL 1 MONTH)) s(d) WHERE freq = 'M'
)
SELECT sp.freq, sp.period_end, coalesce(t.demand, 0.0) AS demand
FROM sp LEFT JOIN t ON t.freq = sp.freq AND t.period_end = sp.period_end
"""

CATEGORY_SHARE_SQL = """
, c AS (SELECT category, coalesce(sum(demand), 0.0) AS total_demand FROM p GROUP BY 1)
SELECT category, total_demand,
  CASE WHEN (SELECT sum(total_demand) FROM c) <> 0 THEN total_demand * 100.0 / (SELECT sum(total_demand) FROM c) END AS share_pct
FROM c
"""

STORE_AVERAGE_SQL = "SELECT store_id, avg(demand) AS avg_demand FROM p GROUP BY 1"

WEEKLY_CATEGORY_TOTALS_SQL = """
, wk AS (SELECT *, CAST(sale_date + (6 - (isodow(sale_date) - 1)) * INTERVAL 1 DAY AS DATE) AS week_end FROM p),
t AS (SELECT category, week_end, sum(demand) AS t FROM wk GROUP BY ALL),
b AS (SELECT min(week_end) AS lo, max(week_end) AS hi FROM wk),
sp AS (
  SELECT c.category, CAST(d AS DATE) AS week_end
  FROM (SELECT DISTINCT category FROM p) c, b, LATERAL unnest(generate_series(lo::TIMESTAMP, hi::TIMESTAMP, INTERVAL 7 DAY)) s(d)
),
f AS (SELECT sp.category, sp.week_end, coalesce(t.t, 0.0) AS total_demand
      FROM sp LEFT JOIN t ON t.category = sp.category AND t.week_end = sp.week_end)
SELECT category, week_end, total_demand,
  CASE WHEN lag(total_demand) OVER w <> 0 THEN (total_demand - lag(total_demand) OVER w) * 100.0 / lag(total_demand) OVER w END AS change_pct
FROM f WINDOW w AS (PARTITION BY category ORDER BY week_end)
"""

FILTER_DOMAINS_SQL = """
, s AS (SELECT DISTINCT store_id FROM p), k AS (SELECT DISTINCT sku_id FROM p)
SELECT 'store' AS kind, CAST(store_id AS VARCHAR) AS item_value, row_number() OVER (ORDER BY store_id) <= 3 AS is_default FROM s
UNION ALL SELECT 'sku', CAST(sku_id AS VARCHAR), row_number() OVER (ORDER BY sku_id) <= 5 FROM k
UNION ALL SELECT DISTINCT 'category', category, true FROM p WHERE category IS NOT NULL
UNION ALL SELECT 'min_date', strftime(min(sale_date), '%Y-%m-%d'), true FROM p
UNION ALL SELECT 'max_date', strftime(max(sale_date), '%Y-%m-%d'), true FROM p
"""

DASHBOARD_KPIS_SQL = """
, dd AS (SELECT sale_date, coalesce(sum(demand), 0.0) AS t FROM p GROUP BY 1)
SELECT CAST(trunc(coalesce(sum(demand), 0.0)) AS BIGINT) AS total_demand,
  (SELECT round_even(avg(t), 1) FROM dd) AS avg_daily_demand,
  round_even(avg(CASE WHEN demand IS NULL THEN 1.0 ELSE 0.0 END) * 100, 2) AS missing_pct,
  round_even(avg(CASE WHEN stockout = 1 THEN 1.0 ELSE 0.0 END) * 100, 2) AS stockout_pct,
  round_even(avg(demand) FILTER (WHERE promotion = 1) / (avg(demand) FILTER (WHERE promotion = 0) + 1e-8) - 1, 3) * 100 AS promo_lift_pct
FROM p HAVING count(*) > 0
"""
