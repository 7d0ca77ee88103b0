"""Reference SQL (DuckDB dialect) for the drift operators.

Bodies follow `panel_sql.PANEL_CTES`. `samples_sql` states the baseline and
current windows; `psi_sql` the decile bins per group over a samples relation
`s(g, period, value)`.
"""

EDGE_PROBS = "[0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]"


def samples_sql(value: str = "demand", group: str = "0", src: str = "p") -> str:
    return f"""
, s AS (
  SELECT {group} AS g,
    CASE WHEN sale_date BETWEEN DATE '2023-04-02' AND DATE '2023-06-30' THEN 'baseline' ELSE 'current' END AS period,
    CAST({value} AS DOUBLE) AS value
  FROM {src}
  WHERE {value} IS NOT NULL AND (sale_date BETWEEN DATE '2023-04-02' AND DATE '2023-06-30'
                                 OR sale_date BETWEEN DATE '2023-10-01' AND DATE '2023-10-30')
)"""


def psi_sql(pad: str = "1e-8") -> str:
    """Bins `pb(g, bin, edge_low, edge_high, ref_pct, cur_pct, contrib)` and sizes `sz`."""
    bins = " + ".join(f"CAST(value >= q[{i + 1}] AS INTEGER)" for i in range(1, 10))
    return f"""
, ed AS (
  SELECT g, list_transform(quantile_cont(value, {EDGE_PROBS}), lambda x, i:
           CASE WHEN i = 1 THEN x - {pad} WHEN i = 11 THEN x + {pad} ELSE x END) AS q
  FROM s WHERE period = 'baseline' GROUP BY g
),
sb AS (
  SELECT s.g, s.period, CASE WHEN value >= q[1] AND value <= q[11] THEN {bins} END AS bin, q
  FROM s JOIN ed ON ed.g = s.g
),
sz AS (
  SELECT g, count(*) FILTER (WHERE period = 'baseline') AS n_ref, count(*) FILTER (WHERE period = 'current') AS n_cur,
         count(*) FILTER (WHERE period = 'current' AND bin IS NULL) AS n_out_of_range
  FROM sb GROUP BY g
),
bc AS (
  SELECT g, bin, count(*) FILTER (WHERE period = 'baseline') AS r, count(*) FILTER (WHERE period = 'current') AS c
  FROM sb WHERE bin IS NOT NULL GROUP BY ALL
),
sp AS (SELECT ed.g, CAST(i AS INTEGER) AS bin, q[i + 1] AS edge_low, q[i + 2] AS edge_high FROM ed, range(0, 10) t(i)),
pr AS (
  SELECT sp.g, sp.bin, edge_low, edge_high,
    CASE WHEN coalesce(r, 0) = 0 THEN 1e-4 ELSE r / n_ref END AS ref_pct,
    CASE WHEN coalesce(c, 0) = 0 THEN 1e-4 ELSE c / n_cur END AS cur_pct
  FROM sp JOIN sz ON sz.g = sp.g LEFT JOIN bc ON bc.g = sp.g AND bc.bin = sp.bin
),
pb AS (SELECT *, (ref_pct - cur_pct) * ln(ref_pct / cur_pct) AS contrib FROM pr)"""


_STATUS = "CASE WHEN psi >= 0.2 THEN 'ALERT' WHEN psi >= 0.1 THEN 'WARN' ELSE 'OK' END"

PSI_BINS_SQL = (
    samples_sql()
    + psi_sql()
    + """
SELECT bin, edge_low, edge_high, ref_pct, cur_pct, round_even(contrib, 4) AS psi_contrib,
  round_even(contrib, 4) >= 0.025 AS alert
FROM pb
"""
)

KS_STAT_SQL = (
    samples_sql()
    + """,
vc AS (SELECT value, count(*) FILTER (WHERE period = 'baseline') AS r, count(*) FILTER (WHERE period = 'current') AS c
       FROM s GROUP BY value),
cu AS (SELECT sum(r) OVER (ORDER BY value) AS cr, sum(c) OVER (ORDER BY value) AS cc,
              sum(r) OVER () AS nr, sum(c) OVER () AS nc FROM vc)
SELECT max(abs(cr / nr - cc / nc)) AS ks_stat, CAST(max(nr) AS BIGINT) AS n_ref, CAST(max(nc) AS BIGINT) AS n_cur FROM cu
"""
)

PSI_SUMMARY_SQL = (
    samples_sql()
    + psi_sql()
    + f"""
, t AS (SELECT sum(contrib) AS psi FROM pb)
SELECT psi, {_STATUS} AS status, n_ref, n_cur, n_out_of_range FROM t, sz
"""
)

DRIFT_BY_CATEGORY_SQL = (
    samples_sql(group="category")
    + psi_sql()
    + f"""
, t AS (SELECT g, sum(contrib) AS psi FROM pb GROUP BY g)
SELECT t.g AS category, psi, {_STATUS} AS status, n_ref, n_cur FROM t JOIN sz ON sz.g = t.g
WHERE n_ref > 0 AND n_cur > 0
"""
)

DRIFT_DENSITY_SQL = (
    samples_sql()
    + """,
cp AS (SELECT period, quantile_cont(value, 0.99) AS cap FROM s GROUP BY period),
cv AS (SELECT s.period, least(value, cap) AS v FROM s JOIN cp ON cp.period = s.period),
rg AS (
  SELECT period, count(*) AS n,
    CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
    CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
  FROM cv GROUP BY period
),
rw AS (SELECT *, (hi - lo) / 50 AS w FROM rg),
r0 AS (SELECT cv.period, v, lo, hi, w, least(greatest(CAST(floor((v - lo) / w) AS INTEGER), 0), 49) AS i0
       FROM cv JOIN rw ON rw.period = cv.period),
fx AS (SELECT period, CASE WHEN v < lo + i0 * w THEN i0 - 1
                           WHEN i0 <> 49 AND v >= (CASE WHEN i0 + 1 >= 50 THEN hi ELSE lo + (i0 + 1) * w END) THEN i0 + 1
                           ELSE i0 END AS bin FROM r0),
ct AS (SELECT period, bin, count(*) AS c FROM fx GROUP BY ALL),
bs AS (SELECT rw.*, CAST(i AS INTEGER) AS bin FROM rw, range(0, 50) t(i))
SELECT bs.period, bs.bin, lo + bs.bin * w AS bin_start,
  CASE WHEN bs.bin + 1 >= 50 THEN hi ELSE lo + (bs.bin + 1) * w END AS bin_end,
  coalesce(c, 0) / (n * ((CASE WHEN bs.bin + 1 >= 50 THEN hi ELSE lo + (bs.bin + 1) * w END) - (lo + bs.bin * w))) AS density
FROM bs LEFT JOIN ct ON ct.period = bs.period AND ct.bin = bs.bin
"""
)

DRIFT_CDF_SQL = (
    samples_sql()
    + """,
vc AS (SELECT period, value AS demand_value, count(*) AS n_ties FROM s GROUP BY ALL),
cu AS (SELECT *, sum(n_ties) OVER (PARTITION BY period ORDER BY demand_value) AS cum,
              sum(n_ties) OVER (PARTITION BY period) AS n FROM vc)
SELECT period, demand_value, n_ties,
  CASE WHEN n = 1 THEN 0.0 ELSE (cum - n_ties) / (n - 1) END AS first_height,
  CASE WHEN n = 1 THEN 0.0 ELSE (cum - 1) / (n - 1) END AS last_height
FROM cu
"""
)


def _scenario_sql(expr: str) -> str:
    return f"SELECT store_id, sku_id, sale_date, {expr} AS demand_adj FROM p"


SCENARIO_STEP_SQL = _scenario_sql("CASE WHEN sale_date >= DATE '2023-10-01' THEN demand * 1.4 ELSE demand END")

SCENARIO_WEEKEND_SQL = _scenario_sql(
    "CASE WHEN sale_date >= DATE '2023-10-01' AND isodow(sale_date) >= 6 THEN demand * 0.7 ELSE demand END"
)

SCENARIO_RAMP_SQL = """
, l AS (SELECT max(sale_date) AS last FROM p)
SELECT store_id, sku_id, sale_date,
  CASE WHEN sale_date >= DATE '2023-10-01' THEN demand *
    (CASE WHEN last - DATE '2023-10-01' = 0 THEN 1.0
          ELSE 1 - 0.4 * (sale_date - DATE '2023-10-01') / CAST(last - DATE '2023-10-01' AS DOUBLE) END)
  ELSE demand END AS demand_adj
FROM p, l
"""

WEEKLY_PSI_TREND_SQL = (
    """
, wv AS (SELECT CAST(sale_date - (isodow(sale_date) - 1) * INTERVAL 1 DAY AS DATE) AS wk, CAST(demand AS DOUBLE) AS value
         FROM p WHERE demand IS NOT NULL),
fd AS (SELECT min(sale_date) AS first FROM p),
weeks AS (SELECT DISTINCT wk FROM wv, fd WHERE wk - first >= 91),
s AS (
  SELECT weeks.wk AS g, 'current' AS period, value FROM weeks JOIN wv ON wv.wk = weeks.wk
  UNION ALL
  SELECT weeks.wk, 'baseline', value FROM weeks JOIN wv ON wv.wk >= weeks.wk - INTERVAL 91 DAY AND wv.wk < weeks.wk
)"""
    + psi_sql()
    + f"""
, t AS (SELECT g, sum(contrib) AS psi FROM pb GROUP BY g)
SELECT CAST(t.g AS DATE) AS week_start, psi, {_STATUS} AS status, n_ref, n_cur FROM t JOIN sz ON sz.g = t.g
WHERE n_ref > 0 AND n_cur > 0
"""
)
