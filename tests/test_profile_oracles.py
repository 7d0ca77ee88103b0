"""Profile and report operators against their reference SQL on sf0.01."""

from __future__ import annotations

import pytest

from panelcast.operators import panel_sql as S
from panelcast.operators import profile
from panelcast.operators import profile_sql as PS
from panelcast.plans import workload as W
from tests.oracle import assert_same

CASES = [
    (W.dataset_overview, PS.DATASET_OVERVIEW_SQL, ["n_rows"]),
    (W.missing_profile, PS.MISSING_PROFILE_SQL, ["column_name"]),
    (W.describe_demand, PS.DESCRIBE_DEMAND_SQL, ["n_values"]),
    (W.iqr_outlier_rate, PS.IQR_OUTLIER_RATE_SQL, ["n"]),
    (W.iqr_outlier_split, PS.IQR_OUTLIER_SPLIT_SQL, ["row_class", "bin"]),
    (W.row_classes, PS.ROW_CLASSES_SQL, ["row_class"]),
    (W.target_correlation, PS.TARGET_CORRELATION_SQL, ["column_name"]),
    (W.correlation_matrix, PS.CORRELATION_MATRIX_SQL, ["col_a", "col_b"]),
    (W.demand_histogram, PS.DEMAND_HISTOGRAM_SQL, ["bin"]),
    (W.kernel_density, PS.KERNEL_DENSITY_SQL, ["point"]),
    (W.category_boxplot, PS.CATEGORY_BOXPLOT_SQL, ["category"]),
    (W.promo_distribution, PS.PROMO_DISTRIBUTION_SQL, ["promotion", "bin"]),
    (W.store_sku_matrix, PS.STORE_SKU_MATRIX_SQL, ["store_id", "sku_id"]),
    (W.stockout_runs, PS.STOCKOUT_RUNS_SQL, ["store_id", "sku_id", "start_date"]),
    (W.month_weekday_matrix, PS.MONTH_WEEKDAY_MATRIX_SQL, ["month", "day_name"]),
    (W.daily_mean, PS.DAILY_MEAN_SQL, ["sale_date"]),
    (W.season_weekday, PS.SEASON_WEEKDAY_SQL, ["dow"]),
    (W.season_month, PS.SEASON_MONTH_SQL, ["month"]),
    (W.season_week, PS.SEASON_WEEK_SQL, ["week_of_year"]),
    (W.season_year_week, PS.SEASON_YEAR_WEEK_SQL, ["year", "week_of_year"]),
    (W.promo_lift, PS.PROMO_LIFT_SQL, ["mean_promo"]),
    (W.resample_demand, PS.RESAMPLE_DEMAND_SQL, ["freq", "period_end"]),
    (W.category_share, PS.CATEGORY_SHARE_SQL, ["category"]),
    (W.store_average, PS.STORE_AVERAGE_SQL, ["store_id"]),
    (W.weekly_category_totals, PS.WEEKLY_CATEGORY_TOTALS_SQL, ["category", "week_end"]),
    (W.filter_domains, PS.FILTER_DOMAINS_SQL, ["kind", "item_value"]),
    (W.dashboard_kpis, PS.DASHBOARD_KPIS_SQL, ["total_demand"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql, keys):
    assert_same(job(spark, sf001), S.PANEL_CTES + sql, sf001, keys, rtol=1e-9, atol=1e-9)


def test_profiles_of_an_empty_panel(spark, sf0001):
    nothing = W.sales_panel(spark, sf0001).where("store_id < 0")
    assert {r.missing_pct for r in profile.missing_profile(nothing).collect()} == {None}
    assert {(r.n_rows, r.pct) for r in profile.row_classes(nothing).collect()} == {(0, None)}
