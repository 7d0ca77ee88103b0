"""Cleaning and feature operators against their reference SQL on sf0.01."""

from __future__ import annotations

import pytest

from panelcast.operators import features_sql as FS
from panelcast.operators import panel_sql as S
from panelcast.plans import workload as W
from tests.oracle import assert_same

K3 = ["store_id", "sku_id", "sale_date"]
CASES = [
    (W.interpolate_linear, FS.INTERPOLATED_DEMAND_SQL, K3),
    (W.fill_edges, FS.FILLED_DEMAND_SQL, K3),
    (W.impute_demand, FS.IMPUTED_DEMAND_SQL, K3),
    (W.winsor_bounds, FS.WINSOR_BOUNDS_SQL, ["store_id", "sku_id"]),
    (W.winsorize, FS.WINSORIZED_DEMAND_SQL, K3),
    (W.cap_quantile, FS.CAPPED_DEMAND_SQL, K3),
    (W.calendar_features, FS.CALENDAR_FEATURES_SQL, ["sale_date"]),
    (W.calendar_labels, FS.CALENDAR_LABELS_SQL, ["sale_date"]),
    (W.holiday_flag, FS.HOLIDAY_FLAG_SQL, ["sale_date"]),
    (W.fourier_features, FS.FOURIER_FEATURES_SQL, ["sale_date"]),
    (W.encode_category, FS.CATEGORY_CODES_SQL, ["category"]),
    (W.lag_features, FS.LAG_FEATURES_SQL, K3),
    (W.rolling_mean, FS.ROLLING_MEAN_SQL, K3),
    (W.rolling_std, FS.ROLLING_STD_SQL, K3),
    (W.rolling_max, FS.ROLLING_MAX_SQL, K3),
    (W.demand_trend, FS.DEMAND_TREND_SQL, K3),
    (W.interaction_features, FS.INTERACTION_FEATURES_SQL, K3),
    (W.difference, FS.DIFFERENCE_SQL, K3),
    (W.standardize, FS.STANDARDIZED_DEMAND_SQL, K3),
    (W.temporal_split, FS.TEMPORAL_SPLIT_SQL, K3),
    (W.fraction_split, FS.FRACTION_SPLIT_SQL, K3),
    (W.naive_baseline_metrics, FS.NAIVE_BASELINE_METRICS_SQL, ["store_id", "sku_id"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql, keys):
    assert_same(job(spark, sf001), S.PANEL_CTES + sql, sf001, keys)


def test_sequence_windows(spark, sf001):
    got = W.sequence_windows(spark, sf001).toPandas().sort_values(K3).reset_index(drop=True)
    from tests.oracle import run_sql

    want = run_sql(S.PANEL_CTES + FS.SEQUENCE_WINDOWS_SQL, sf001).sort_values(K3).reset_index(drop=True)
    assert len(got) == len(want)
    assert all(list(a) == list(b) for a, b in zip(got["history"], want["history"]))
    assert (got["label"].to_numpy() == want["label"].to_numpy()).all()
