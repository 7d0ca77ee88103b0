"""Drift operators: reference SQL on sf0.01, hand-worked cases and p-value checks."""

from __future__ import annotations

import numpy as np
import pytest
from panelcast.operators import drift
from panelcast.operators import drift_sql as DS
from panelcast.operators import panel_sql as S
from panelcast.plans import workload as W
from tests.oracle import assert_same

K3 = ["store_id", "sku_id", "sale_date"]
CASES = [
    (W.psi_bins, DS.PSI_BINS_SQL, ["bin"]),
    (W.drift_by_category, DS.DRIFT_BY_CATEGORY_SQL, ["category"]),
    (W.drift_density, DS.DRIFT_DENSITY_SQL, ["period", "bin"]),
    (W.drift_cdf, DS.DRIFT_CDF_SQL, ["period", "demand_value"]),
    (W.scenario_step, DS.SCENARIO_STEP_SQL, K3),
    (W.scenario_ramp, DS.SCENARIO_RAMP_SQL, K3),
    (W.scenario_weekend, DS.SCENARIO_WEEKEND_SQL, K3),
    (W.weekly_psi_trend, DS.WEEKLY_PSI_TREND_SQL, ["week_start"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql, keys):
    assert_same(job(spark, sf001), S.PANEL_CTES + sql, sf001, keys)


def _samples(spark, ref, cur):
    rows = [("baseline", float(v)) for v in ref] + [("current", float(v)) for v in cur]
    return spark.createDataFrame(rows, "period string, value double")


def test_psi_and_ks_hand_worked(spark):
    samples = _samples(spark, [1, 2, 3, 4], [1, 1, 1, 9])
    ks = drift.ks_test(samples).first()
    assert ks.ks_stat == 0.5 and ks.n_ref == 4 and ks.n_cur == 4
    # Same sample against itself: no drift.
    same = drift.drift_summary(_samples(spark, [1, 2, 3, 4, 5], [1, 2, 3, 4, 5])).first()
    assert same.ks_stat == 0.0 and abs(same.psi) < 1e-12 and same.status == "OK"


def test_psi_two_bins_hand_worked(spark, monkeypatch):
    monkeypatch.setattr(drift, "N_BINS", 2)
    bins = drift.psi_detail(drift.psi_bins(_samples(spark, [1, 2, 3, 4], [1, 1, 1, 9]))).orderBy("bin").collect()
    assert [b.cur_pct for b in bins] == [0.75, 0.0001]
    score = drift.psi_score(drift.psi_bins(_samples(spark, [1, 2, 3, 4], [1, 1, 1, 9]))).first()
    assert round(score.psi, 4) == 4.3591 and score.n_out_of_range == 1


def test_unknown_scenario_is_an_error(spark, sf0001):
    with pytest.raises(ValueError):
        drift.scenario(W.sales_panel(spark, sf0001), "sideways")


def test_psi_with_tied_edges_and_out_of_range_values(spark):
    # Baseline with heavy ties: most deciles coincide, so most bins are empty.
    ref = [0.0] * 50 + [1.0] * 30 + [5.0] * 20
    cur = [0.0] * 10 + [1.0] * 10 + [5.0] * 10 + [-3.0, 9.0]
    bins = drift.psi_detail(drift.psi_bins(_samples(spark, ref, cur))).orderBy("bin").collect()
    assert len(bins) == 10
    assert sum(1 for b in bins if b.ref_pct == 0.0001) >= 5
    score = drift.psi_score(drift.psi_bins(_samples(spark, ref, cur))).first()
    assert score.n_out_of_range == 2 and score.n_cur == 32 and score.n_ref == 100
    assert score.status in ("OK", "WARN", "ALERT")
