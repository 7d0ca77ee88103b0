"""Small hand-worked cases with known answers, on panels built in the test."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from panelcast.operators import cleaning, features, profile, reports

SCHEMA = "store_id long, sku_id long, sale_date date, demand double, price double, promotion int, stockout int, category string, region string"
START = dt.date(2023, 1, 2)


def panel_of(spark, values, stockouts=(), store=1, sku=1, start=START):
    rows = []
    for i, v in enumerate(values):
        so = 1 if i in stockouts else 0
        rows.append((store, sku, start + dt.timedelta(days=i), v, 1.0, 0, so, "A", "R"))
    return spark.createDataFrame(rows, SCHEMA)


def _column(df, name):
    return [r[name] for r in df.orderBy("store_id", "sku_id", "sale_date").collect()]


def test_impute_demand(spark):
    p = panel_of(spark, [None, 10.0, None, 0.0, None, 40.0, None], stockouts={3})
    assert _column(cleaning.impute_demand(p), "demand_imputed") == [10, 10, 20, 0, 30, 40, 40]
    assert _column(cleaning.impute_demand(panel_of(spark, [None, None])), "demand_imputed") == [0, 0]


def test_interpolate_linear(spark):
    p = panel_of(spark, [None, 10.0, None, 0.0, None, 40.0, None], stockouts={3})
    assert _column(cleaning.interpolate_linear(p), "demand_interp") == [None, 10, 5, 0, 20, 40, 40]


def test_winsorize_and_bounds(spark):
    p = panel_of(spark, [1.0, 2.0, 3.0, 4.0, 100.0, None])
    got = _column(cleaning.winsorize(p), "demand_clipped")
    assert got[1:4] == [2, 3, 4] and got[5] is None
    assert got[0] == pytest.approx(1.04) and got[4] == pytest.approx(96.16)
    b = cleaning.winsor_bounds(p).first()
    assert b.lo == pytest.approx(1.04) and b.hi == pytest.approx(96.16)


def test_iqr_outlier_rate(spark):
    r = profile.iqr_outlier_rate(panel_of(spark, [1.0, 2.0, 3.0, 4.0, 100.0, None])).first()
    assert r.lower_fence == -1 and r.upper_fence == 7 and r.n == 5 and r.n_outliers == 1 and r.outlier_pct == 20


def test_rolling_and_trend(spark):
    p = panel_of(spark, [float(i) for i in range(1, 61)])
    roll = features.rolling_features(p, "mean").orderBy("sale_date").collect()
    assert all(r.rolling_mean_7 is None for r in roll[:7]) and roll[7].rolling_mean_7 == 4
    std = features.rolling_features(p, "std").orderBy("sale_date").collect()
    assert std[7].rolling_std_7 == pytest.approx(2.160247, abs=1e-6)
    mx = features.rolling_features(p, "max").orderBy("sale_date").collect()
    assert mx[7].rolling_max_7 == 7
    trend = _column(features.demand_trend(p), "demand_trend_28")
    assert all(t is None for t in trend[:56]) and trend[56] == 28


def test_calendar_of_new_year(spark):
    p = panel_of(spark, [1.0], start=dt.date(2023, 1, 1))
    c = features.calendar_features(p).first()
    assert (c.dow, c.week_of_year, c.year, c.is_weekend, c.is_month_start) == (6, 52, 2023, 1, 1)
    lab = features.calendar_labels(p).first()
    assert (lab.day_name, lab.month_abbr) == ("Sunday", "Jan")


def test_weekly_resample(spark):
    rows = [
        (1, 1, dt.date(2023, 1, 1), 5.0, 1.0, 0, 0, "A", "R"),
        (1, 1, dt.date(2023, 1, 2), 7.0, 1.0, 0, 0, "A", "R"),
        (1, 1, dt.date(2023, 1, 16), 1.0, 1.0, 0, 0, "A", "R"),
    ]
    p = spark.createDataFrame(rows, SCHEMA)
    weekly = reports.resample_demand(p).where("freq = 'W'").orderBy("period_end").collect()
    assert [(r.period_end, r.demand) for r in weekly] == [
        (dt.date(2023, 1, 1), 5.0),
        (dt.date(2023, 1, 8), 7.0),
        (dt.date(2023, 1, 15), 0.0),
        (dt.date(2023, 1, 22), 1.0),
    ]


def test_fourier_terms_are_exact_sines(spark):
    p = panel_of(spark, [1.0] * 7)
    rows = features.fourier_features(p).orderBy("sale_date").collect()
    for r in rows:
        dow = r.sale_date.weekday()
        assert r.sin_week_2 == pytest.approx(np.sin(2 * np.pi * 2 * dow / 7), abs=1e-12)
        doy = r.sale_date.timetuple().tm_yday
        assert r.cos_year_3 == pytest.approx(np.cos(2 * np.pi * 3 * doy / 365.25), abs=1e-12)


def test_dashboard_selection_rules(spark):
    rows = [
        (1, 1, dt.date(2023, 1, 2), 4.0, 1.0, 1, 0, "A", "R"),
        (1, 2, dt.date(2023, 1, 2), None, 1.0, 0, 0, "B", "R"),
        (2, 1, dt.date(2023, 1, 3), 2.0, 1.0, 0, 1, "A", "R"),
    ]
    p = spark.createDataFrame(rows, SCHEMA)
    everything = reports.dashboard_kpis(p).first()
    assert everything.total_demand == 6 and everything.missing_pct == 33.33
    assert reports.dashboard_kpis(p, stores=[]).count() == 0
    one = reports.dashboard_kpis(p, stores=[1], categories=["A"]).first()
    assert one.total_demand == 4 and one.missing_pct == 0
    many = reports.dashboard_kpis(p, skus=list(range(0, 5000))).first()
    assert many.total_demand == 6
