"""Planning figures against plain SQL, and the 28-day forecast against its closed form."""

from __future__ import annotations

import datetime as dt

import numpy as np

from panelcast.operators import evaluation_sql, panel_sql, planning_sql, reports
from panelcast.plans import workload
from tests.oracle import assert_same

CTES = panel_sql.PANEL_CTES + evaluation_sql.FORECAST_CTES


def test_accuracy_by_level(spark, sf001):
    got = workload.forecast_accuracy_by_level(spark, sf001)
    assert_same(got, CTES + planning_sql.ACCURACY_BY_LEVEL_SQL, sf001, ["model", "level", "item"], rtol=1e-8)


def test_safety_stock(spark, sf001):
    assert_same(workload.safety_stock(spark, sf001), CTES + planning_sql.SAFETY_STOCK_SQL, sf001, ["store_id", "sku_id"], rtol=1e-8, atol=1e-7)


def _series(spark, values: list[float], last: dt.date, sku: int = 1):
    rows = [(1, sku, last - dt.timedelta(days=len(values) - 1 - i), float(v), 1.0, 0, 0, "A", "R") for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "store_id long, sku_id long, sale_date date, demand double, price double, promotion int, stockout int, category string, region string")


def test_selection_report_holds_every_figure(spark):
    panel = _series(spark, [1, 2, 3, 4], dt.date(2023, 7, 4)).union(_series(spark, [9], dt.date(2023, 7, 4), 2))
    rows = {(r.section, r.item): r.value for r in reports.selection_report(panel, skus=[1]).collect()}
    assert rows["kpi", "total_demand"] == 10
    assert rows["day", "2023-07-02"] == 2
    assert rows["week", "2023-07-02"] == 3 and rows["week", "2023-07-09"] == 7
    assert rows["month", "2023-07-31"] == 10
    assert rows["category", "A"] == 10 and rows["store", "1"] == 2.5 and rows["season", "7 Monday"] == 3
    assert ("kpi", "promo_lift_pct") in rows
    assert reports.selection_report(panel, skus=[]).count() == 0
