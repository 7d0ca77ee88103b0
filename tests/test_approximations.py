"""Approximate figures stay within their tolerance, and logs accumulate."""

from __future__ import annotations

import numpy as np
import pytest

from panelcast.plans import workload as W
from panelcast.session import table_dir


@pytest.mark.parametrize("folder", ["sf0001", "sf001"])
def test_daily_quantiles_are_within_one_percent_of_rank(spark, folder, request):
    root = request.getfixturevalue(folder)
    panel = W.sales_panel(spark, root).select("sale_date", "demand").dropna().toPandas()
    values = panel.groupby("sale_date")["demand"].apply(np.array)
    rows = W.approx_daily_quantiles(spark, root).collect()
    assert len(rows) == len(values)
    for row in rows:
        day = values[row.sale_date]
        assert row.n == len(day)
        for q, found in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            low, high = np.quantile(day, [max(0, q - 0.01), min(1, q + 0.01)])
            assert low - 1e-9 <= found <= high + 1e-9


def test_run_log_keeps_earlier_calls(spark, sf0001):
    runs = W.run_log(spark, sf0001).count()
    before = spark.read.parquet(table_dir(spark, "run_log")).count()
    W.run_log(spark, sf0001)
    assert spark.read.parquet(table_dir(spark, "run_log")).count() == before + runs
