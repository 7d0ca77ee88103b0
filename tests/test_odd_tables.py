"""Invariants on the odd tables: nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from panelcast import spec
from panelcast.operators import cleaning
from panelcast.plans import workload as W
from tests.conftest import data_root


@pytest.fixture(scope="module")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def test_current_rows_are_unique_valid_and_canonical(spark, odd):
    rows = W.current_panel_rows(spark, odd)
    assert rows.groupBy(*spec.PANEL_KEYS).count().where("count > 1").count() == 0
    assert rows.where(F.col("demand") < 0).count() == 0
    assert rows.where(F.col("category").isNull() | F.col("region").isNull()).count() == 0
    reasons = {r.reason for r in W.quarantined_rows(spark, odd).select("reason").distinct().collect()}
    assert reasons <= {"negative_demand", "unknown_store", "unknown_sku"}


def test_panel_is_dense_and_flags_are_never_null(spark, odd):
    p = W.sales_panel(spark, odd)
    spans = p.groupBy(*spec.SERIES_KEYS).agg(F.count(F.lit(1)).alias("n"), F.min("sale_date").alias("lo"), F.max("sale_date").alias("hi"))
    assert spans.where(F.datediff("hi", "lo") + 1 != F.col("n")).count() == 0
    assert p.where(F.col("promotion").isNull() | F.col("stockout").isNull()).count() == 0


def test_series_health_counts_are_consistent(spark, odd):
    h = W.series_health(spark, odd)
    bad = h.where(
        (F.col("n_gap_days") < 0)
        | (F.col("n_null_demand") > F.col("n_rows"))
        | (F.col("n_stockout_days") > F.col("n_rows"))
        | (F.col("n_days") != F.datediff("last_date", "first_date") + 1)
    )
    assert bad.count() == 0
    assert h.count() == W.sales_panel(spark, odd).select(*spec.SERIES_KEYS).distinct().count()


def test_forecast_tables_are_keyed(spark, odd):
    cf = W.current_forecasts(spark, odd)
    assert cf.groupBy("model", "store_id", "sku_id", "target_date").count().where("count > 1").count() == 0
    aligned = W.align_predictions(spark, odd)
    n_models = cf.select("model").distinct().count()
    per_key = aligned.groupBy("store_id", "sku_id", "target_date").count()
    assert per_key.where(F.col("count") != n_models).count() == 0
    board = W.evaluate_forecast_runs(spark, odd).orderBy("rank_pos").collect()
    assert [r.rank_pos for r in board] == list(range(1, len(board) + 1))
    assert all(board[i].rmse <= board[i + 1].rmse for i in range(len(board) - 1))


def test_imputation_is_complete_on_odd_rows(spark, odd):
    imp = cleaning.impute_demand(W.sales_panel(spark, odd))
    assert imp.where(F.col("demand_imputed").isNull()).count() == 0
    kept = imp.where((F.col("stockout") == 1) & F.col("demand").isNotNull() & (F.col("demand") != F.col("demand_imputed")))
    assert kept.count() == 0
