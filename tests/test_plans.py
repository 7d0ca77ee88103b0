"""Physical plans: one shuffle for the series pipeline, no Python in cleaning and features,
pruned scans and pushed date filters."""

from __future__ import annotations

import re

from panelcast.operators import evaluation, features, ingest, panel
from panelcast.plans import workload as W
from panelcast.sources.tables import Inputs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_panel_collapses_repeats_before_shuffling_then_partitions_by_series(spark, sf0001):
    plan = _plan(W.sales_panel(spark, sf0001))
    shuffles = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert len(shuffles) == 2
    by_series = [s for s in shuffles if s.split(", ")[:3] != ["store_id#0L", "sku_id#1L", "sale_date#2"]]
    assert any("partial_max_by" in line for line in plan.split("\n"))
    assert "SinglePartition" not in plan
    assert len(by_series) >= 1


def test_features_stay_in_the_jvm_and_reuse_the_series_partitioning(spark, sf0001):
    p = W.sales_panel(spark, sf0001)
    plan = _plan(features.build_feature_table(p))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    main = plan.split("BroadcastExchange")[0]
    assert len(re.findall(r"Exchange hashpartitioning", main)) == 2
    assert "SinglePartition" not in main
    for window in re.findall(r"windowspecdefinition\(([^,]*),", main):
        assert window.startswith("store_id")


def test_arrival_profile_reads_only_needed_columns(spark, sf0001):
    text = _formatted(panel.late_arrival_profile(Inputs(spark, sf0001).feed))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert set(c.split(":")[0] for c in schema.split(",")) == {"store_id", "sku_id", "sale_date", "loaded_at"}


def test_forecast_scoring_pushes_the_date_range_into_the_feed_scan(spark, sf0001):
    inp = Inputs(spark, sf0001)
    lo, hi = evaluation.forecast_date_range(inp.forecasts)
    actual = evaluation.actuals(inp.feed, inp.stores, inp.skus, lo, hi)
    text = _formatted(actual)
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", text)
    assert any("GreaterThanOrEqual(sale_date" in p and "LessThanOrEqual(sale_date" in p for p in pushed)


def test_larger_tables_get_more_series_partitions(spark):
    rows = spark.range(10).selectExpr("id AS store_id", "id AS sku_id")
    assert ingest.cluster_by_series(rows, 100 * ingest.PARTITION_ROWS).rdd.getNumPartitions() == 100
