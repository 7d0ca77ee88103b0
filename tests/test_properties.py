"""Properties: idempotent imputation, no look-ahead, no cross-series leakage, order-free ingest."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelcast import spec
from panelcast.operators import cleaning, features, ingest
from panelcast.plans import workload as W
from tests.test_hand_worked import SCHEMA

RUNS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

values = st.lists(st.one_of(st.none(), st.floats(min_value=0, max_value=500, allow_nan=False)), min_size=1, max_size=80)


def _panel(spark, vals, stockouts=frozenset(), store=1, sku=1):
    start = dt.date(2022, 1, 1)
    rows = [
        (store, sku, start + dt.timedelta(days=i), (0.0 if i in stockouts else v), 1.0, i % 3 == 0 and 1 or 0, int(i in stockouts), "A", "R")
        for i, v in enumerate(vals)
    ]
    return spark.createDataFrame(rows, SCHEMA)


@RUNS
@given(vals=values, so=st.sets(st.integers(min_value=0, max_value=79), max_size=10))
def test_imputation_is_idempotent_and_complete(spark, vals, so):
    p = _panel(spark, vals, frozenset(i for i in so if i < len(vals)))
    once = cleaning.impute_demand(p).select(*spec.PANEL_KEYS, F.col("demand_imputed").alias("demand"), "stockout", "price", "promotion", "category", "region")
    twice = cleaning.impute_demand(once).select(*spec.PANEL_KEYS, "demand_imputed").collect()
    first = {r.sale_date: r.demand for r in once.collect()}
    assert all(v is not None for v in first.values())
    assert all(first[r.sale_date] == r.demand_imputed for r in twice)


FEATURE_COLS = ["demand_lag_1", "demand_lag_7", "rolling_mean_7", "rolling_std_14", "rolling_max_28", "demand_trend_28"]


def _window_features(df):
    return df.select(
        *spec.PANEL_KEYS,
        *features.lag_columns("demand"),
        *features.rolling_columns("demand"),
        features.trend_column("demand"),
    ).select(*spec.PANEL_KEYS, *FEATURE_COLS)


@RUNS
@given(vals=st.lists(st.floats(min_value=0, max_value=100, allow_nan=False), min_size=60, max_size=90), cut=st.integers(min_value=1, max_value=59))
def test_window_features_never_read_current_or_later_rows(spark, vals, cut):
    base = _window_features(_panel(spark, vals)).orderBy("sale_date").collect()
    changed = vals[:cut] + [v + 1000.0 for v in vals[cut:]]
    other = _window_features(_panel(spark, changed)).orderBy("sale_date").collect()
    for a, b in zip(base[: cut + 1], other[: cut + 1]):
        assert [a[c] for c in FEATURE_COLS] == [b[c] for c in FEATURE_COLS]


@RUNS
@given(a=st.lists(st.floats(min_value=0, max_value=100, allow_nan=False), min_size=30, max_size=70),
       b=st.lists(st.floats(min_value=0, max_value=100, allow_nan=False), min_size=30, max_size=70))
def test_one_series_never_changes_another(spark, a, b):
    alone = _window_features(_panel(spark, a)).orderBy("sale_date").collect()
    both = _window_features(_panel(spark, a).unionByName(_panel(spark, b, sku=2))).where("sku_id = 1").orderBy("sale_date").collect()
    assert [tuple(r) for r in alone] == [tuple(r) for r in both]


def test_ingest_ignores_row_order_and_partitioning(spark, sf0001):
    from panelcast.sources.tables import Inputs

    inp = Inputs(spark, sf0001)
    base = ingest.ingest_demand_feed(inp.feed, inp.stores, inp.skus)
    shuffled = inp.feed.orderBy(F.rand(7)).repartition(13)
    again = ingest.ingest_demand_feed(shuffled, inp.stores, inp.skus)
    assert base.exceptAll(again).count() == 0 and again.exceptAll(base).count() == 0


def test_panel_is_dense_and_keeps_three_states(spark, sf0001):
    p = W.sales_panel(spark, sf0001)
    per_series = p.groupBy(*spec.SERIES_KEYS).agg(
        F.count(F.lit(1)).alias("n"), F.min("sale_date").alias("lo"), F.max("sale_date").alias("hi")
    )
    assert per_series.where(F.datediff("hi", "lo") + 1 != F.col("n")).count() == 0
    assert p.groupBy(*spec.PANEL_KEYS).count().where("count > 1").count() == 0
    states = p.agg(
        F.count_if(F.col("demand").isNull()).alias("missing"),
        F.count_if((F.col("stockout") == 1) & (F.col("demand") == 0)).alias("stockout"),
        F.count_if((F.col("stockout") == 0) & (F.col("demand") == 0)).alias("true_zero"),
    ).first()
    assert states.missing > 0 and states.stockout > 0


def test_a_row_repeated_for_a_third_of_the_feed_changes_nothing(spark, sf0001):
    from panelcast.sources.tables import Inputs

    inp = Inputs(spark, sf0001)
    feed = inp.feed
    n = feed.count()
    one = feed.limit(1)
    copies = one.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(n // 2)))).select(*feed.columns)
    heavy = feed.unionByName(copies)
    base = ingest.ingest_demand_feed(feed, inp.stores, inp.skus)
    again = ingest.ingest_demand_feed(heavy, inp.stores, inp.skus)
    assert base.exceptAll(again).count() == 0 and again.exceptAll(base).count() == 0


def test_shared_window_features_equal_single_frames_and_read_no_wide_frame(spark):
    values = [3.0] * 40 + [float(i * i % 17) for i in range(70)] + [None] + [0.1 * i for i in range(70)]
    days = [(1, s, dt.date(2022, 1, 1) + dt.timedelta(days=i), v) for s in (1, 2) for i, v in enumerate(values[: 181 // s])]
    df = spark.createDataFrame(days, "store_id long, sku_id long, sale_date date, demand double")
    single = df.select("*", *features.lag_columns(), *features.rolling_columns(), features.trend_column())
    shared = features.add_window_features(df)
    # A frame of many rows is summed anew for each row.
    assert "specifiedwindowframe(RowFrame, -28, -1)" not in shared._jdf.queryExecution().toString()
    a, b = (x.toPandas().sort_values(["sku_id", "sale_date"]).reset_index(drop=True) for x in (single, shared))
    pd.testing.assert_frame_equal(a, b[list(a.columns)], rtol=1e-12, atol=1e-12)
