"""Streaming jobs: the final tables equal the batch results, across batches and restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from panelcast import spec
from tests.oracle import assert_same

K3 = ["store_id", "sku_id", "sale_date"]


def _write_chunks(spark, feed_path, folder, n):
    """Copy the feed into n files in load order (each file one later load window)."""
    feed = spark.read.parquet(feed_path)
    ts = feed.withColumn("_us", F.unix_micros("loaded_at"))
    cuts = ts.approxQuantile("_us", [i / n for i in range(1, n)], 0.0)
    edges = [None, *cuts, None]
    for i in range(n):
        part = ts
        if edges[i] is not None:
            part = part.where(F.col("_us") > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col("_us") <= edges[i + 1])
        part.drop("_us").coalesce(1).write.parquet(os.path.join(folder, f"chunk_{i:03d}"))


@pytest.fixture()
def chunked_feed(spark, sf0001, scratch_dir):
    folder = os.path.join(scratch_dir, "chunks")
    _write_chunks(spark, os.path.join(sf0001, "demand_daily.parquet"), folder, 6)
    return folder


def _stage(folder, dest, names):
    os.makedirs(dest, exist_ok=True)
    for name in names:
        src = os.path.join(folder, name)
        for f in os.listdir(src):
            if f.endswith(".parquet"):
                os.link(os.path.join(src, f), os.path.join(dest, f"{name}-{f}"))


def _load(spark, landing, number, sale_day, demand, loaded):
    row = [(1, number, dt.date(2023, 1, sale_day), demand, 1.0, 0, 0, "A", "R", loaded)]
    spark.createDataFrame(row, spec.FEED_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


@pytest.mark.parametrize(
    "job,sql,keys,with_forecasts",
    [
        ("stream_ingest_demand", "STREAMED_PANEL_ROWS_SQL", K3, False),
        ("stream_daily_store_totals", "STORE_DAILY_TOTALS_SQL", ["store_id", "sale_date"], False),
        ("stream_accuracy_monitor", "WEEKLY_ACCURACY_SQL", ["model", "week_start"], True),
    ],
)
def test_stream_jobs_match_reference_sql(spark, sf001, job, sql, keys, with_forecasts):
    from panelcast.operators import evaluation_sql, panel_sql
    from panelcast.plans import workload
    from panelcast.streaming import streaming_sql

    ctes = panel_sql.PANEL_CTES + (evaluation_sql.FORECAST_CTES if with_forecasts else "")
    assert_same(getattr(workload, job)(spark, sf001), ctes + getattr(streaming_sql, sql), sf001, keys)
