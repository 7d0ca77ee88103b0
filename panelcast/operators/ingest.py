"""Ingestion of the raw daily demand feed into the current, validated panel rows.

The feed carries one row per series day per load: late rows, restatements by a
later load, and exact repeats. The *current* row of a (store, SKU, day) key is
the one of the latest load. A current row is rejected (quarantined) if its
demand is negative or its store or SKU is unknown; an older valid row of the
same key does not come back in its place.

Scale: the latest load per key is a hash aggregate with a partial step
before its shuffle, so repeated rows collapse map-side: a load sent many
times, even a third of all rows, costs one row per map task in the shuffle,
not one hot reducer. Every later series step (densification, windows,
per-series quantiles) then shares one hash partitioning by (store_id,
sku_id); a series holds at most one row per day, so a hot store spreads over
its many series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast import spec
from panelcast.functions.joins import lookup_join

MEASURES = ["demand", "price", "promotion", "stockout", "loaded_at"]

PARTITION_ROWS = 250_000

# Quarantine reasons, in the order they are tested.
NEGATIVE_DEMAND = "negative_demand"
UNKNOWN_STORE = "unknown_store"
UNKNOWN_SKU = "unknown_sku"


def cluster_by_series(df: DataFrame, n_rows: int) -> DataFrame:
    """Hash-partition about `n_rows` rows by series, so every per-series step reuses it.

    Partitions get more, not larger, as a table grows: compressed rows take so
    little space that Spark would otherwise join many of them into one task.
    """
    count = max(df.sparkSession.sparkContext.defaultParallelism, -(-n_rows // PARTITION_ROWS))
    return df.repartition(count, *[F.col(c) for c in spec.SERIES_KEYS])


def current_rows(feed: DataFrame) -> DataFrame:
    """The latest load of every (store, SKU, day) key; repeats count once.

    Rows of one key and load are identical, so taking each measure from the
    latest load (`max_by` per column, a NULL included) yields that one row.
    Per-column `max_by` on primitive types runs as a hash aggregate with a
    map-side partial step.
    """
    values = [F.max_by(F.col(c), F.col("loaded_at")).alias(c) for c in MEASURES if c != "loaded_at"]
    return feed.groupBy(*spec.PANEL_KEYS).agg(*values, F.max("loaded_at").alias("loaded_at"))


def classify_rows(current: DataFrame, stores: DataFrame, skus: DataFrame) -> DataFrame:
    """Attach canonical category and region and the rejection reason, if any.

    The feed's own category and region text is ignored; the dimension tables
    are the source of truth for both.
    """
    store_dim = stores.select("store_id", F.col("region").alias("_region"), F.lit(True).alias("_store_ok"))
    sku_dim = skus.select("sku_id", F.col("category").alias("_category"), F.lit(True).alias("_sku_ok"))
    joined = lookup_join(lookup_join(current, store_dim, ["store_id"]), sku_dim, ["sku_id"])
    reason = (
        F.when(F.col("demand") < 0, F.lit(NEGATIVE_DEMAND))
        .when(F.col("_store_ok").isNull(), F.lit(UNKNOWN_STORE))
        .when(F.col("_sku_ok").isNull(), F.lit(UNKNOWN_SKU))
    )
    return joined.select(
        *spec.PANEL_KEYS,
        "demand",
        "price",
        "promotion",
        "stockout",
        F.col("_category").alias("category"),
        F.col("_region").alias("region"),
        "loaded_at",
        reason.alias("reason"),
    )


def ingest_demand_feed(feed: DataFrame, stores: DataFrame, skus: DataFrame) -> DataFrame:
    """Clean current panel rows: one valid row per (store, SKU, day)."""
    classified = classify_rows(current_rows(feed), stores, skus)
    return classified.where(F.col("reason").isNull()).select(*spec.PANEL_COLUMNS, "loaded_at")


def quarantine_demand_rows(feed: DataFrame, stores: DataFrame, skus: DataFrame) -> DataFrame:
    """Current rows that ingestion rejects, with the first reason that applies."""
    classified = classify_rows(current_rows(feed), stores, skus)
    return classified.where(F.col("reason").isNotNull()).select(
        *spec.PANEL_KEYS, "demand", "loaded_at", "reason"
    )
