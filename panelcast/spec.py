"""Column names, declared schemas and default parameters of the demand panel.

Every reader uses these schemas, so a file with a drifted schema fails on read
instead of being silently re-typed by inference.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

# A series is one (store, SKU) pair; its rows are ordered by sale day.
SERIES_KEYS = ["store_id", "sku_id"]
DATE = "sale_date"
TARGET = "demand"
PANEL_KEYS = SERIES_KEYS + [DATE]

FEED_SCHEMA = T.StructType(
    [
        T.StructField("store_id", T.LongType()),
        T.StructField("sku_id", T.LongType()),
        T.StructField("sale_date", T.DateType()),
        T.StructField("demand", T.DoubleType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("promotion", T.IntegerType()),
        T.StructField("stockout", T.IntegerType()),
        T.StructField("category", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

SKU_SCHEMA = T.StructType(
    [
        T.StructField("sku_id", T.LongType()),
        T.StructField("sku_code", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("base_price", T.DoubleType()),
        T.StructField("pack_size", T.IntegerType()),
        T.StructField("launched_on", T.DateType()),
        T.StructField("discontinued_on", T.DateType()),
    ]
)

STORE_SCHEMA = T.StructType(
    [
        T.StructField("store_id", T.LongType()),
        T.StructField("store_code", T.StringType()),
        T.StructField("store_name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("format", T.StringType()),
        T.StructField("floor_area_m2", T.IntegerType()),
        T.StructField("opened_on", T.DateType()),
        T.StructField("closed_on", T.DateType()),
    ]
)

FORECAST_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("sku_id", T.LongType()),
        T.StructField("target_date", T.DateType()),
        T.StructField("prediction", T.DoubleType()),
    ]
)

MODEL_RUN_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("params", T.StringType()),
        T.StructField("features", T.ArrayType(T.StringType())),
        T.StructField("train_start", T.DateType()),
        T.StructField("train_end", T.DateType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("note", T.StringType()),
    ]
)

# Columns of the dense panel, in output order.
PANEL_COLUMNS = [
    "store_id",
    "sku_id",
    "sale_date",
    "demand",
    "price",
    "promotion",
    "stockout",
    "category",
    "region",
]

# Default cut dates of the forecasting workload: training ends before
# VALIDATION_START, validation runs to the day before TEST_START.
VALIDATION_START = dt.date(2023, 1, 1)
TEST_START = dt.date(2023, 7, 1)

# Default drift windows: 90 days before REFERENCE_END against 30 days from
# CURRENT_START.
REFERENCE_END = dt.date(2023, 7, 1)
CURRENT_START = dt.date(2023, 10, 1)
REFERENCE_DAYS = 90
CURRENT_DAYS = 30

# Window lengths of the feature table.
LAG_DAYS = (1, 7, 14, 28, 56)
ROLLING_WINDOWS = (7, 14, 28)
FOURIER_TERMS = 3
