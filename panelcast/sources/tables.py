"""Readers of the raw input tables and a versioned, atomic table writer.

Readers always pass a declared schema: no inference, and a type drift in a
file fails the read. NaN in a measure column is turned into NULL on input, so
"missing" has one representation everywhere downstream.

`write_table` never deletes or overwrites files. Each write goes to a new
version folder under the table root, and Spark's `_SUCCESS` marker, written
last, commits it. `read_table` picks the newest committed version, so a
half-written rerun is invisible and a complete rerun simply becomes the new
current version. Retention of old versions is left to the operator of the
storage.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast import spec

VERSION_PREFIX = "v="


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; any other value passes unchanged."""
    return F.nanvl(c, F.lit(None).cast(T.DoubleType()))


def _table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """The raw daily demand feed, NaN measures read as NULL."""
    df = spark.read.schema(spec.FEED_SCHEMA).parquet(path)
    return df.withColumn("demand", nan_to_null(F.col("demand"))).withColumn(
        "price", nan_to_null(F.col("price"))
    )


def read_sku_catalog(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(spec.SKU_SCHEMA).parquet(path)


def read_store_master(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(spec.STORE_SCHEMA).parquet(path)


def read_forecasts(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.schema(spec.FORECAST_SCHEMA).parquet(path)
    return df.withColumn("prediction", nan_to_null(F.col("prediction")))


def read_model_runs(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(spec.MODEL_RUN_SCHEMA).parquet(path)


@dataclass(frozen=True)
class Inputs:
    """The raw tables of one workload, read lazily from one folder."""

    spark: SparkSession
    root: str

    @property
    def feed(self) -> DataFrame:
        return read_feed(self.spark, _table_path(self.root, "demand_daily"))

    @property
    def skus(self) -> DataFrame:
        return read_sku_catalog(self.spark, _table_path(self.root, "sku_catalog"))

    @property
    def stores(self) -> DataFrame:
        return read_store_master(self.spark, _table_path(self.root, "store_master"))

    @property
    def forecasts(self) -> DataFrame:
        return read_forecasts(self.spark, _table_path(self.root, "forecasts"))

    @property
    def model_runs(self) -> DataFrame:
        return read_model_runs(self.spark, _table_path(self.root, "model_runs"))


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def table_state(spark: SparkSession, root: str, names: tuple[str, ...]) -> tuple:
    """Size and time of change of each table's files; it differs once their data was replaced."""
    state = []
    for name in names:
        fs, path = _fs(spark, _table_path(root, name))
        state += [(f.getPath().toString(), f.getLen(), f.getModificationTime()) for f in fs.listStatus(path)]
    return tuple(sorted(state))


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Committed version folders of a table, oldest first."""
    fs, jroot = _fs(spark, root)
    if not fs.exists(jroot):
        return []
    jvm = spark._jvm
    out = []
    for status in fs.listStatus(jroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(status.getPath().toString())
    return sorted(out)


def write_table(
    df: DataFrame,
    root: str,
    sort_by: list[str] | None = None,
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    clustered: bool = False,
) -> str:
    """Write `df` as a new committed version of the table at `root`.

    With `sort_by`, rows are clustered by the first two sort columns (the
    series keys) and sorted within each file, so readers get compact row
    groups and min/max statistics that prune on those keys. Pass
    `clustered=True` when `df` is already partitioned that way (for example
    the output of series windows) to skip the shuffle. Partition columns lead
    the sort so the writer keeps one open file per task. Returns the version
    folder.
    """
    stamp = f"{int(time.time() * 1000):015d}"
    target = f"{root.rstrip('/')}/{VERSION_PREFIX}{stamp}-{uuid.uuid4().hex[:12]}"
    out = df
    if sort_by:
        if not clustered:
            out = out.repartition(*[F.col(c) for c in sort_by[:2]])
        out = out.sortWithinPartitions(*(partition_by or []), *sort_by)
    writer = out.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save(target)
    return target


def read_table(
    spark: SparkSession,
    root: str,
    schema: T.StructType | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame | None:
    """The newest committed version of a table, or None if there is none."""
    versions = committed_versions(spark, root)
    if not versions:
        return None
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(versions[-1])


def write_csv_with_header(df: DataFrame, root: str) -> str:
    """Small report tables as one CSV file with a header row."""
    return write_table(df.coalesce(1), root, fmt="csv", options={"header": "true"})


def read_csv_with_header(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame | None:
    return read_table(spark, root, schema=schema, fmt="csv", options={"header": "true"})
