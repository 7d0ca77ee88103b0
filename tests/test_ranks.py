"""Ranks and running sums over values that crowd into a narrow range; all values are made up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.functions.stats import exact_quantiles, running_totals


@pytest.fixture()
def many_ranges(spark):
    """Small tables keep all their ranges, as large ones do."""
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)


def crowded(spark, n=20_000):
    """All values but one lie within a millionth; two thirds of the rows belong to one group."""
    value = F.when(F.col("id") == 0, 1e12).otherwise(1 + F.pmod(F.xxhash64("id"), F.lit(5_000)) / 5e9)
    return spark.range(n).select(F.when(F.col("id") % 3 == 0, F.lit("b")).otherwise(F.lit("a")).alias("g"), value.alias("v"))


def test_quantiles_equal_a_sort_of_each_group(spark, many_ranges):
    rows = crowded(spark)
    got = {r.g: tuple(r)[1:] for r in exact_quantiles(rows, "v", [0.0, 0.01, 0.5, 0.999, 1.0], list("klmno"), ["g"]).collect()}
    for group, part in rows.toPandas().groupby("g"):
        assert np.allclose(got[group], np.quantile(part["v"], [0.0, 0.01, 0.5, 0.999, 1.0]), rtol=1e-14)


def test_running_sums_equal_a_cumulative_sum(spark, many_ranges):
    counts = crowded(spark).groupBy("g", "v").agg(F.count("*").alias("n"))
    got = running_totals(counts, "v", ["n"], ["g"]).toPandas().sort_values(["g", "v"])
    assert (got["cum_n"] == got.groupby("g")["n"].cumsum()).all() and got["n"].sum() == 20_000


def test_crowded_values_spread_over_tasks(spark, many_ranges):
    counts = crowded(spark).groupBy("v").agg(F.count("*").alias("n")).withColumn("_g", F.lit(0))
    sizes = [r["count"] for r in counts.repartitionByRange("_g", "v").groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) > 4 and max(sizes) < 0.3 * sum(sizes)
