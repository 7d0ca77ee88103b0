"""The dense daily sales panel and the row-level views of it.

A series lives from its first to its last current valid row. The panel holds
one row per series per day of its life; a day without a row has NULL demand
and price and zero promotion and stockout flags. Three states stay distinct:
missing (NULL demand), stockout (flag 1, demand 0) and a true zero.

Densification needs no spine table or cross join: each row looks at the next
row of its series (`lead`) and emits itself plus the missing days up to it
(`explode(sequence(...))`). Its window sets up the series partitioning that
every later per-series step reuses.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast import spec
from panelcast.functions.dates import utc_date


def series_window(*, rows: tuple[int, int] | None = None) -> Window:
    """Rows of one series in date order, optionally a trailing row frame."""
    w = Window.partitionBy(*spec.SERIES_KEYS).orderBy(spec.DATE)
    if rows is not None:
        w = w.rowsBetween(*rows)
    return w


def build_sales_panel(current: DataFrame) -> DataFrame:
    """Dense panel from current valid rows (`ingest_demand_feed`)."""
    gap_days = F.coalesce(F.datediff(F.lead(spec.DATE).over(series_window()), F.col(spec.DATE)), F.lit(1))
    expanded = current.withColumn("_gap", gap_days).withColumn(
        "_offset", F.explode(F.sequence(F.lit(0), F.col("_gap") - 1))
    )
    own = F.col("_offset") == 0
    return expanded.select(
        "store_id",
        "sku_id",
        F.date_add(F.col(spec.DATE), F.col("_offset")).alias(spec.DATE),
        F.when(own, F.col("demand")).alias("demand"),
        F.when(own, F.col("price")).alias("price"),
        F.when(own, F.col("promotion")).otherwise(F.lit(0)).alias("promotion"),
        F.when(own, F.col("stockout")).otherwise(F.lit(0)).alias("stockout"),
        "category",
        "region",
    )


def observed_rows(panel: DataFrame) -> DataFrame:
    """Panel rows whose demand was observed: not missing and not a stockout."""
    return panel.where(F.col("demand").isNotNull() & (F.col("stockout") == 0))


def series_health(feed: DataFrame, current: DataFrame) -> DataFrame:
    """One quality record per series of the panel.

    `current` is the output of `ingest_demand_feed`. Load counts come from the
    raw feed: a restated day has more than one distinct load, and a late row
    arrived more than one UTC day after its sale day.
    """
    distinct_loads = feed.select(*spec.PANEL_KEYS, "loaded_at").dropDuplicates([*spec.PANEL_KEYS, "loaded_at"])
    late = (F.datediff(utc_date(F.col("loaded_at")), F.col(spec.DATE)) > 1).cast("long")
    per_day = distinct_loads.groupBy(*spec.PANEL_KEYS).agg(
        F.count(F.lit(1)).alias("_loads"), F.sum(late).alias("_late")
    )
    load_stats = per_day.groupBy(*spec.SERIES_KEYS).agg(
        F.count_if(F.col("_loads") > 1).alias("n_restated"), F.sum("_late").alias("n_late")
    )
    life = current.groupBy(*spec.SERIES_KEYS).agg(
        F.min(spec.DATE).alias("first_date"),
        F.max(spec.DATE).alias("last_date"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("demand").isNull()).alias("n_null_demand"),
        F.count_if(F.col("stockout") == 1).alias("n_stockout_days"),
    )
    n_days = (F.datediff(F.col("last_date"), F.col("first_date")) + 1).cast("int")
    return life.join(load_stats, spec.SERIES_KEYS, "left").select(
        *spec.SERIES_KEYS,
        "first_date",
        "last_date",
        n_days.alias("n_days"),
        "n_rows",
        (n_days - F.col("n_rows")).cast("long").alias("n_gap_days"),
        "n_null_demand",
        "n_stockout_days",
        F.coalesce(F.col("n_restated"), F.lit(0)).cast("long").alias("n_restated"),
        F.coalesce(F.col("n_late"), F.lit(0)).cast("long").alias("n_late"),
    )


def late_arrival_profile(feed: DataFrame) -> DataFrame:
    """Distribution of arrival lag (UTC load day minus sale day) per store.

    Distinct rows are counted by (store, SKU, day, load); the per-store
    aggregate is tiny, so the cumulative window over it is cheap even for a
    store holding a large share of all rows.
    """
    distinct_rows = feed.select(*spec.PANEL_KEYS, "loaded_at").dropDuplicates(
        [*spec.PANEL_KEYS, "loaded_at"]
    )
    lag = F.datediff(utc_date(F.col("loaded_at")), F.col(spec.DATE)).cast("int")
    counts = distinct_rows.groupBy("store_id", lag.alias("lag_days")).agg(F.count(F.lit(1)).alias("n_rows"))
    store_total = F.sum("n_rows").over(Window.partitionBy("store_id"))
    running = F.sum("n_rows").over(
        Window.partitionBy("store_id").orderBy("lag_days").rowsBetween(Window.unboundedPreceding, 0)
    )
    return counts.select(
        "store_id",
        "lag_days",
        "n_rows",
        (F.col("n_rows") / store_total).alias("share"),
        (running / store_total).alias("cum_share"),
    )


# Longer id lists are applied as a broadcast semi-join instead of an IN-list.
IN_LIST_MAX = 1000


def _keep(df: DataFrame, col: str, values: list | None) -> DataFrame:
    if values is None:
        return df
    if not values:
        return df.where(F.lit(False))
    if len(values) <= IN_LIST_MAX:
        return df.where(F.col(col).isin(list(values)))
    dtype = df.schema[col].dataType.simpleString()
    ids = df.sparkSession.createDataFrame([(v,) for v in values], f"{col} {dtype}")
    return df.join(F.broadcast(ids), col, "left_semi")


def filter_panel(
    panel: DataFrame,
    stores: list[int] | None,
    skus: list[int] | None,
    categories: list[str] | None,
    date_range: tuple[dt.date | None, dt.date | None] | None = None,
) -> DataFrame:
    """Rows whose store, SKU and category are each in their list.

    None selects everything on that dimension; an empty list matches
    nothing. The date range (inclusive) applies only when both ends are
    given. Short lists and the range are plain predicates that reach the
    Parquet scan.
    """
    out = _keep(_keep(_keep(panel, "store_id", stores), "sku_id", skus), "category", categories)
    if date_range is not None and date_range[0] is not None and date_range[1] is not None:
        out = out.where(F.col(spec.DATE).between(F.lit(date_range[0]), F.lit(date_range[1])))
    return out


def filter_domains(panel: DataFrame, n_default_stores: int = 3, n_default_skus: int = 5) -> DataFrame:
    """Choices of the interactive report with their defaults.

    Distinct stores, SKUs and categories are aggregates (partial aggregation
    before the shuffle). The defaults are top-k queries (per-partition heaps
    and a merge of k rows), flagged by a join with the k chosen ids.
    """
    parts = []
    for kind, col, k in (("store", "store_id", n_default_stores), ("sku", "sku_id", n_default_skus)):
        ids = panel.select(F.col(col).alias("_v")).distinct()
        chosen = ids.orderBy("_v").limit(k).withColumn("is_default", F.lit(True))
        flagged = ids.join(F.broadcast(chosen), "_v", "left")
        parts.append(
            flagged.select(
                F.lit(kind).alias("kind"),
                F.col("_v").cast("string").alias("item_value"),
                F.coalesce(F.col("is_default"), F.lit(False)).alias("is_default"),
            )
        )
    cats = (
        panel.where(F.col("category").isNotNull())
        .select(F.lit("category").alias("kind"), F.col("category").alias("item_value"))
        .distinct()
        .withColumn("is_default", F.lit(True))
    )
    bounds = panel.agg(F.min(spec.DATE).alias("lo"), F.max(spec.DATE).alias("hi"))
    dates = bounds.select(
        F.explode(
            F.array(
                F.struct(F.lit("min_date").alias("kind"), F.date_format("lo", "yyyy-MM-dd").alias("item_value")),
                F.struct(F.lit("max_date").alias("kind"), F.date_format("hi", "yyyy-MM-dd").alias("item_value")),
            )
        ).alias("d")
    ).select("d.kind", "d.item_value", F.lit(True).alias("is_default"))
    return parts[0].unionByName(parts[1]).unionByName(cats).unionByName(dates.where(F.col("item_value").isNotNull()))


def sample_rows(panel: DataFrame, n: int = 5000, seed: int = 42) -> DataFrame:
    """A reproducible sample of up to `n` panel rows with known demand.

    Each row gets a hash of the seed and its key, so the choice does not
    depend on partitioning or row order; the n smallest hashes win. The top-n
    is a per-partition heap plus one merge of n rows, not a global sort.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in spec.PANEL_KEYS])
    known = panel.where(F.col("demand").isNotNull()).withColumn("_h", h)
    return known.orderBy("_h", *spec.PANEL_KEYS).limit(n).select(*spec.PANEL_COLUMNS)


def temporal_split(
    panel: DataFrame,
    val_date: dt.date = spec.VALIDATION_START,
    test_date: dt.date = spec.TEST_START,
) -> DataFrame:
    """Label every row train, validation or test by its date."""
    return panel.select(*spec.PANEL_KEYS, split_label(val_date, test_date).alias("split"))


def split_label(val_date: dt.date, test_date: dt.date) -> Column:
    d = F.col(spec.DATE)
    return (
        F.when(d < F.lit(val_date), F.lit("train"))
        .when(d < F.lit(test_date), F.lit("validation"))
        .otherwise(F.lit("test"))
    )


def fraction_split(panel: DataFrame, train: float = 0.7, validation: float = 0.85) -> DataFrame:
    """Split each series by position into train, validation and test parts."""
    pos = (F.row_number().over(series_window()) - 1).cast("int")
    n = F.count(F.lit(1)).over(Window.partitionBy(*spec.SERIES_KEYS))
    a = F.floor(F.lit(float(train)) * n.cast("double"))
    b = F.floor(F.lit(float(validation)) * n.cast("double"))
    with_pos = panel.select(*spec.PANEL_KEYS, pos.alias("pos"), a.alias("_a"), b.alias("_b"))
    label = (
        F.when(F.col("pos") < F.col("_a"), F.lit("train"))
        .when(F.col("pos") < F.col("_b"), F.lit("validation"))
        .otherwise(F.lit("test"))
    )
    return with_pos.select(*spec.PANEL_KEYS, "pos", label.alias("split"))
