"""Jobs that write their results as tables.

Each job reads the raw tables from `tables_root` and writes under `out_root`
with `tables.write_table`: a new committed version per run, so a rerun is
idempotent and readers never see a half-written table. Jobs that derive many
outputs from the feed or the panel write it to shared storage once
(`session.stored`) instead of holding it in the executors' memory.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast import spec
from panelcast.operators import drift, evaluation, features, ingest, panel, profile, reports
from panelcast.session import reuse, stored
from panelcast.sources import tables
from panelcast.sources.tables import Inputs

PANEL_ROW_SCHEMA = T.StructType([*[f for f in spec.FEED_SCHEMA.fields if f.name != "loaded_at"], spec.FEED_SCHEMA["loaded_at"]])

LEADERBOARD_SCHEMA = T.StructType(
    [
        T.StructField("rank_pos", T.IntegerType()),
        T.StructField("model", T.StringType()),
        T.StructField("rmse", T.DoubleType()),
        T.StructField("mae", T.DoubleType()),
        T.StructField("mape", T.DoubleType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("horizon_days", T.IntegerType()),
    ]
)


@dataclass(frozen=True)
class Written:
    name: str
    path: str


def ingest_job(spark: SparkSession, tables_root: str, out_root: str) -> list[Written]:
    """Current panel rows (sorted by store, SKU, day) and the quarantine beside them."""
    inp = Inputs(spark, tables_root)
    classified = stored(ingest.classify_rows(ingest.current_rows(inp.feed), inp.stores, inp.skus))
    rows = classified.where(F.col("reason").isNull()).select(*spec.PANEL_COLUMNS, "loaded_at")
    bad = classified.where(F.col("reason").isNotNull()).select(*spec.PANEL_KEYS, "demand", "loaded_at", "reason")
    written = [
        Written("panel_rows", tables.write_table(rows, f"{out_root}/panel_rows", sort_by=spec.PANEL_KEYS)),
        Written("quarantine", tables.write_table(bad, f"{out_root}/quarantine", sort_by=spec.PANEL_KEYS)),
    ]
    return written


def read_panel_rows(spark: SparkSession, out_root: str) -> DataFrame | None:
    return tables.read_table(spark, f"{out_root}/panel_rows", schema=PANEL_ROW_SCHEMA)


def panel_job(spark: SparkSession, tables_root: str, out_root: str) -> list[Written]:
    """The dense panel, written after the ingest outputs it is built from."""
    written = ingest_job(spark, tables_root, out_root)
    rows = read_panel_rows(spark, out_root)
    dense = panel.build_sales_panel(ingest.cluster_by_series(rows, rows.count()))
    path = tables.write_table(dense, f"{out_root}/sales_panel", sort_by=spec.PANEL_KEYS, clustered=True)
    written.append(Written("sales_panel", path))
    return written


def feature_table_job(spark: SparkSession, tables_root: str, out_root: str) -> list[Written]:
    """The feature table, partitioned by split so each split is read alone."""
    inp = Inputs(spark, tables_root)
    p = stored(panel.build_sales_panel(ingest.ingest_demand_feed(inp.feed, inp.stores, inp.skus)))
    feats = features.build_feature_table(ingest.cluster_by_series(p, p.count()), features.category_codes(p)).withColumn(
        "split", panel.split_label(spec.VALIDATION_START, spec.TEST_START)
    )
    path = tables.write_table(
        feats, f"{out_root}/feature_table", sort_by=spec.PANEL_KEYS, partition_by=["split"], clustered=True
    )
    return [Written("feature_table", path)]


def eda_tables(p: DataFrame) -> dict[str, DataFrame]:
    """Every profile table of the report, from one panel."""
    daily = reports.daily_mean(p)
    return {
        "overview": profile.dataset_overview(p),
        "missing": profile.missing_profile(p),
        "describe_demand": profile.describe_demand(p),
        "iqr_outlier_rate": profile.iqr_outlier_rate(p),
        "iqr_outlier_split": profile.iqr_outlier_split(p),
        "row_classes": profile.row_classes(p),
        "target_correlation": profile.target_correlation(p),
        "correlation_matrix": profile.correlation_matrix(p),
        "demand_histogram": profile.demand_histogram(p),
        "kernel_density": profile.kernel_density(p),
        "category_boxplot": profile.category_boxplot(p),
        "price_regression": profile.price_regression(p),
        "promo_distribution": profile.promo_distribution(p),
        "store_sku_matrix": profile.store_sku_matrix(p),
        "daily_mean": daily,
        "season_weekday": reports.season_weekday(daily),
        "season_month": reports.season_month(daily),
        "season_week": reports.season_week(daily),
        "season_year_week": reports.season_year_week(daily),
    }


def eda_report_job(spark: SparkSession, tables_root: str, out_root: str) -> list[Written]:
    """Profile the panel once and write each report table."""
    inp = Inputs(spark, tables_root)
    p = stored(panel.build_sales_panel(ingest.ingest_demand_feed(inp.feed, inp.stores, inp.skus)))
    daily = reuse(reports.daily_mean(p))
    out = []
    for name, df in eda_tables(p).items():
        if name == "daily_mean":
            df = daily
        elif name.startswith("season_"):
            df = getattr(reports, name)(daily)
        out.append(Written(name, tables.write_table(df.coalesce(1), f"{out_root}/eda/{name}")))
    daily.unpersist()
    return out


def evaluation_job(spark: SparkSession, tables_root: str, out_root: str) -> list[Written]:
    """Leaderboard as CSV with a header row, and one appended run-log row per model."""
    inp = Inputs(spark, tables_root)
    current = evaluation.current_forecasts(inp.forecasts, inp.model_runs)
    lo, hi = evaluation.forecast_date_range(inp.forecasts)
    aligned = reuse(evaluation.align_predictions(current, evaluation.actuals(inp.feed, inp.stores, inp.skus, lo, hi)))
    board = evaluation.evaluate_forecast_runs(aligned)
    shown = evaluation.leaderboard(board, aligned)
    csv_path = tables.write_csv_with_header(shown, f"{out_root}/leaderboard_csv")
    log = board.select(
        "model", "n_rows", "rmse", "mae", "mape", F.current_timestamp().alias("logged_at")
    )
    log_root = f"{out_root}/evaluation_log"
    log.write.mode("append").parquet(log_root)
    aligned.unpersist()
    return [Written("leaderboard_csv", csv_path), Written("evaluation_log", log_root)]


def read_leaderboard_csv(spark: SparkSession, out_root: str) -> DataFrame | None:
    return tables.read_csv_with_header(spark, f"{out_root}/leaderboard_csv", LEADERBOARD_SCHEMA)


def drift_job(spark: SparkSession, tables_root: str, out_root: str) -> list[Written]:
    """Drift summary with the PSI bin detail beside it."""
    inp = Inputs(spark, tables_root)
    p = panel.build_sales_panel(ingest.ingest_demand_feed(inp.feed, inp.stores, inp.skus))
    samples = reuse(drift.window_samples(p))
    bins = reuse(drift.psi_bins(samples))
    summary = drift.drift_summary(samples, bins=bins)
    detail = drift.psi_detail(bins)
    written = [
        Written("drift_summary", tables.write_table(summary.coalesce(1), f"{out_root}/drift/summary")),
        Written("psi_bins", tables.write_table(detail.coalesce(1), f"{out_root}/drift/psi_bins")),
    ]
    bins.unpersist()
    samples.unpersist()
    return written

