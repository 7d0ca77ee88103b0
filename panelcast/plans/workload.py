"""Ready-made jobs over a folder of raw input tables.

Each function takes a SparkSession and the folder holding `demand_daily`,
`store_master`, `sku_catalog`, `forecasts` and `model_runs` (Parquet), and
returns a lazy DataFrame. They compose the operators of `panelcast.operators`
with the workload's default parameters; callers with other parameters call
the operators directly.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast import spec
from panelcast.operators import cleaning, drift, evaluation, features, ingest, learners, naive, panel, planning, profile, reports, series_models
from panelcast.plans import jobs
from panelcast.session import reuse, stable, table_dir, work_dir
from panelcast.sources import tables
from panelcast.streaming import feed_jobs
from panelcast.sources.tables import Inputs


def current_panel_rows(spark: SparkSession, root: str) -> DataFrame:
    """Clean current feed rows: latest load per series day, invalid rows removed."""
    inp = Inputs(spark, root)
    return ingest.ingest_demand_feed(inp.feed, inp.stores, inp.skus)


# The jobs below write their tables under the session's shared folder and read
# them back. In a session without one they return the same rows unwritten.


def ingest_demand_feed(spark: SparkSession, root: str) -> DataFrame:
    """Run the ingest job (panel rows and quarantine written as new versions); read the rows back."""
    out = work_dir(spark, "ingest")
    jobs.ingest_job(spark, root, out)
    return jobs.read_panel_rows(spark, out)


def quarantine_demand_rows(spark: SparkSession, root: str) -> DataFrame:
    out = work_dir(spark, "ingest")
    jobs.ingest_job(spark, root, out)
    return tables.read_table(spark, f"{out}/quarantine")


def build_sales_panel(spark: SparkSession, root: str) -> DataFrame:
    """Write the ingest outputs and the dense panel; read the panel back."""
    out = work_dir(spark, "panel")
    jobs.panel_job(spark, root, out)
    return tables.read_table(spark, f"{out}/sales_panel")


def build_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Write the feature table partitioned by split; read it back."""
    out = work_dir(spark, "features")
    jobs.feature_table_job(spark, root, out)
    return tables.read_table(spark, f"{out}/feature_table")


def eda_report(spark: SparkSession, root: str) -> DataFrame:
    """Write every profile table of the report; list them with their row counts."""
    out = work_dir(spark, "eda")
    written = jobs.eda_report_job(spark, root, out)
    rows = [(w.name, w.path, tables.read_table(spark, f"{out}/eda/{w.name}").count()) for w in written]
    return spark.createDataFrame(rows, "table_name string, path string, n_rows long")


def quarantined_rows(spark: SparkSession, root: str) -> DataFrame:
    """Current feed rows that ingestion rejects, with the first reason that applies."""
    inp = Inputs(spark, root)
    return ingest.quarantine_demand_rows(inp.feed, inp.stores, inp.skus)


def sales_panel(spark: SparkSession, root: str) -> DataFrame:
    """The dense daily panel of every series over its life."""
    rows = current_panel_rows(spark, root)
    return panel.build_sales_panel(ingest.cluster_by_series(rows, Inputs(spark, root).feed.count()))


def observed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Panel rows with observed demand: not missing and not a stockout."""
    return panel.observed_rows(sales_panel(spark, root))


def series_health(spark: SparkSession, root: str) -> DataFrame:
    """One quality record per series: life, gaps, missing values, stockouts, restatements, late rows."""
    inp = Inputs(spark, root)
    return panel.series_health(inp.feed, current_panel_rows(spark, root))


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of arrival lag per store, to choose watermarks and restatement windows."""
    return panel.late_arrival_profile(Inputs(spark, root).feed)


def _keyed(df: DataFrame, *cols: str) -> DataFrame:
    return df.select(*spec.PANEL_KEYS, *cols)


def interpolate_linear(spark: SparkSession, root: str) -> DataFrame:
    """Demand filled linearly by position within each series."""
    return _keyed(cleaning.interpolate_linear(sales_panel(spark, root)), "demand_interp")


def fill_edges(spark: SparkSession, root: str) -> DataFrame:
    """Demand filled from the previous, else next, non-null value of the series, else 0."""
    return _keyed(cleaning.fill_edges(sales_panel(spark, root)), "demand_filled")


def impute_demand(spark: SparkSession, root: str) -> DataFrame:
    """Stockout-aware imputation of missing demand, the feature table's first step."""
    return _keyed(cleaning.impute_demand(sales_panel(spark, root)), "demand_imputed")


def winsor_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Per-series 1% and 99% quantile bounds of demand."""
    return cleaning.winsor_bounds(sales_panel(spark, root))


def approx_winsor_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Per-series 1% and 99% bounds from a mergeable quantile sketch."""
    return cleaning.approx_winsor_bounds(sales_panel(spark, root))


def winsorize(spark: SparkSession, root: str) -> DataFrame:
    """Demand clipped to its series' quantile bounds."""
    return _keyed(cleaning.winsorize(sales_panel(spark, root)), "demand_clipped")


def cap_quantile(spark: SparkSession, root: str) -> DataFrame:
    """Demand capped at the global 99% quantile, with the cap."""
    return _keyed(cleaning.cap_quantile(sales_panel(spark, root)), "demand_capped", "cap")


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """Calendar features of each panel day."""
    return features.calendar_features(sales_panel(spark, root))


def calendar_labels(spark: SparkSession, root: str) -> DataFrame:
    """Weekday and month names of each panel day."""
    return features.calendar_labels(sales_panel(spark, root))


def holiday_flag(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal peak-day flag of each panel day."""
    return features.holiday_flag(sales_panel(spark, root))


def fourier_features(spark: SparkSession, root: str) -> DataFrame:
    """Weekly and yearly sine and cosine terms of each panel day."""
    return features.fourier_features(sales_panel(spark, root))


def encode_category(spark: SparkSession, root: str) -> DataFrame:
    """Code of each category present, in sorted order."""
    return features.category_codes(sales_panel(spark, root))


def lag_features(spark: SparkSession, root: str) -> DataFrame:
    """Demand 1, 7, 14, 28 and 56 days earlier in the same series."""
    return features.lag_features(sales_panel(spark, root))


def rolling_mean(spark: SparkSession, root: str) -> DataFrame:
    """Mean demand of the previous 7, 14 and 28 days."""
    return features.rolling_features(sales_panel(spark, root), "mean")


def rolling_std(spark: SparkSession, root: str) -> DataFrame:
    """Sample standard deviation of demand over the previous 7, 14 and 28 days."""
    return features.rolling_features(sales_panel(spark, root), "std")


def rolling_max(spark: SparkSession, root: str) -> DataFrame:
    """Maximum demand over the previous 7, 14 and 28 days."""
    return features.rolling_features(sales_panel(spark, root), "max")


def demand_trend(spark: SparkSession, root: str) -> DataFrame:
    """Mean of the last four weeks minus the mean of the four before."""
    return features.demand_trend(sales_panel(spark, root))


def interaction_features(spark: SparkSession, root: str) -> DataFrame:
    """Promotion x weekly lag and weekend x weekly mean."""
    return features.interaction_features(sales_panel(spark, root))


def difference(spark: SparkSession, root: str) -> DataFrame:
    """First and weekly differences of demand."""
    return features.difference(sales_panel(spark, root))


def standardize(spark: SparkSession, root: str) -> DataFrame:
    """Per-series z-scores from training-day statistics."""
    return features.standardize(sales_panel(spark, root))


def sequence_windows(spark: SparkSession, root: str) -> DataFrame:
    """28-day histories of imputed demand with the next day as label."""
    return features.sequence_windows(cleaning.impute_demand(sales_panel(spark, root)))


def temporal_split(spark: SparkSession, root: str) -> DataFrame:
    """Train, validation or test label of every panel row by date."""
    return panel.temporal_split(sales_panel(spark, root))


def fraction_split(spark: SparkSession, root: str) -> DataFrame:
    """Train, validation or test label by position within each series."""
    return panel.fraction_split(sales_panel(spark, root))


def sample_rows(spark: SparkSession, root: str) -> DataFrame:
    """A reproducible sample of panel rows with known demand."""
    return panel.sample_rows(sales_panel(spark, root))


def filter_domains(spark: SparkSession, root: str) -> DataFrame:
    """Choices and defaults of the interactive report."""
    return panel.filter_domains(sales_panel(spark, root))


def feature_table(spark: SparkSession, root: str) -> DataFrame:
    """The full feature table with a `split` label by date."""
    feats = features.build_feature_table(sales_panel(spark, root))
    return feats.withColumn("split", panel.split_label(spec.VALIDATION_START, spec.TEST_START))


def dataset_overview(spark: SparkSession, root: str) -> DataFrame:
    """One-row overview of the panel."""
    return profile.dataset_overview(sales_panel(spark, root))


def missing_profile(spark: SparkSession, root: str) -> DataFrame:
    """Percent of missing values per panel column."""
    return profile.missing_profile(sales_panel(spark, root))


def describe_demand(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of demand."""
    return profile.describe_demand(sales_panel(spark, root))


def iqr_outlier_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of demand outside the 1.5 IQR fences."""
    return profile.iqr_outlier_rate(sales_panel(spark, root))


def iqr_outlier_split(spark: SparkSession, root: str) -> DataFrame:
    """Density histograms of normal and outlying demand."""
    return profile.iqr_outlier_split(sales_panel(spark, root))


def row_classes(spark: SparkSession, root: str) -> DataFrame:
    """Stockout, promotion, normal and overlap row counts."""
    return profile.row_classes(sales_panel(spark, root))


def target_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of each numeric column with demand."""
    return profile.target_correlation(sales_panel(spark, root))


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Correlation matrix of demand, price, promotion and stockout."""
    return profile.correlation_matrix(sales_panel(spark, root))


def demand_histogram(spark: SparkSession, root: str) -> DataFrame:
    """60-bin histogram of demand."""
    return profile.demand_histogram(sales_panel(spark, root))


def kernel_density(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian density curve of capped demand on 300 points."""
    return profile.kernel_density(sales_panel(spark, root))


def category_boxplot(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot statistics of capped demand per category."""
    return profile.category_boxplot(sales_panel(spark, root))


def price_regression(spark: SparkSession, root: str) -> DataFrame:
    """Straight-line fit of demand on price with its p-value."""
    return profile.price_regression(sales_panel(spark, root))


def promo_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Demand density and median with and without promotion."""
    return profile.promo_distribution(sales_panel(spark, root))


def store_sku_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Mean demand of every store and SKU pair."""
    return profile.store_sku_matrix(sales_panel(spark, root))


def stockout_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive stockout days with the demand before them."""
    return profile.stockout_runs(sales_panel(spark, root))


def approx_daily_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based daily median, 90th and 99th percentile of demand."""
    return profile.approx_daily_quantiles(sales_panel(spark, root))


def approx_active_series(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of series selling each month."""
    return profile.approx_active_series(sales_panel(spark, root))


def month_weekday_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Mean demand per month and weekday."""
    return profile.month_weekday_matrix(sales_panel(spark, root))


def daily_mean(spark: SparkSession, root: str) -> DataFrame:
    """Mean observed demand per day."""
    return reports.daily_mean(sales_panel(spark, root))


def season_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Mean of daily means per weekday."""
    return reports.season_weekday(daily_mean(spark, root))


def season_month(spark: SparkSession, root: str) -> DataFrame:
    """Mean of daily means per month."""
    return reports.season_month(daily_mean(spark, root))


def season_week(spark: SparkSession, root: str) -> DataFrame:
    """Mean of daily means per ISO week."""
    return reports.season_week(daily_mean(spark, root))


def season_year_week(spark: SparkSession, root: str) -> DataFrame:
    """Mean of daily means per year and ISO week."""
    return reports.season_year_week(daily_mean(spark, root))


def promo_lift(spark: SparkSession, root: str) -> DataFrame:
    """Percent by which promotion days beat other days."""
    return reports.promo_lift(sales_panel(spark, root))


def resample_demand(spark: SparkSession, root: str) -> DataFrame:
    """Daily, weekly and monthly demand totals with empty periods as 0."""
    return reports.resample_demand(sales_panel(spark, root))


def category_share(spark: SparkSession, root: str) -> DataFrame:
    """Demand total and share per category."""
    return reports.category_share(sales_panel(spark, root))


def store_average(spark: SparkSession, root: str) -> DataFrame:
    """Mean demand per SKU-day row of each store."""
    return reports.store_average(sales_panel(spark, root))


def weekly_category_totals(spark: SparkSession, root: str) -> DataFrame:
    """Weekly demand per category with week-over-week change."""
    return reports.weekly_category_totals(sales_panel(spark, root))


def default_selection(panel_df: DataFrame) -> tuple[list[int], list[int], list[str], tuple[dt.date, dt.date]]:
    """The report's default choices: 3 smallest stores, 5 smallest SKUs, all categories, full range.

    Only the default rows of `filter_domains` reach the driver: a handful of
    ids, the category names and two dates.
    """
    rows = panel.filter_domains(panel_df).where("is_default").collect()
    stores = sorted(int(r.item_value) for r in rows if r.kind == "store")
    skus = sorted(int(r.item_value) for r in rows if r.kind == "sku")
    cats = sorted(r.item_value for r in rows if r.kind == "category")
    lo = [dt.date.fromisoformat(r.item_value) for r in rows if r.kind == "min_date"]
    hi = [dt.date.fromisoformat(r.item_value) for r in rows if r.kind == "max_date"]
    return stores, skus, cats, (lo[0] if lo else None, hi[0] if hi else None)


def dashboard_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Report headline figures over every store, SKU, category and day."""
    return reports.dashboard_kpis(sales_panel(spark, root))


def selection_report(spark: SparkSession, root: str) -> DataFrame:
    """Every figure of the interactive report for its default choices."""
    p = sales_panel(spark, root)
    return reports.selection_report(p, *default_selection(p))


# Model columns of the forecast comparison chart.
OVERLAY_MODELS = ["arima", "sarimax", "ridge", "gbt"]


def _forecast_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Current forecasts and the actuals of their date range."""
    inp = Inputs(spark, root)
    current = evaluation.current_forecasts(inp.forecasts, inp.model_runs)
    lo, hi = evaluation.forecast_date_range(inp.forecasts)
    return current, evaluation.actuals(inp.feed, inp.stores, inp.skus, lo, hi)


def current_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """The forecast each model currently stands by per series and day."""
    inp = Inputs(spark, root)
    return evaluation.current_forecasts(inp.forecasts, inp.model_runs)


def align_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Every model's current forecast beside actual demand on rows all models cover."""
    return evaluation.align_predictions(*_forecast_inputs(spark, root))


def forecast_metrics(spark: SparkSession, root: str) -> DataFrame:
    """RMSE, MAE and MAPE of each model on every pair it can be scored on."""
    return evaluation.forecast_metrics(evaluation.scored_pairs(*_forecast_inputs(spark, root)))


def series_forecast_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The same accuracy figures per model, store and SKU."""
    pairs = evaluation.scored_pairs(*_forecast_inputs(spark, root))
    return evaluation.forecast_metrics(pairs, by=["store_id", "sku_id"])


def ensemble_weights(spark: SparkSession, root: str) -> DataFrame:
    """Inverse-RMSE weights of the models."""
    return evaluation.ensemble_weights(align_predictions(spark, root))


def weighted_ensemble(spark: SparkSession, root: str) -> DataFrame:
    """The inverse-RMSE weighted forecast per series and day."""
    aligned = align_predictions(spark, root)
    return evaluation.weighted_ensemble(aligned, evaluation.ensemble_weights(aligned))


def evaluate_forecast_runs(spark: SparkSession, root: str) -> DataFrame:
    """Score and rank; the leaderboard CSV and one run-log row per model are written too."""
    aligned = reuse(align_predictions(spark, root))
    board = stable(evaluation.evaluate_forecast_runs(aligned))
    out = work_dir(spark, "evaluation")
    tables.write_csv_with_header(evaluation.leaderboard(board, aligned), f"{out}/leaderboard_csv")
    board.withColumn("logged_at", F.current_timestamp()).write.mode("append").parquet(table_dir(spark, "evaluation_log"))
    aligned.unpersist()
    return board


def leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """The display leaderboard, written as CSV with a header and read back with a declared schema."""
    out = work_dir(spark, "evaluation")
    jobs.evaluation_job(spark, root, out)
    return jobs.read_leaderboard_csv(spark, out)


def best_model(spark: SparkSession, root: str) -> DataFrame:
    """The best model per accuracy metric."""
    return evaluation.best_model(evaluate_forecast_runs(spark, root))


def stacking_ensemble(spark: SparkSession, root: str) -> DataFrame:
    """Non-negative ridge stack fitted on the earlier 70% of common rows, scored on the rest."""
    scored, _ = evaluation.stacking_ensemble(align_predictions(spark, root))
    return scored


def stacking_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """Intercept and per-model coefficients of the stack."""
    _, coefs = evaluation.stacking_ensemble(align_predictions(spark, root))
    return coefs


def forecast_overlay(spark: SparkSession, root: str) -> DataFrame:
    """Actual demand beside each model's forecast, for comparison charts."""
    current, actual = _forecast_inputs(spark, root)
    return evaluation.forecast_overlay(current, actual, OVERLAY_MODELS)


def residual_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per model: residual mean, spread and histogram."""
    return evaluation.residual_profile(align_predictions(spark, root))


def error_drift(spark: SparkSession, root: str) -> DataFrame:
    """Whether each model's absolute errors grew between two periods."""
    return evaluation.error_drift(evaluation.scored_pairs(*_forecast_inputs(spark, root)))


def run_log(spark: SparkSession, root: str) -> DataFrame:
    """One record per model run, appended to the run-log table."""
    inp = Inputs(spark, root)
    lo, hi = evaluation.forecast_date_range(inp.forecasts)
    actual = evaluation.actuals(inp.feed, inp.stores, inp.skus, lo, hi)
    log = stable(evaluation.run_log(inp.model_runs, inp.forecasts, actual))
    log.write.mode("append").parquet(table_dir(spark, "run_log"))
    return log


def _window_samples(spark: SparkSession, root: str, group_cols: list[str] | None = None) -> DataFrame:
    return drift.window_samples(sales_panel(spark, root), group_cols=group_cols)


def psi_bins(spark: SparkSession, root: str) -> DataFrame:
    """PSI bin detail of the baseline and current demand windows."""
    return drift.psi_detail(drift.psi_bins(_window_samples(spark, root)))


def ks_test(spark: SparkSession, root: str) -> DataFrame:
    """Two-sample KS test of the baseline and current demand windows."""
    return drift.ks_test(_window_samples(spark, root))


def drift_monitoring(spark: SparkSession, root: str) -> DataFrame:
    """Drift summary, written with its PSI bin detail beside it, and read back."""
    out = work_dir(spark, "drift")
    jobs.drift_job(spark, root, out)
    return tables.read_table(spark, f"{out}/drift/summary")


def drift_at_cutoff(spark: SparkSession, root: str) -> DataFrame:
    """PSI and KS of all demand before a date against all demand from it."""
    samples = drift.cutoff_samples(sales_panel(spark, root), spec.TEST_START)
    return drift.drift_summary(samples, pad=1.0).select("psi", "status", "ks_stat", "ks_p_value", "drift_detected")


def drift_density(spark: SparkSession, root: str) -> DataFrame:
    """Density histograms of the two drift windows, each capped at its own 99%."""
    return drift.drift_density(_window_samples(spark, root))


def drift_cdf(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative distribution curves of the two drift windows."""
    return drift.drift_cdf(_window_samples(spark, root))


def drift_by_category(spark: SparkSession, root: str) -> DataFrame:
    """PSI and status per category between the drift windows."""
    bins = drift.psi_bins(_window_samples(spark, root, ["category"]), ["category"])
    score = drift.psi_score(bins, ["category"]).where((F.col("n_ref") > 0) & (F.col("n_cur") > 0))
    return score.select("category", "psi", "status", "n_ref", "n_cur")


def scenario_step(spark: SparkSession, root: str) -> DataFrame:
    """What-if: demand up 40% from the start date."""
    return drift.scenario(sales_panel(spark, root), "sudden")


def scenario_ramp(spark: SparkSession, root: str) -> DataFrame:
    """What-if: demand fading linearly to 60% from the start date to the last day."""
    return drift.scenario(sales_panel(spark, root), "gradual")


def scenario_weekend(spark: SparkSession, root: str) -> DataFrame:
    """What-if: weekend demand down 30% from the start date."""
    return drift.scenario(sales_panel(spark, root), "seasonal_shift")


def monitor_planted_drift(spark: SparkSession, root: str) -> DataFrame:
    """Gradual what-if from the current window's start, then the drift report against the baseline."""
    adjusted = drift.scenario(sales_panel(spark, root), "gradual", spec.CURRENT_START)
    return drift.drift_summary(drift.window_samples(adjusted, value="demand_adj"))


def weekly_psi_trend(spark: SparkSession, root: str) -> DataFrame:
    """PSI of each week against the 13 weeks before it."""
    samples = drift.weekly_samples(sales_panel(spark, root))
    bins = drift.psi_bins(samples, ["week_start"], weight="weight")
    score = drift.psi_score(bins, ["week_start"]).where((F.col("n_ref") > 0) & (F.col("n_cur") > 0))
    return score.select("week_start", "psi", "status", "n_ref", "n_cur")


def naive_baseline_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per-series accuracy of the trailing 7-day mean over the validation half-year."""
    return naive.naive_baseline_metrics(sales_panel(spark, root))


_TRAINED: dict[tuple, learners.TrainedModels] = {}
_ROWS: dict[tuple, DataFrame] = {}
ALL_LEARNERS = (learners.RIDGE, learners.FOREST, learners.BOOSTED)


def _tables_state(spark: SparkSession, root: str) -> tuple:
    return spark.sparkContext.applicationId, tables.table_state(spark, root, ("demand_daily", "store_master", "sku_catalog"))


def model_rows(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows of all splits, built once per application and state of the tables."""
    state = _tables_state(spark, root)
    if state not in _ROWS:
        _ROWS[state] = learners.feature_rows(sales_panel(spark, root))
    return _ROWS[state]


def trained_models(spark: SparkSession, root: str, names: tuple[str, ...] = ALL_LEARNERS) -> learners.TrainedModels:
    """The named global models over all series, fitted once per application and state of the tables."""
    state = _tables_state(spark, root)
    done = next((t for (s, fitted), t in _TRAINED.items() if s == state and set(names) <= set(fitted)), None)
    if done is None:
        done = _TRAINED[state, names] = learners.train_global_models(model_rows(spark, root), learners=names)
    return done


def clear_model_cache() -> None:
    """Forget fitted global models and their rows, so the next learner job starts anew."""
    _TRAINED.clear()
    _ROWS.clear()


def train_global_models(spark: SparkSession, root: str) -> DataFrame:
    """Fit the three global models, save them and log their runs; return validation predictions."""
    trained = trained_models(spark, root)
    out = work_dir(spark, "global_models")
    learners.save_models(trained.models, f"{out}/models")
    runs = learners.model_metrics(trained.predictions).join(
        spark.createDataFrame([(k, json.dumps(v, sort_keys=True)) for k, v in trained.params.items()], "model string, params string"),
        "model",
    )
    runs.write.mode("append").parquet(f"{out}/run_log")
    return trained.predictions


def _single(spark: SparkSession, root: str, name: str) -> DataFrame:
    preds = trained_models(spark, root, (name,)).predictions.where(F.col("model") == name)
    return preds.select(*spec.PANEL_KEYS, "actual", "prediction")


def ridge_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Validation predictions of the global ridge model."""
    return _single(spark, root, learners.RIDGE)


def forest_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Validation predictions of the tuned random forest."""
    return _single(spark, root, learners.FOREST)


def boosted_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Validation predictions of the tuned boosted trees."""
    return _single(spark, root, learners.BOOSTED)


def tune_model(spark: SparkSession, root: str) -> DataFrame:
    """Trials of both tree searches with their holdout RMSE and the chosen setting."""
    return trained_models(spark, root, ALL_LEARNERS[1:]).trials


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Top features of the tree models."""
    return learners.feature_importance(spark, trained_models(spark, root, ALL_LEARNERS[1:]).models)


def model_store(spark: SparkSession, root: str) -> DataFrame:
    """Save every model with its preprocessing, reload it and score the test days."""
    trained = trained_models(spark, root)
    paths = learners.save_models(trained.models, work_dir(spark, "model_store"))
    reloaded = learners.load_models(paths)
    _, _, test = learners.date_split(model_rows(spark, root))
    out = None
    for name, model in reloaded.items():
        scored = learners.predict(model, test, name).select("model", *spec.PANEL_KEYS, "prediction")
        out = scored if out is None else out.unionByName(scored)
    return out


def accuracy_by_model_age(spark: SparkSession, root: str) -> DataFrame:
    """Monthly accuracy of each global model after its training, to decide when to fit anew."""
    return learners.accuracy_by_age(trained_models(spark, root).models, model_rows(spark, root))


def forecast_next_28_days(spark: SparkSession, root: str) -> DataFrame:
    """Forecast the 28 days after the data ends for every selling series; the forecasts are written and the run is logged."""
    p = stable(sales_panel(spark, root))
    forecast, model = planning.forecast_next_days(p)
    out = work_dir(spark, "next_28_days")
    tables.write_table(forecast.drop("naive"), out, sort_by=["store_id", "sku_id", "target_date"])
    run = p.agg(F.min(spec.DATE).alias("train_start"), F.max(spec.DATE).alias("train_end"))
    params = {"alpha": 1.0, "horizon": planning.HORIZON, "weights": dict(zip(planning.HORIZON_INPUTS, model.stages[-1].coefficients.tolist())) if model else None}
    run = run.select(F.lit("ridge_28_days").alias("model"), F.lit(json.dumps(params)).alias("params"), "*", F.lit(out).alias("path"), F.current_timestamp().alias("logged_at"))
    run.write.mode("append").parquet(table_dir(spark, "forecast_log"))
    return tables.read_table(spark, out)


def rolling_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of the 28-day forecast from five past origins, beside a seasonal naive forecast."""
    return planning.rolling_backtest(sales_panel(spark, root))


def forecast_accuracy_by_level(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and bias of every model at the levels where budgets and deliveries are planned."""
    inp = Inputs(spark, root)
    return planning.accuracy_by_level(align_predictions(spark, root), inp.stores, inp.skus)


def safety_stock(spark: SparkSession, root: str) -> DataFrame:
    """Units to hold above a week's forecast, per store and SKU, to cover demand 95% of the time."""
    inp = Inputs(spark, root)
    lo, hi = evaluation.forecast_date_range(inp.forecasts)
    days = inp.feed.where(F.col(spec.DATE).between(F.lit(lo), F.lit(hi)))
    return planning.safety_stock(weighted_ensemble(spark, root), ingest.ingest_demand_feed(days, inp.stores, inp.skus))


def sequence_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next-day predictions from one regressor over 28-day histories."""
    return learners.sequence_forecast(sales_panel(spark, root))


FEED_FILE = "demand_daily.parquet"


def _feed_stream(spark: SparkSession, root: str) -> DataFrame:
    """The feed file of the folder as a stream (one file per micro-batch)."""
    return feed_jobs.read_feed_stream(spark, root, glob=FEED_FILE, max_files=1)


def stream_ingest_demand(spark: SparkSession, root: str) -> DataFrame:
    """Run the streaming ingest over everything available, then read the current panel rows."""
    inp = Inputs(spark, root)
    out = work_dir(spark, "stream_ingest")
    feed_jobs.run_to_end(feed_jobs.start_feed_ingest(_feed_stream(spark, root), inp.stores, inp.skus, out))
    return feed_jobs.streamed_panel_rows(spark, out)


def stream_daily_store_totals(spark: SparkSession, root: str) -> DataFrame:
    """Run the streaming store totals over everything available; read the totals."""
    out = work_dir(spark, "stream_store_totals")
    feed_jobs.run_to_end(feed_jobs.start_store_totals(_feed_stream(spark, root), out))
    return feed_jobs.store_totals(spark, out)


def stream_accuracy_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Weekly forecast error per model as actuals stream in (restated actuals replace old ones)."""
    inp = Inputs(spark, root)
    out = work_dir(spark, "stream_accuracy")
    feed_jobs.run_to_end(feed_jobs.start_feed_ingest(_feed_stream(spark, root), inp.stores, inp.skus, out))
    current = evaluation.current_forecasts(inp.forecasts, inp.model_runs)
    return feed_jobs.weekly_accuracy(current, feed_jobs.streamed_panel_rows(spark, out))


def _series(spark: SparkSession, root: str) -> DataFrame:
    return series_models.series_input(sales_panel(spark, root))


def adf_test(spark: SparkSession, root: str) -> DataFrame:
    """ADF stationarity test of every series' training days."""
    return series_models.adf_by_series(_series(spark, root)).drop("d")


def differencing_order(spark: SparkSession, root: str) -> DataFrame:
    return series_models.adf_by_series(_series(spark, root)).select("store_id", "sku_id", "d", "p_value", "stationary")


def arima_forecast(spark: SparkSession, root: str) -> DataFrame:
    """ARIMA forecasts of the validation days for every series."""
    return series_models.forecast_series(_series(spark, root), (series_models.ARIMA,))


def sarima_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal ARIMA forecasts of the validation days for every series."""
    return series_models.forecast_series(_series(spark, root), (series_models.SARIMA,))


def sarimax_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal ARIMA with promotion and weekend regressors for every series."""
    return series_models.forecast_series(_series(spark, root), (series_models.SARIMAX,))


def statistical_forecast_fleet(spark: SparkSession, root: str) -> DataFrame:
    """All three families for every series, scored on the validation days."""
    return series_models.fleet_metrics(series_models.forecast_series(_series(spark, root)))


def stl_decompose(spark: SparkSession, root: str) -> DataFrame:
    """Trend, weekly seasonal part and rest of every series, by moving medians."""
    return series_models.decompose(sales_panel(spark, root))


def compare_fitted_models(spark: SparkSession, root: str) -> DataFrame:
    """Leaderboard of every model fitted here, on the validation days all of them cover.

    The naive trailing mean, the three global learners and the three
    per-series families are scored against one actual (the panel's demand)
    on common (series, day) rows, with their inverse-RMSE ensemble.
    """
    inp = Inputs(spark, root)
    p = sales_panel(spark, root)
    start, end = spec.VALIDATION_START, spec.TEST_START - dt.timedelta(days=1)
    naive_rows = naive.naive_predictions(p, train_end=start).where(F.col(spec.DATE).between(F.lit(start), F.lit(end)))
    parts = [
        naive_rows.select(F.lit("naive_7d").alias("model"), *spec.PANEL_KEYS, "prediction"),
        trained_models(spark, root).predictions.select("model", *spec.PANEL_KEYS, "prediction"),
        series_models.forecast_series(series_models.series_input(p)).select("model", *spec.PANEL_KEYS, "prediction"),
    ]
    current = parts[0].unionByName(parts[1]).unionByName(parts[2]).withColumnRenamed(spec.DATE, "target_date")
    actual = evaluation.actuals(inp.feed, inp.stores, inp.skus, start, end)
    return evaluation.evaluate_forecast_runs(evaluation.align_predictions(current, actual))
