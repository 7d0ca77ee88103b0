"""Seasonality profiles and the headline tables of the interactive report.

The seasonal profiles are means of daily means: each day first becomes one
value (the mean over series of observed demand), so a busy day does not
weigh more than a quiet one. Period spines (every week or month between the
first and last) are generated from the date bounds, whose size depends on the
calendar span, never on the row count.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast import spec
from panelcast.functions.dates import WEEKDAY_NAMES, day_name, dow, week_end
from panelcast.functions.stats import attach
from panelcast.operators.panel import filter_panel, observed_rows
from panelcast.operators.profile import month_weekday_matrix


def daily_mean(panel: DataFrame) -> DataFrame:
    """Mean observed demand (not missing, not stockout) per day."""
    return observed_rows(panel).groupBy(spec.DATE).agg(F.avg("demand").alias("avg_demand"))


def season_weekday(daily: DataFrame) -> DataFrame:
    """Mean of daily means per weekday; all seven weekdays, Monday first."""
    means = daily.groupBy(dow(F.col(spec.DATE)).alias("dow")).agg(F.avg("avg_demand").alias("avg_demand"))
    spark = daily.sparkSession
    spine = spark.createDataFrame([(i, n) for i, n in enumerate(WEEKDAY_NAMES)], "dow int, day_name string")
    return spine.join(F.broadcast(means), "dow", "left").select("dow", "day_name", "avg_demand")


def season_month(daily: DataFrame) -> DataFrame:
    return daily.groupBy(F.month(spec.DATE).alias("month")).agg(F.avg("avg_demand").alias("avg_demand"))


def season_week(daily: DataFrame) -> DataFrame:
    """Mean of daily means per ISO week; weeks 48 to 52 are the holiday season."""
    out = daily.groupBy(F.weekofyear(spec.DATE).alias("week_of_year")).agg(F.avg("avg_demand").alias("avg_demand"))
    return out.withColumn("holiday_season", F.col("week_of_year").between(48, 52))


def season_year_week(daily: DataFrame) -> DataFrame:
    """Mean of daily means by calendar year and ISO week (paired as the report pairs them)."""
    d = F.col(spec.DATE)
    return daily.groupBy(F.year(d).alias("year"), F.weekofyear(d).alias("week_of_year")).agg(
        F.avg("avg_demand").alias("avg_demand")
    )


def promo_lift_columns(demand: Column | None = None, promo: Column | None = None) -> list[Column]:
    """Aggregates: mean demand with and without promotion and the lift in percent."""
    demand = F.col("demand") if demand is None else demand
    promo = F.col("promotion") if promo is None else promo
    mean_promo = F.avg(F.when(promo == 1, demand))
    mean_other = F.avg(F.when(promo == 0, demand))
    lift = F.bround(mean_promo / (mean_other + F.lit(1e-8)) - 1, 3) * 100
    return [mean_promo.alias("mean_promo"), mean_other.alias("mean_other"), lift.alias("promo_lift_pct")]


def promo_lift(panel: DataFrame) -> DataFrame:
    return panel.where(F.col("demand").isNotNull()).agg(*promo_lift_columns())


def dashboard_kpis(
    panel: DataFrame,
    stores: list[int] | None = None,
    skus: list[int] | None = None,
    categories: list[str] | None = None,
    date_range: tuple[dt.date | None, dt.date | None] | None = None,
) -> DataFrame:
    """Headline figures for a selection (None selects all); no row if nothing is selected.

    Daily totals are summed first (a day with only missing demand counts 0),
    then averaged; missing and stockout shares are over all selected rows.
    """
    rows = filter_panel(panel, stores, skus, categories, date_range)
    daily = rows.groupBy(spec.DATE).agg(F.coalesce(F.sum("demand"), F.lit(0.0)).alias("_day"))
    day_avg = daily.agg(F.bround(F.avg("_day"), 1).alias("avg_daily_demand"))
    known = F.col("demand").isNotNull()
    lift = promo_lift_columns(F.when(known, F.col("demand")))[2]
    head = rows.agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("demand").alias("_total"),
        F.bround(F.avg(F.col("demand").isNull().cast("double")) * 100, 2).alias("missing_pct"),
        F.bround(F.avg((F.col("stockout") == 1).cast("double")) * 100, 2).alias("stockout_pct"),
        lift,
    )
    out = attach(head, day_avg).where(F.col("_n") > 0)
    return out.select(
        F.coalesce(F.col("_total"), F.lit(0.0)).cast("long").alias("total_demand"),
        "avg_daily_demand",
        "missing_pct",
        "stockout_pct",
        "promo_lift_pct",
    )


def _period_totals(panel: DataFrame, freq: str, label: Column, step: str) -> DataFrame:
    totals = panel.groupBy(label.alias("period_end")).agg(F.coalesce(F.sum("demand"), F.lit(0.0)).alias("demand"))
    bounds = totals.agg(F.min("period_end").alias("_lo"), F.max("period_end").alias("_hi"))
    if step == "month":
        spine = bounds.select(
            F.explode(F.sequence(F.trunc("_lo", "month"), F.trunc("_hi", "month"), F.expr("INTERVAL 1 MONTH"))).alias("_m")
        ).select(F.last_day("_m").alias("period_end"))
    else:
        spine = bounds.select(F.explode(F.sequence("_lo", "_hi", F.expr(f"INTERVAL {step}"))).alias("period_end"))
    return spine.join(totals, "period_end", "left").select(
        F.lit(freq).alias("freq"), "period_end", F.coalesce(F.col("demand"), F.lit(0.0)).alias("demand")
    )


def resample_demand(panel: DataFrame) -> DataFrame:
    """Total demand per day (D), Monday-Sunday week labelled by Sunday (W) and month (M).

    Each level is an aggregate of the panel, and empty periods between the
    first and last are listed with 0.
    """
    d = F.col(spec.DATE)
    day = _period_totals(panel, "D", d, "1 DAY")
    week = _period_totals(panel, "W", week_end(d), "7 DAYS")
    month = _period_totals(panel, "M", F.last_day(d), "month")
    return day.unionByName(week).unionByName(month)


def category_share(panel: DataFrame) -> DataFrame:
    """Demand total per category and its percent of all demand."""
    per = panel.groupBy("category").agg(F.coalesce(F.sum("demand"), F.lit(0.0)).alias("total_demand"))
    grand = per.agg(F.sum("total_demand").alias("_all"))
    out = attach(per, grand)
    share = F.when(F.col("_all") != 0, F.col("total_demand") * 100.0 / F.col("_all"))
    return out.select("category", "total_demand", share.alias("share_pct"))


def store_average(panel: DataFrame) -> DataFrame:
    return panel.groupBy("store_id").agg(F.avg("demand").alias("avg_demand"))


def weekly_category_totals(panel: DataFrame) -> DataFrame:
    """Weekly demand per category (weeks end on Sunday), with week-over-week change.

    Every category gets every week between the first and last week of the
    panel, 0 where it sold nothing.
    """
    wk = week_end(F.col(spec.DATE))
    totals = panel.groupBy("category", wk.alias("week_end")).agg(F.sum("demand").alias("_t"))
    bounds = panel.agg(F.min(wk).alias("_lo"), F.max(wk).alias("_hi"))
    cats = panel.select("category").distinct()
    spine = attach(cats, bounds).select(
        "category", F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 7 DAYS"))).alias("week_end")
    )
    filled = spine.join(totals, ["category", "week_end"], "left").withColumn(
        "total_demand", F.coalesce(F.col("_t"), F.lit(0.0))
    )
    prev = F.lag("total_demand").over(Window.partitionBy("category").orderBy("week_end"))
    change = F.when(prev.isNotNull() & (prev != 0), (F.col("total_demand") - prev) * 100.0 / prev)
    return filled.select("category", "week_end", "total_demand", change.alias("change_pct"))


def selection_report(
    panel: DataFrame,
    stores: list[int] | None = None,
    skus: list[int] | None = None,
    categories: list[str] | None = None,
    date_range: tuple[dt.date | None, dt.date | None] | None = None,
) -> DataFrame:
    """Every figure of the interactive report for one selection (None selects all), as section, item and value."""
    rows = filter_panel(panel, stores, skus, categories, date_range)
    kpis = dashboard_kpis(rows)
    figures = F.explode(F.array(*[F.struct(F.lit(c).alias("item"), F.col(c).cast("double").alias("value")) for c in kpis.columns]))
    periods = F.element_at(F.create_map(*[F.lit(x) for x in ("D", "day", "W", "week", "M", "month")]), F.col("freq"))
    month_day = F.concat_ws(" ", "month", "day_name")
    parts = [
        kpis.select(F.lit("kpi").alias("section"), figures.alias("f")).select("section", "f.item", "f.value"),
        resample_demand(rows).select(periods.alias("section"), F.date_format("period_end", "yyyy-MM-dd").alias("item"), F.col("demand").alias("value")),
        category_share(rows).select(F.lit("category").alias("section"), F.col("category").alias("item"), F.col("total_demand").alias("value")),
        store_average(rows).select(F.lit("store").alias("section"), F.col("store_id").cast("string").alias("item"), F.col("avg_demand").alias("value")),
        month_weekday_matrix(rows).select(F.lit("season").alias("section"), month_day.alias("item"), F.col("avg_demand").alias("value")),
    ]
    return reduce(DataFrame.unionByName, parts)
