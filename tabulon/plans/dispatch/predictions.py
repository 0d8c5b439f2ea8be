"""Forecasting, regression and clustering models of regional demand."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    explode,
    forall,
    get,
    greatest,
    lit,
    median,
    transform,
    weekday,
    when,
)

from tabulon.models.clusters import assign_clusters
from tabulon.models.regression import fit_line_by
from tabulon.operators.rows import filter_not_null
from tabulon.plans.dispatch.reports import aggregate_daily_trips
from tabulon.sources.tables import load_table

FORECAST_START = date(2023, 6, 19)
FORECAST_DAYS = 14
N_REGION_CLUSTERS = 4


def _weekday_pivot_columns(value_column: str) -> list[Column]:
    """Return seven columns, Monday first, each holding the value on that weekday and null otherwise."""
    return [when(weekday("trip_date") == day, col(value_column)) for day in range(7)]


def forecast_trips(
    daily_trips: DataFrame, start: date, n_days: int, recent_days: int = 28
) -> DataFrame:
    """Forecast trips per region for `n_days` from `start`, using the daily totals before that date.

    `forecast` is the region's weekday median, scaled by the median ratio of recent days to their weekday medians.
    Medians make it robust to surges and outages. Weekdays with no history fall back to the median of all days.
    """
    weekday_window = Window.partitionBy("region", weekday("trip_date"))
    history = daily_trips.filter(col("trip_date") < start).repartition("region")
    history = history.withColumn("usual", median("trips").over(weekday_window))
    is_recent_with_baseline = (col("trip_date") >= start - timedelta(recent_days)) & (
        col("usual") > 0
    )
    region_stats = history.groupBy("region").agg(
        array(*map(F.max, _weekday_pivot_columns("usual"))).alias("week"),
        median("trips").alias("any_day"),
        coalesce(
            median(when(is_recent_with_baseline, col("trips") / col("usual"))), lit(1.0)
        ).alias("level"),
    )
    horizon = region_stats.withColumn(
        "trip_date", explode(lit([start + timedelta(n) for n in range(n_days)]))
    )
    baseline = coalesce(get("week", weekday("trip_date")), "any_day")
    forecast = greatest(baseline, lit(0.0)) * greatest("level", lit(0.0))
    return horizon.select("region", "trip_date", forecast.alias("forecast"))


def trip_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast two weeks of daily trips per region and join the actual totals where available."""
    daily_trips = aggregate_daily_trips(load_table(spark, tables_dir, "dispatch"))
    join_keys = ["region", "trip_date"]
    actuals = daily_trips.filter(col("trip_date") >= FORECAST_START).withColumnRenamed(
        "trips", "actual"
    )
    forecasts = forecast_trips(daily_trips, FORECAST_START, FORECAST_DAYS)
    return forecasts.join(actuals, join_keys, "left").select(
        *join_keys, "actual", "forecast"
    )


def trips_per_vehicle_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a least-squares line per region. The slope is the number of trips per additional vehicle."""
    reports = filter_not_null(load_table(spark, tables_dir, "dispatch"), "region")
    return fit_line_by(reports, ["region"], x="vehicles", y="trips")


def region_weekday_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group regions with trips on all seven weekdays into four clusters by weekly trip distribution."""
    weekday_means = array(*map(avg, _weekday_pivot_columns("trips")))
    profiles = (
        aggregate_daily_trips(load_table(spark, tables_dir, "dispatch"))
        .groupBy("region")
        .agg(weekday_means.alias("means"))
        .filter(forall("means", lambda mean: mean > 0))
        .withColumn("total", aggregate("means", lit(0.0), lambda acc, mean: acc + mean))
        .select(
            "region",
            transform("means", lambda mean: mean / col("total")).alias("profile"),
        )
    )
    return assign_clusters(profiles, "profile", N_REGION_CLUSTERS).drop("profile")
