"""Streaming alerts for bursts in a movie's hourly rating count."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    extract,
    hour,
    lit,
    minute,
    timestamp_micros,
    to_date,
    unix_date,
    when,
    window,
    zeroifnull,
)

from tabulon.plans.movies.inputs import filter_valid_ratings
from tabulon.sources.scratch import new_scratch_path
from tabulon.sources.stored import KeyedTable
from tabulon.sources.tables import load_table
from tabulon.streaming.running import (
    CATCH_UP_TRIGGER,
    TriggerConfig,
    build_file_sink,
    run_streams,
    stream_rows,
    build_upsert_sink,
)

LOOKBACK_HOURS = 24
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
# An archived feed's files are unordered, so it is replayed in this many time ranges, one micro-batch each.
_REPLAYED_DELIVERIES = 3
_SINGLE_BATCH_TRIGGER = TriggerConfig(max_files=2**31 - 1)


def _to_epoch_micros(timestamp_col: str) -> Column:
    """Convert a UTC `timestamp_ntz` column to epoch microseconds, regardless of the session time zone."""
    minutes = (
        unix_date(to_date(timestamp_col)).cast("long") * 1440
        + hour(timestamp_col) * 60
        + minute(timestamp_col)
    )
    return minutes * 60_000_000 + (
        extract(lit("second"), timestamp_col) * 1_000_000
    ).cast("long")


def _compute_hourly_counts(ratings: DataFrame, late_minutes: int) -> DataFrame:
    """Count each movie's ratings per clock hour and its lookback period, using a sliding window ending with that hour.

    An input row's event time never trails that of an earlier row by more than the allowed lateness. The watermark
    therefore drops no rows, and closes each window as soon as no more rows can arrive for it.
    """
    event_time = timestamp_micros(_to_epoch_micros("rated_at")).alias("given")
    in_last_hour = col("given") >= col("window.end") - expr("INTERVAL 1 HOUR")
    window_counts = (
        ratings.select("movie_id", event_time)
        .withWatermark("given", f"{late_minutes} minutes")
        .select("*", window("given", f"{LOOKBACK_HOURS + 1} hours", "1 hour"))
        .groupBy("movie_id", "window")
        .agg(
            count_if(in_last_hour).alias("n_ratings"),
            count_if(~in_last_hour).alias("n_before"),
        )
    )
    hour_start = expr(
        f"{_EPOCH} + INTERVAL '1' SECOND * unix_seconds(window.end) - INTERVAL 1 HOUR"
    )
    return window_counts.select(
        "movie_id", hour_start.alias("hour_start"), "n_ratings", "n_before"
    )


def keep_burst_alerts(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    min_ratings: int = 10,
    factor: float = 3.0,
    late_minutes: int = 120,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Flag hours when a movie's rating count reaches `min_ratings` and exceeds `factor` times its prior 24-hour mean.

    Parquet files must arrive in `received_at` order. Ratings received before their event time, or more than
    `late_minutes` after it, go to the `untimely` side output. The result table has a row for each movie and hour that
    has reached `min_ratings`; its `alert` reverts to false if late ratings raise the baseline enough.
    """
    if min_ratings < 1 or late_minutes < 0:
        raise ValueError("min_ratings must be positive, and late_minutes not negative")
    schema = "movie_id long, hour_start timestamp_ntz, n_ratings long, n_before long, alert boolean"
    table = KeyedTable(
        spark, f"{output_path}/result", schema, ["movie_id", "hour_start"]
    )
    ratings = filter_valid_ratings(
        stream_rows(spark, input_path, "rating_feed", pace), "rated_at"
    )
    delay_micros = _to_epoch_micros("received_at") - _to_epoch_micros("rated_at")
    is_on_time = delay_micros.between(0, late_minutes * 60_000_000)
    candidate_hours = _compute_hourly_counts(
        ratings.filter(is_on_time), late_minutes
    ).filter(col("n_ratings") >= min_ratings)
    alert_updates = candidate_hours.withColumn(
        "alert", col("n_ratings") * LOOKBACK_HOURS > factor * col("n_before")
    )
    rejected_ratings = ratings.filter(~is_on_time).withColumn(
        "reason", when(delay_micros < 0, "early").otherwise("late")
    )
    run_streams(
        build_upsert_sink(alert_updates, output_path, table),
        build_file_sink(rejected_ratings, f"{output_path}/untimely"),
        pace=pace,
    )
    return table.read().filter("alert").drop("alert")


def stream_rating_burst_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the `rating_feed` table in arrival order and return the alerts that remain active."""
    feed = load_table(spark, tables_dir, "rating_feed")
    received_micros = _to_epoch_micros("received_at")
    min_micros, max_micros = feed.agg(
        zeroifnull(F.min(received_micros)), zeroifnull(F.max(received_micros))
    ).first()
    step_micros = math.ceil((max_micros - min_micros + 1) / _REPLAYED_DELIVERIES)
    scratch_dir = new_scratch_path(spark, "stream")
    for start in range(min_micros, max_micros + 1, step_micros):
        feed.filter(received_micros.between(start, start + step_micros - 1)).write.mode(
            "append"
        ).parquet(f"{scratch_dir}/inbox")
        alerts = keep_burst_alerts(
            spark,
            f"{scratch_dir}/inbox",
            f"{scratch_dir}/output",
            pace=_SINGLE_BATCH_TRIGGER,
        )
    return alerts
