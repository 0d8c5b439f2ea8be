"""Ingestion of movie and rating batches into stored tables. Every load is safe to interrupt and rerun."""

from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    isnull,
    lit,
    month,
    when,
    year,
)

from tabulon.functions.dates import month_label, parse_epoch_seconds
from tabulon.operators.aggregates import max_row_by
from tabulon.operators.joins import merge_records
from tabulon.plans.movies.inputs import filter_valid_ratings
from tabulon.plans.text_job import (
    validate_output_paths,
    validate_and_read_input,
    replay,
)
from tabulon.sources.layouts import MOVIE_FILES, MOVIES, MOVIES_UNSPLIT, RATINGS
from tabulon.sources.lines import (
    filter_required_files,
    route_by_filename,
    with_line_ids,
)
from tabulon.sources.records import bad_lines, filter_valid_records, parse_lines
from tabulon.sources.scratch import new_scratch_path
from tabulon.sources.screening import validate_and_quarantine
from tabulon.sources.stored import KeyedTable
from tabulon.sources.tables import SCHEMAS, load_table, get_table_path, read_parquet
from tabulon.streaming.running import build_file_sink, run_streams, stream_lines

CATALOGUE_SCHEMA = "movie_id string, title string, genres string, outcome string"
RATING_SCHEMA = "user_id long, movie_id long, rating double, rated_at timestamp_ntz"


def write_movie_table(
    spark: SparkSession,
    input_path: str,
    table_path: str,
    *,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Overwrite a Parquet table from a directory's movie files, with one row per line and genres as an array."""
    lines = filter_required_files(
        validate_and_read_input(spark, input_path, table_path, quarantine_path),
        MOVIE_FILES,
    )
    [movies] = validate_and_quarantine(
        parse_lines(lines, MOVIES), quarantine_path=quarantine_path
    )
    movies.write.mode("overwrite").parquet(str(table_path))
    return read_parquet(spark, table_path, movies.schema)


def append_rating_table(
    spark: SparkSession, input_path: str, table_path: str, quarantine_path: str
) -> DataFrame:
    """Append new rating files to a Parquet table partitioned by month.

    The load runs as a stream that stops once all available input is processed. Spark's checkpoint tracks the
    processed files, so a rerun or restart loads only the remaining ones.
    """
    validate_output_paths(spark, input_path, table_path, quarantine_path)
    _, lines = route_by_filename(stream_lines(spark, input_path), MOVIE_FILES)
    parsed = parse_lines(lines, RATINGS)
    ratings = (
        filter_valid_records(parsed)
        .withColumn("rated_at", parse_epoch_seconds("seconds"))
        .drop("seconds")
    )
    with_month = ratings.withColumn(
        "month", coalesce(month_label("rated_at"), lit("undated"))
    )
    run_streams(
        build_file_sink(with_month, table_path).partitionBy("month"),
        build_file_sink(bad_lines(parsed), quarantine_path),
    )
    return read_parquet(spark, table_path, with_month.schema).drop("month")


def get_catalogue_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the catalogue table. `outcome` records the result of the last merge for each movie."""
    return KeyedTable(spark, path, CATALOGUE_SCHEMA, ["movie_id"])


def merge_movie_lines(
    table: KeyedTable, lines: DataFrame, delivery: str, quarantine_path: str | None
) -> None:
    """Merge movie lines into the catalogue, keeping the line with the highest `line_id` for each movie ID."""
    if table.has(delivery):
        return
    [movies] = validate_and_quarantine(
        parse_lines(lines, MOVIES_UNSPLIT), quarantine_path=quarantine_path
    )
    merged = merge_records(
        table.read(), movies, "movie_id", ["title", "genres"], "line_id"
    )
    outcome = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "kept")
        .when(col("old") == col("new"), "same")
        .otherwise("updated")
    )
    table.replace(
        merged.select("movie_id", "current.*", outcome.alias("outcome")), delivery
    )


def merge_movie_files(
    spark: SparkSession,
    input_path: str,
    table_path: str,
    delivery: str,
    *,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Merge a directory's movie files into the catalogue table. Idempotent per `delivery` label."""
    lines, _ = route_by_filename(
        validate_and_read_input(spark, input_path, table_path, quarantine_path),
        MOVIE_FILES,
    )
    table = get_catalogue_table(spark, table_path)
    merge_movie_lines(table, with_line_ids(lines), delivery, quarantine_path)
    return table.read()


def get_current_ratings_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table that keeps the latest rating per user and movie, breaking ties by highest rating."""
    return KeyedTable(
        spark,
        path,
        RATING_SCHEMA,
        ["user_id", "movie_id"],
        newest_by=["rated_at", "rating"],
    )


def upsert_ratings(table: KeyedTable, ratings: DataFrame, delivery: str) -> None:
    """Upsert one batch of ratings. The table keeps the latest rating, so batches can be applied in any order."""
    updates = filter_valid_ratings(ratings, "user_id", "rated_at").select(
        "user_id", "movie_id", "rating", "rated_at"
    )
    table.upsert(max_row_by(updates, table.keys, table.newest_by), delivery)


def upsert_rating_deliveries(
    spark: SparkSession,
    ratings_path: str,
    table_path: str,
    *,
    months_per_delivery: int = 6,
) -> DataFrame:
    """Upsert into the current ratings table in chronological order, one batch per `received_on` period.

    The first day is a separate batch that creates the table. Each batch is labelled with its date range and row
    count, so a completed batch is skipped unless it has since received new rows.
    """
    if months_per_delivery < 1:
        raise ValueError(
            f"a delivery spans at least one month, not {months_per_delivery}"
        )
    ratings = read_parquet(spark, ratings_path, SCHEMAS["ratings"])
    table = get_current_ratings_table(spark, table_path)
    received_on = col("received_on")
    period = floor(
        (12 * year(received_on) + month(received_on) - 1) / months_per_delivery
    ).alias("period")
    daily_counts = sorted(
        ratings.groupBy(received_on, period).agg(count("*").alias("n")).collect()
    )
    for _, group in groupby(
        daily_counts, lambda row: (row is daily_counts[0], row.period)
    ):
        batch_days = list(group)
        start = batch_days[0].received_on
        end = batch_days[-1].received_on
        n_rows = sum(row.n for row in batch_days)
        upsert_ratings(
            table,
            ratings.filter(received_on.between(start, end)),
            f"{start}_{end}_{n_rows}",
        )
    return table.read()


def load_movie_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the typed movie table from the archived `film_lines` input."""
    return replay(spark, tables_dir, "film_lines", write_movie_table, MOVIE_FILES).rows


def load_rating_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the typed rating table from the archived `film_lines` input."""
    return replay(spark, tables_dir, "film_lines", append_rating_table).rows


def movie_catalog_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed a catalogue from the `movies` table, merge in the archived `film_lines` input, and return the result."""
    run_dir = new_scratch_path(spark, "catalogue")
    table = get_catalogue_table(spark, f"{run_dir}/table")
    existing = max_row_by(
        load_table(spark, tables_dir, "movies"), ["movie_id"], ["title", "genres"]
    )
    existing = existing.withColumns(
        {"movie_id": col("movie_id").cast("string"), "outcome": lit("inserted")}
    )
    table.replace(existing, "movies")
    lines, _ = route_by_filename(
        load_table(spark, tables_dir, "film_lines"), MOVIE_FILES
    )
    merge_movie_lines(table, lines, "film_lines", f"{run_dir}/quarantine")
    return table.read()


def latest_rating_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the latest rating per user and movie after upserting all batches of the `ratings` table."""
    return upsert_rating_deliveries(
        spark, get_table_path(tables_dir, "ratings"), new_scratch_path(spark, "ratings")
    )
