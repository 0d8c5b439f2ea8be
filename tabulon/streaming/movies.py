"""Streaming jobs for movie catalogue entries and ratings, which arrive as Parquet files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, datediff, to_date

from tabulon.functions.dates import month_label
from tabulon.functions.numbers import quantize_score
from tabulon.functions.text import tags
from tabulon.operators.aggregates import count_by, sum_by
from tabulon.operators.ranking import validate_k, top_k
from tabulon.operators.rows import filter_by_tag, union_all
from tabulon.plans.movies.inputs import (
    DEFAULT_GENRE,
    explode_movie_genres,
    get_movie_titles,
    filter_valid_ratings,
)
from tabulon.plans.movies.jobs import count_genres
from tabulon.plans.movies.loads import RATING_SCHEMA
from tabulon.plans.movies.reports import aggregate_ratings_by_genre
from tabulon.session import get_broadcast_row_threshold
from tabulon.sources.scratch import materialize, new_scratch_path
from tabulon.sources.stored import AppendOnlyTable, KeyedTable, SummedTable
from tabulon.sources.tables import SCHEMAS, get_table_path, read_parquet
from tabulon.streaming.running import (
    CATCH_UP_TRIGGER,
    TriggerConfig,
    build_file_sink,
    build_foreach_batch_sink,
    run_streams,
    stream_rows,
    build_upsert_sink,
)


def keep_genre_counts(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain a table of genre counts as catalogue entries arrive."""
    table = KeyedTable(
        spark, f"{output_path}/result", "genre string, n long", ["genre"]
    )
    counts = count_genres(
        stream_rows(spark, input_path, "movies", pace), tags("genres")
    )
    run_streams(build_upsert_sink(counts, output_path, table), pace=pace)
    return table.read()


def keep_top_movies(
    spark: SparkSession,
    input_path: str,
    movies_path: str,
    output_path: str,
    k: int = 10,
    *,
    genre: str = DEFAULT_GENRE,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Publish a genre's top k movies by mean rating after each batch of ratings.

    Means can decrease, so any movie in the genre may re-enter the top k, and totals are stored for all of them. Each
    batch is pre-aggregated by movie before the semi join that filters by genre, to avoid skew from popular movies.
    """
    validate_k(k)
    movies = read_parquet(spark, movies_path, SCHEMAS["movies"])
    titles = materialize(get_movie_titles(filter_by_tag(movies, tags("genres"), genre)))
    totals_table = SummedTable(
        spark,
        f"{output_path}/totals",
        "movie_id long, n_ratings long, total double",
        ["movie_id"],
    )
    leaderboard_schema = (
        "place int, movie_id long, title string, n_ratings long, mean_rating double"
    )
    leaderboard_table = KeyedTable(
        spark, f"{output_path}/result", leaderboard_schema, ["place"]
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        batch_totals = batch_df.groupBy("movie_id").agg(
            count("*").alias("n_ratings"), F.sum("rating").alias("total")
        )
        totals_table.append(batch_totals.join(titles, "movie_id", "left_semi"), label)
        means = (
            totals_table.read()
            .withColumn("mean_rating", col("total") / col("n_ratings"))
            .drop("total")
        )
        leaderboard_table.replace(
            top_k(
                titles.join(means, "movie_id"),
                quantize_score("mean_rating"),
                k,
                ["movie_id"],
            ),
            label,
        )

    ratings = filter_valid_ratings(stream_rows(spark, input_path, "ratings", pace))
    run_streams(
        build_foreach_batch_sink(
            ratings.select("movie_id", "rating"), output_path, process_batch
        ),
        pace=pace,
    )
    return leaderboard_table.read()


def keep_daily_genre_ratings(
    spark: SparkSession,
    input_path: str,
    movies_path: str,
    output_path: str,
    *,
    grace_days: int = 7,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain rating counts and means per genre and day, routing late ratings to the `late` side output.

    A rating is late if it was received more than `grace_days` after its event date. This depends only on the
    row itself, whereas a watermark would depend on how files are grouped into micro-batches.
    """
    key_cols = ["genre", "rating_day"]
    sum_cols = ["n_ratings", "total"]
    schema = "genre string, rating_day date, n_ratings long, total double, mean_rating double"
    table = KeyedTable(spark, f"{output_path}/result", schema, key_cols)
    genres = materialize(
        explode_movie_genres(read_parquet(spark, movies_path, SCHEMAS["movies"]))
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        batch_totals = aggregate_ratings_by_genre(batch_df, genres, "rating_day")
        totals = sum_by(
            union_all(
                table.read().select(*key_cols, *sum_cols),
                batch_totals.select(*key_cols, *sum_cols),
            ),
            key_cols,
            sum_cols,
        )
        table.replace(
            totals.withColumn("mean_rating", col("total") / col("n_ratings")), label
        )

    ratings = filter_valid_ratings(
        stream_rows(spark, input_path, "ratings", pace), "rated_at"
    )
    rating_day = to_date("rated_at")
    is_late = datediff("received_on", rating_day) > grace_days
    run_streams(
        build_foreach_batch_sink(
            ratings.filter(~is_late).select(
                "movie_id", "rating", rating_day.alias("rating_day")
            ),
            output_path,
            process_batch,
        ),
        build_file_sink(ratings.filter(is_late), f"{output_path}/late"),
        pace=pace,
    )
    return table.read().drop("total")


def filter_new_rows(batch_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the distinct batch rows not in `stored_df`. Both must have the same columns, including `month` and `day`.

    The scan is pruned to the days in the batch. If the batch is small enough to broadcast, a semi join also
    prefilters the stored rows, so that no more of them are shuffled than there are rows in the batch.
    """
    daily_counts = count_by(batch_df, ["month", "day"]).collect()
    month_filter, day_filter = (
        col(name).isin(*{row[name] for row in daily_counts})
        for name in ("month", "day")
    )
    candidates = stored_df.filter(month_filter & day_filter).toDF(
        *(f"stored_{name}" for name in stored_df.columns)
    )
    join_conditions = [
        col(name).eqNullSafe(col(f"stored_{name}")) for name in batch_df.columns
    ]
    if sum(row.n for row in daily_counts) <= get_broadcast_row_threshold(
        batch_df.sparkSession
    ):
        candidates = candidates.join(broadcast(batch_df), join_conditions, "left_semi")
    return batch_df.distinct().join(candidates, join_conditions, "left_anti")


def append_distinct_ratings(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Append deduplicated ratings to a table, dropping duplicates no matter how late they arrive.

    With unbounded lateness, streaming state would become a second copy of the table, so each batch is
    deduplicated against the table itself.
    """
    schema = f"{RATING_SCHEMA}, day date, month string"
    table = AppendOnlyTable(
        spark, f"{output_path}/result", schema, partition_by=["month"], sort_by=["day"]
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        table.append(filter_new_rows(batch_df, table.read()), label)

    ratings = filter_valid_ratings(
        stream_rows(spark, input_path, "ratings", pace), "rated_at"
    ).drop("received_on")
    ratings_with_dates = ratings.withColumns(
        {"day": to_date("rated_at"), "month": month_label("rated_at")}
    )
    run_streams(
        build_foreach_batch_sink(ratings_with_dates, output_path, process_batch),
        pace=pace,
    )
    return table.read().drop("day", "month")


def _get_ratings_and_movies_paths(tables_dir: str) -> tuple[str, str]:
    return get_table_path(tables_dir, "ratings"), get_table_path(tables_dir, "movies")


def stream_genre_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the `movies` table and return the genre counts."""
    return keep_genre_counts(
        spark, get_table_path(tables_dir, "movies"), new_scratch_path(spark, "stream")
    )


def stream_top_fantasy_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the `ratings` table and return the leaderboard of Fantasy movies."""
    return keep_top_movies(
        spark,
        *_get_ratings_and_movies_paths(tables_dir),
        new_scratch_path(spark, "stream"),
    )


def stream_daily_genre_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the `ratings` table and return the daily rating counts and means per genre."""
    return keep_daily_genre_ratings(
        spark,
        *_get_ratings_and_movies_paths(tables_dir),
        new_scratch_path(spark, "stream"),
    )


def stream_distinct_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the `ratings` table and return the deduplicated ratings."""
    return append_distinct_ratings(
        spark, get_table_path(tables_dir, "ratings"), new_scratch_path(spark, "stream")
    )
