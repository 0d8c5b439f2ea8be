"""Reports on the `movies` and `ratings` tables.

Where possible, ratings are pre-aggregated per movie before joining to the catalogue or applying a window
function, so popular movies do not cause data skew.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    to_date,
    trunc,
    year,
)

from tabulon.functions.numbers import quantize_score
from tabulon.operators.aggregates import count_by, mean_by
from tabulon.operators.ordered import median_from_counts
from tabulon.operators.ranking import top_k, top_k_per_group
from tabulon.operators.rows import explode_tags
from tabulon.operators.skew import find_hot_keys, skew_join
from tabulon.plans.movies.inputs import (
    catalogue,
    load_ratings,
    explode_movie_genres,
    get_movie_titles,
)
from tabulon.session import estimate_size_bounded_partitions
from tabulon.sources.scratch import materialize, materialize_with_metrics
from tabulon.sources.tables import load_table

TOP_MOVIES_PER_GENRE = 10
TOP_MOVIES_LIMIT = 100
# Pseudo-count for the damped mean: each movie gets this many extra ratings at the global mean.
DAMPING_PRIOR_WEIGHT = 25


def movie_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the rating count, mean, exact median, min and max for every catalogued movie, including unrated ones."""
    ratings = load_ratings(spark, tables_dir)
    histogram = materialize(count_by(ratings, ["movie_id", "rating"]))
    user_counts = ratings.groupBy("movie_id").agg(
        count_distinct("user_id").alias("n_users")
    )
    rating_stats = histogram.groupBy("movie_id").agg(
        F.sum("n").alias("n_ratings"),
        (F.sum(col("rating") * col("n")) / F.sum("n")).alias("mean_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )
    count_cols = ["n_ratings", "n_users"]
    return (
        get_movie_titles(load_table(spark, tables_dir, "movies"))
        .join(rating_stats, "movie_id", "left")
        .join(user_counts, "movie_id", "left")
        .join(median_from_counts(histogram, "movie_id", "rating"), "movie_id", "left")
        .fillna(0, count_cols)
        .select(
            "movie_id",
            "title",
            *count_cols,
            "mean_rating",
            "median_rating",
            "min_rating",
            "max_rating"
        )
    )


def top_movies_per_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top ten movies by mean rating in each genre, breaking ties by the smaller ID."""
    means = mean_by(load_ratings(spark, tables_dir), ["movie_id"], "rating")
    rated_movies = catalogue(load_table(spark, tables_dir, "movies")).join(
        means, "movie_id"
    )
    order = [quantize_score("mean_rating").desc(), "movie_id"]
    top_movies = top_k_per_group(
        explode_tags(rated_movies, "genres", "genre"),
        ["genre"],
        order,
        TOP_MOVIES_PER_GENRE,
    )
    return top_movies.select(
        "genre", "place", "movie_id", "title", "n_ratings", "mean_rating"
    )


def top_movies_damped_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top 100 movies by mean rating, shrunk toward the global mean so small samples do not dominate."""
    n = col("n_ratings")
    total = col("n_ratings") * col("mean_rating")
    means = mean_by(load_ratings(spark, tables_dir), ["movie_id"], "rating")
    means, metrics = materialize_with_metrics(means, mean=F.sum(total) / F.sum(n))
    rated_movies = (
        get_movie_titles(load_table(spark, tables_dir, "movies"))
        .join(means, "movie_id")
        .withColumn(
            "damped_mean",
            (total + DAMPING_PRIOR_WEIGHT * lit(metrics["mean"]))
            / (n + DAMPING_PRIOR_WEIGHT),
        )
    )
    return top_k(
        rated_movies, quantize_score("damped_mean"), TOP_MOVIES_LIMIT, ["movie_id"]
    )


def _aggregate_ratings_by_movie(ratings: DataFrame, period_col: str) -> DataFrame:
    return ratings.groupBy("movie_id", period_col).agg(
        count("*").alias("n"), F.sum("rating").alias("total")
    )


def aggregate_ratings_by_genre(
    ratings: DataFrame, movie_genres: DataFrame, period_col: str
) -> DataFrame:
    """Compute the rating count (`n_ratings`), sum (`total`) and rated movie count (`n_movies`) per genre and period."""
    return (
        _aggregate_ratings_by_movie(ratings, period_col)
        .join(movie_genres, "movie_id")
        .groupBy("genre", period_col)
        .agg(
            F.sum("n").alias("n_ratings"),
            F.sum("total").alias("total"),
            count("*").alias("n_movies"),
        )
    )


def genre_monthly_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the rating count and mean per genre and month, along with the previous calendar month's mean."""
    month = trunc(to_date("rated_at"), "month")
    ratings = load_ratings(spark, tables_dir, "rated_at").withColumn(
        "rating_month", month
    )
    totals = aggregate_ratings_by_genre(
        ratings,
        explode_movie_genres(load_table(spark, tables_dir, "movies")),
        "rating_month",
    )
    month_index = 12 * year("rating_month") + F.month("rating_month")
    previous_month_window = (
        Window.partitionBy("genre").orderBy(month_index).rangeBetween(-1, -1)
    )
    return (
        totals.withColumn("mean_rating", col("total") / col("n_ratings"))
        .withColumn("previous_mean", F.max("mean_rating").over(previous_month_window))
        .drop("total")
    )


def movie_running_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each movie's cumulative rating count and mean as of the end of each day it was rated."""
    ratings = load_ratings(spark, tables_dir, "rated_at").withColumn(
        "rating_day", to_date("rated_at")
    )
    cumulative_window = (
        Window.partitionBy("movie_id")
        .orderBy("rating_day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return _aggregate_ratings_by_movie(ratings, "rating_day").select(
        "movie_id",
        "rating_day",
        col("n").alias("n_day"),
        F.sum("n").over(cumulative_window).alias("n_so_far"),
        (
            F.sum("total").over(cumulative_window) / F.sum("n").over(cumulative_window)
        ).alias("mean_so_far"),
    )


def genre_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the co-occurrence count and `lift` for each pair of genres.

    Movies are pre-aggregated by genre combination, so pairs are generated once per combination rather than
    once per movie.
    """
    tagged_movies = catalogue(load_table(spark, tables_dir, "movies")).filter(
        size("genres") > 0
    )
    combinations = count_by(
        tagged_movies.select(sort_array("genres").alias("genres")), ["genres"]
    )
    combinations, metrics = materialize_with_metrics(combinations, n_movies=F.sum("n"))
    exploded = combinations.select(
        "genres", "n", posexplode("genres").alias("position", "genre_a")
    )
    remaining_genres = F.slice("genres", col("position") + 2, size("genres"))
    genre_counts = exploded.groupBy("genre_a").agg(F.sum("n").alias("n_a"))
    lift = (
        col("n_both")
        * lit(metrics["n_movies"]).cast("double")
        / (col("n_a").cast("double") * col("n_b"))
    )
    return (
        explode_tags(exploded, remaining_genres, "genre_b")
        .groupBy("genre_a", "genre_b")
        .agg(F.sum("n").alias("n_both"))
        .join(genre_counts, "genre_a")
        .join(genre_counts.toDF("genre_b", "n_b"), "genre_b")
        .select("genre_a", "genre_b", "n_both", "n_a", "n_b", lift.alias("lift"))
    )


def user_favourite_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each user's most rated genre, their mean rating for it, and the number of genres they have rated."""
    ratings = load_ratings(spark, tables_dir, "user_id").select(
        "user_id", "movie_id", "rating"
    )
    genre_ratings = skew_join(
        ratings,
        explode_movie_genres(load_table(spark, tables_dir, "movies")),
        "movie_id",
    )
    # Input partitions hold few ratings per user, so map-side aggregation would keep nearly one group per row.
    hot_keys = find_hot_keys(ratings, "user_id")
    repartitioned = hot_keys.gather(
        genre_ratings,
        "user_id",
        estimate_size_bounded_partitions(spark, hot_keys.n_rows),
    )
    favourite = min_by(
        struct("genre", "n_ratings", "mean_rating"), struct(-col("n_ratings"), "genre")
    )
    return (
        mean_by(repartitioned, ["user_id", "genre"], "rating")
        .groupBy("user_id")
        .agg(favourite.alias("favourite"), count("*").alias("n_genres"))
        .select("user_id", "favourite.*", "n_genres")
    )
