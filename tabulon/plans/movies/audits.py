"""Data quality audits for issues that silently distort the movie reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    first,
    isnotnull,
    isnull,
    lit,
    lower,
    pmod,
    to_date,
    trunc,
    xxhash64,
)

from tabulon.functions.text import strip, tags
from tabulon.operators.aggregates import count_by
from tabulon.plans.movies.inputs import load_ratings
from tabulon.plans.movies.jobs import count_genres
from tabulon.sources.tables import load_table

# Number of hash buckets for movie IDs, which bounds the size of the broadcast bucket list.
_MOVIE_BUCKETS = 2**19


def _find_unmatched_movie_ids(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return each distinct `movie_id` in `ratings` with no match in `movies`. Null IDs never match."""
    ids = ratings.select("movie_id", lit(False).alias("is_listed"))
    ids = ids.union(movies.select("movie_id", isnotnull("movie_id")))
    return (
        ids.groupBy("movie_id")
        .agg(F.max("is_listed").alias("is_listed"))
        .filter("NOT is_listed")
        .drop("is_listed")
    )


def orphan_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find rated movies that are missing from the catalogue and therefore excluded from the rankings.

    Counting distinct users shuffles nearly every input row, so a first pass over just the IDs finds the hash buckets
    with a missing movie. Only ratings in those buckets are aggregated, and catalogued movies are then filtered out.
    """
    ratings, movies = load_table(spark, tables_dir, "ratings"), load_table(
        spark, tables_dir, "movies"
    )
    bucket = pmod(xxhash64("movie_id"), lit(_MOVIE_BUCKETS))
    orphan_buckets = broadcast(
        _find_unmatched_movie_ids(ratings, movies)
        .select(bucket.alias("bucket"))
        .distinct()
    )
    ratings, movies = (
        df.join(orphan_buckets, bucket == col("bucket"), "left_semi")
        for df in (ratings, movies)
    )
    rating_stats = ratings.groupBy("movie_id").agg(
        count("*").alias("n_rows"),
        count_distinct("user_id").alias("n_users"),
        F.min("received_on").alias("first_received"),
        F.max("received_on").alias("last_received"),
    )
    # Avoid an anti join: Spark would push it below the aggregate, where popular movies cause data skew.
    catalogue_counts = count_by(movies, ["movie_id"], "n_listed")
    return (
        rating_stats.join(catalogue_counts, "movie_id", "left")
        .filter(isnull("n_listed"))
        .drop("n_listed")
    )


def genre_tag_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find tags that differ from a more common tag only in case or surrounding spaces, splitting its count."""
    counts = count_genres(load_table(spark, tables_dir, "movies"), tags("genres"))
    variant_window = Window.partitionBy(lower(strip("genre"))).orderBy(
        desc("n"), "genre"
    )
    canonical = {
        "usual_genre": first("genre").over(variant_window),
        "n_usual": first("n").over(variant_window),
    }
    return counts.withColumns(canonical).filter(col("genre") != col("usual_genre"))


def rating_arrival_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count ratings by month received and arrival delay in days.

    `share_within` is the cumulative share that a grace period of `days_late` days would include in the daily metrics.
    """
    delays = load_ratings(spark, tables_dir, "rated_at").select(
        trunc("received_on", "month").alias("received_month"),
        datediff("received_on", to_date("rated_at")).alias("days_late"),
    )
    month_window = Window.partitionBy("received_month")
    rating_count = F.sum("n_ratings")
    share_within = rating_count.over(
        month_window.orderBy("days_late")
    ) / rating_count.over(month_window)
    return count_by(delays, delays.columns, "n_ratings").withColumn(
        "share_within", share_within
    )
