"""Audience analysis: movie similarity, audience overlap, and approximate audience size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    to_date,
    trunc,
)

from tabulon.functions.dates import month_label
from tabulon.operators.estimates import find_frequent_keys
from tabulon.operators.rows import filter_not_null
from tabulon.operators.similarity import find_nearest_columns, find_overlapping_columns
from tabulon.operators.skew import skew_join
from tabulon.plans.movies.inputs import (
    load_ratings,
    explode_movie_genres,
    rating_matrix,
    get_rating_matrix_indices,
)
from tabulon.sources.scratch import new_scratch_path
from tabulon.sources.tables import load_table, read_parquet

# A sketch of 2^14 registers takes at most 16 kB and has a standard error of 0.8%.
SKETCH_BITS = 14


def similar_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find each movie's five nearest neighbours by rating cosine similarity, requiring at least three common users."""
    ratings = load_ratings(spark, tables_dir, "user_id").filter(col("rating") > 0)
    neighbours = find_nearest_columns(rating_matrix(ratings), k=5, min_common=3)
    return neighbours.selectExpr(
        "j AS movie_id", "place", "other AS other_id", "n_common", "cosine"
    )


def approx_shared_audience_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find pairs of movies, each with ten or more raters, whose audiences have a Jaccard similarity of at least 0.5.

    These are mostly sequels or duplicate listings. There are no false negatives, and the metrics are exact.
    """
    ratings = filter_not_null(load_table(spark, tables_dir, "ratings"), "user_id")
    pairs = find_overlapping_columns(
        ratings.select(*get_rating_matrix_indices()), min_jaccard=0.5, min_size=10
    )
    return pairs.withColumnsRenamed({"a": "movie_a", "b": "movie_b"})


def approx_most_rated_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the movies with at least 0.2% of all ratings (heavy hitters) without computing a count for every movie."""
    heavy_hitters = find_frequent_keys(
        load_table(spark, tables_dir, "ratings"), "movie_id", share=0.002
    )
    return heavy_hitters.withColumnRenamed("n", "approx_count")


def store_audience_sketches(
    ratings: DataFrame, movies: DataFrame, path: str
) -> DataFrame:
    """Append a HyperLogLog sketch of the raters per genre and month to the table at `path`, and return the table.

    Sketches merge by union, so later batches can be appended, and a duplicate batch does not affect the estimates.
    """
    rating_events = filter_not_null(ratings, "user_id", "rated_at")
    rating_events = rating_events.select(
        "user_id", "movie_id", trunc(to_date("rated_at"), "month").alias("month")
    )
    sketches = (
        skew_join(rating_events, explode_movie_genres(movies), "movie_id")
        .groupBy("genre", "month")
        .agg(hll_sketch_agg("user_id", SKETCH_BITS).alias("sketch"))
        .withColumn("month", month_label("month"))
    )
    sketches.write.mode("append").parquet(str(path))
    return read_parquet(ratings.sparkSession, path, sketches.schema)


def estimate_audiences(sketches: DataFrame) -> DataFrame:
    """Estimate each genre's distinct raters per month and across `all` months, using only the sketches."""
    return (
        sketches.withColumn("period", explode(array("month", lit("all"))))
        .groupBy("genre", "period")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_users"))
    )


def approx_genre_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the number of distinct raters of each genre, per month and overall."""
    ratings = load_table(spark, tables_dir, "ratings")
    movies = load_table(spark, tables_dir, "movies")
    return estimate_audiences(
        store_audience_sketches(ratings, movies, new_scratch_path(spark, "sketches"))
    )
