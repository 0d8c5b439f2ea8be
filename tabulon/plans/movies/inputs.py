"""Movie and rating views shared by the jobs, reports and streams."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_set, explode, explode_outer

from tabulon.functions.numbers import is_finite
from tabulon.functions.text import tags
from tabulon.operators.rows import filter_not_null
from tabulon.sources.tables import load_table

DEFAULT_GENRE = "Fantasy"


def filter_valid_ratings(ratings: DataFrame, *required_cols: str) -> DataFrame:
    """Keep rows with a finite rating and no nulls in `required_cols`."""
    return filter_not_null(ratings, *required_cols).filter(is_finite("rating"))


def load_ratings(
    spark: SparkSession, tables_dir: str, *required_cols: str
) -> DataFrame:
    """Load the valid rows of the `ratings` table."""
    return filter_valid_ratings(
        load_table(spark, tables_dir, "ratings"), *required_cols
    )


def get_rating_matrix_indices() -> tuple[Column, Column]:
    """Return the row and column index expressions for the user-by-movie matrix."""
    return col("user_id").alias("i"), col("movie_id").alias("j")


def rating_matrix(ratings: DataFrame) -> DataFrame:
    """Return the mean rating per user and movie as `(i, j, v)` cells."""
    return ratings.groupBy(*get_rating_matrix_indices()).agg(avg("rating").alias("v"))


def get_movie_titles(movies: DataFrame) -> DataFrame:
    """Deduplicate movies by ID, keeping the maximum title so the result does not depend on row order."""
    return movies.groupBy("movie_id").agg(F.max("title").alias("title"))


def catalogue(movies: DataFrame) -> DataFrame:
    """Deduplicate movies like `get_movie_titles`, and collect each movie's distinct `genres` into an array."""
    exploded = movies.withColumn("genre", explode_outer(tags("genres")))
    return exploded.groupBy("movie_id").agg(
        F.max("title").alias("title"), collect_set("genre").alias("genres")
    )


def explode_movie_genres(movies: DataFrame) -> DataFrame:
    """Return one row per distinct `(movie_id, genre)` pair."""
    return movies.select("movie_id", explode(tags("genres")).alias("genre")).distinct()
