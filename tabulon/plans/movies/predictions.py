"""Rating and genre prediction models. Rows used for evaluation are always held out of training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, posexplode, size

from tabulon.models.factors import factorize
from tabulon.models.offsets import fit_bias_model
from tabulon.models.recommender import recommend
from tabulon.models.tagger import predict_tags
from tabulon.operators.rows import filter_not_null, union_all
from tabulon.plans.movies.inputs import (
    catalogue,
    load_ratings,
    rating_matrix,
    get_rating_matrix_indices,
)
from tabulon.sources.scratch import materialize
from tabulon.sources.tables import load_table

# Ratings given on or after this date, and movies released in these years, are held out of training.
HOLDOUT_START_DATE = "2023-10-01"
HOLDOUT_TITLE_PATTERN = r"\((2020|2021)\)\z"


def _load_train_holdout_split(
    spark: SparkSession, tables_dir: str
) -> tuple[DataFrame, DataFrame]:
    ratings = load_ratings(spark, tables_dir, "user_id", "rated_at")
    is_training = col("rated_at") < lit(HOLDOUT_START_DATE).cast("timestamp_ntz")
    return ratings.filter(is_training), ratings.filter(~is_training)


def rating_bias_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each movie's mean rating, both raw and adjusted for user bias."""
    ratings = load_ratings(spark, tables_dir, "user_id")
    model = fit_bias_model(
        ratings, "movie_id", "user_id", "rating", damping=5, sweeps=5
    )
    return model.tables["movie_id"].select(
        "movie_id",
        col("n").alias("n_ratings"),
        col("mean").alias("mean_rating"),
        (model.mean + col("offset")).alias("adjusted_mean"),
    )


def rating_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit movie and user biases on the training set, and return actual and predicted ratings for the holdout set."""
    training, holdout = _load_train_holdout_split(spark, tables_dir)
    model = fit_bias_model(
        training, "movie_id", "user_id", "rating", damping=2, sweeps=2
    )
    predictions = model.predict(
        holdout.select("user_id", "movie_id", "rating"), "predicted"
    )
    grouped = predictions.groupBy("user_id", "movie_id")
    return grouped.agg(
        avg("rating").alias("actual"), F.max("predicted").alias("predicted")
    )


def rating_matrix_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit eight latent factors per user and per movie, whose dot products approximate the observed ratings."""
    cells = rating_matrix(load_ratings(spark, tables_dir, "user_id"))
    user_factors, movie_factors = factorize(cells, rank=8, penalty=0.05, sweeps=4)
    factors = union_all(
        user_factors.selectExpr("'user' AS side", "i AS entity_id", "weights"),
        movie_factors.selectExpr("'movie' AS side", "j AS entity_id", "weights"),
    )
    weights = factors.select(
        "side", "entity_id", posexplode("weights").alias("factor", "weight")
    )
    return weights.withColumn("factor", col("factor") + 1)


def movie_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommend ten unrated movies to each user in the training set using collaborative filtering."""
    training, _ = _load_train_holdout_split(spark, tables_dir)
    return recommend(training.select(*get_rating_matrix_indices()), k=10).toDF(
        "user_id", "place", "movie_id"
    )


def missing_genre_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict a genre from the title for each untagged movie and, for evaluation, each holdout movie."""
    has_genres = size("genres") > 0
    movies = filter_not_null(
        catalogue(load_table(spark, tables_dir, "movies")), "title"
    )
    movies = materialize(
        movies.withColumn(
            "held_out", has_genres & col("title").rlike(HOLDOUT_TITLE_PATTERN)
        )
    )
    is_training = has_genres & ~col("held_out")
    training = movies.filter(is_training).selectExpr("title AS text", "genres AS tags")
    to_predict = movies.filter(~is_training).selectExpr(
        "movie_id", "held_out", "title AS text"
    )
    return predict_tags(training, to_predict).withColumnRenamed(
        "tag", "predicted_genre"
    )
