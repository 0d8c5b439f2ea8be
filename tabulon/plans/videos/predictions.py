"""Rating prediction for new videos."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, greatest, isnull, lit, log1p

from tabulon.functions.numbers import is_finite
from tabulon.models.offsets import fit_bias_model
from tabulon.models.regression import fit_linear
from tabulon.operators.skew import skew_join
from tabulon.sources.scratch import materialize
from tabulon.sources.tables import load_table

# A video is new if it was ever crawled at this age or younger.
NEW_VIDEO_DAYS = 60


def _build_features() -> dict[str, Column]:
    """Build an intercept term, plus log transforms and missing-value indicators for length and views."""
    features = {"constant": lit(1.0)}
    for column in ("length_s", "view_count"):
        features[f"log_{column}"] = log1p(greatest(column, lit(0)))
        features[f"no_{column}"] = isnull(column).cast("double")
    return features


def video_rating_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the actual and predicted rating of each new video, using a model trained on older videos.

    Fits a linear regression on length and views, then fits category and uploader biases to the residuals.
    """
    videos = load_table(spark, tables_dir, "videos")
    features = _build_features()
    new_ids = (
        videos.filter(col("age_days") <= NEW_VIDEO_DAYS)
        .select("video_id", lit(True).alias("new"))
        .distinct()
    )
    rated_df = videos.filter(is_finite("rating") & (col("rating") > 0))
    rated_df = materialize(
        skew_join(rated_df, new_ids, "video_id", "left")
    ).withColumns(features)
    train_df = rated_df.filter(isnull("new"))
    test_df = rated_df.filter("new")

    linear_prediction = fit_linear(train_df, list(features), "rating")
    train_df = train_df.withColumn("rest", col("rating") - linear_prediction)
    bias_model = fit_bias_model(
        train_df, "category", "uploader", "rest", damping=2, sweeps=2
    )
    return (
        bias_model.predict(test_df, "rest")
        .groupBy("video_id")
        .agg(
            avg("rating").alias("actual"),
            avg(linear_prediction + col("rest")).alias("predicted"),
        )
    )
