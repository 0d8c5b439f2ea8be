"""Reports on the `videos` table, which may contain multiple crawl records per video."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc_nulls_last,
    max_by,
    struct,
    when,
)

from tabulon.functions.numbers import is_finite, quantize_score
from tabulon.operators.aggregates import count_by, max_row_by, mean_by
from tabulon.operators.estimates import sample_per_group
from tabulon.operators.ranking import top_k, top_k_per_group
from tabulon.operators.rows import filter_at_least, filter_not_null
from tabulon.sources.tables import load_table

MOST_VIEWED_LIMIT = 100
VIDEOS_PER_CATEGORY = 10
TOP_UPLOADERS_LIMIT = 20
MIN_UPLOADS = 5
SAMPLE_SIZE = 500
SAMPLE_SEED = 1


def _load_rated_crawls(
    spark: SparkSession, tables_dir: str, required_column: str
) -> DataFrame:
    return filter_not_null(
        load_table(spark, tables_dir, "videos"), required_column
    ).filter(is_finite("rating"))


def most_viewed_video_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the 100 crawl records with the most views, without deduplicating."""
    videos = load_table(spark, tables_dir, "videos")
    return top_k(
        videos,
        "view_count",
        MOST_VIEWED_LIMIT,
        tiebreak=videos.drop("view_count").columns,
    )


def top_videos_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top ten videos per category by mean rating, breaking ties by highest view count."""
    videos = (
        _load_rated_crawls(spark, tables_dir, "category")
        .groupBy("category", "video_id")
        .agg(
            avg("rating").alias("mean_rating"), F.max("view_count").alias("view_count")
        )
    )
    order_by = [
        quantize_score("mean_rating").desc(),
        desc_nulls_last("view_count"),
        "video_id",
    ]
    top_videos = top_k_per_group(videos, ["category"], order_by, VIDEOS_PER_CATEGORY)
    return top_videos.select(
        "category", "place", "video_id", "mean_rating", "view_count"
    )


def video_category_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return overall, rated-only and view-weighted mean ratings per category, using each video's latest crawl."""
    crawls = _load_rated_crawls(spark, tables_dir, "category").drop(
        "uploader", "length_s"
    )
    latest_crawls = max_row_by(
        crawls, ["video_id"], ["age_days", "view_count", "rating", "category"]
    )
    rating = when(col("rating") > 0, col("rating"))
    weight = when(
        (col("rating") > 0) & (col("view_count") > 0), col("view_count").cast("double")
    )
    return latest_crawls.groupBy("category").agg(
        count("*").alias("n_videos"),
        avg("rating").alias("mean_rating"),
        count(rating).alias("n_rated"),
        avg(rating).alias("rated_mean"),
        (F.sum(rating * weight) / F.sum(weight)).alias("weighted_mean"),
    )


def top_uploaders_by_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top 20 uploaders by mean rating, among those with at least five videos."""
    uploaders = (
        _load_rated_crawls(spark, tables_dir, "uploader")
        .groupBy("uploader")
        .agg(
            count_distinct("video_id").alias("n_videos"),
            avg("rating").alias("mean_rating"),
        )
    )
    eligible_uploaders = filter_at_least(uploaders, "n_videos", MIN_UPLOADS)
    return top_k(
        eligible_uploaders,
        quantize_score("mean_rating"),
        TOP_UPLOADERS_LIMIT,
        ["uploader"],
    )


def approx_category_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate mean ratings from a stratified sample of 500 rows per category, so small categories are covered."""
    crawls = _load_rated_crawls(spark, tables_dir, "category").select(
        "category", "rating"
    )
    sample = sample_per_group(crawls, ["category"], SAMPLE_SIZE, SAMPLE_SEED)
    estimates = mean_by(sample, ["category"], "rating").toDF(
        "category", "n_sampled", "approx_mean"
    )
    return count_by(crawls, ["category"], "n_rows").join(estimates, "category")


def video_recrawl_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the views gained per day and the rating change between each video's first and latest crawls.

    Only videos crawled at two or more ages are included. For crawls at the same age, the most viewed is used.
    """
    crawls = filter_not_null(
        _load_rated_crawls(spark, tables_dir, "age_days"), "view_count"
    )
    crawl = struct(col("age_days").cast("long").alias("age"), "view_count", "rating")
    first_and_latest = crawls.groupBy("video_id").agg(
        max_by(crawl, struct(-crawl["age"], "view_count", "rating")).alias("first"),
        F.max(crawl).alias("latest"),
    )
    days, views, rating = (
        col("latest")[name] - col("first")[name]
        for name in ("age", "view_count", "rating")
    )
    return first_and_latest.filter(days > 0).select(
        "video_id",
        days.alias("n_days"),
        (views / days).alias("views_per_day"),
        rating.alias("rating_change"),
    )
