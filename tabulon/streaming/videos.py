"""Streaming jobs for video text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabulon.functions.numbers import quantize_score
from tabulon.operators.aggregates import mean_by
from tabulon.operators.ordered import rank_all
from tabulon.sources.layouts import VIDEOS
from tabulon.sources.lines import restore_folder
from tabulon.sources.records import filter_valid_records, parse_lines
from tabulon.sources.scratch import new_scratch_path
from tabulon.sources.stored import KeyedTable
from tabulon.streaming.running import (
    CATCH_UP_TRIGGER,
    TriggerConfig,
    quarantine,
    run_streams,
    stream_lines,
    build_upsert_sink,
)


def keep_category_means(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain each category's mean rating and ranking as video text files arrive."""
    schema = "category string, n_lines long, mean_rating double"
    means_table = KeyedTable(spark, f"{output_path}/means", schema, ["category"])
    rankings_table = KeyedTable(
        spark, f"{output_path}/result", f"{schema}, place int", ["category"]
    )

    def publish_rankings(label: str) -> None:
        ranked = rank_all(
            means_table.read(), quantize_score("mean_rating"), ["category"]
        ).drop("rank", "n_ranked")
        rankings_table.replace(
            ranked.withColumn("place", col("place").cast("int")), label
        )

    parsed = parse_lines(stream_lines(spark, input_path, pace), VIDEOS)
    category_means = mean_by(
        filter_valid_records(parsed), ["category"], "rating"
    ).withColumnRenamed("n_ratings", "n_lines")
    run_streams(
        build_upsert_sink(category_means, output_path, means_table, publish_rankings),
        quarantine(parsed, output_path),
        pace=pace,
    )
    return rankings_table.read()


def stream_video_category_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the archived video files and return the categories ranked by mean rating."""
    return keep_category_means(
        spark,
        restore_folder(spark, tables_dir, "video_lines"),
        new_scratch_path(spark, "stream"),
    )
