"""Jobs that rank categories from a folder of video crawl records."""

from pyspark.sql import DataFrame, SparkSession

from tabulon.functions.numbers import quantize_score
from tabulon.operators.aggregates import count_and_mean
from tabulon.operators.ranking import validate_k, top_k
from tabulon.plans.text_job import validate_and_read_input, replay, write_ranking
from tabulon.sources.layouts import VIDEOS
from tabulon.sources.records import parse_lines
from tabulon.sources.screening import AggregationSpec, validate_and_quarantine
from tabulon.sources.writers import format_key_value_line


def write_top_categories(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    k: int = 5,
    *,
    quarantine_path: str | None = None
) -> DataFrame:
    """Overwrite the output with the k top-rated categories, as `category TAB mean` lines, lowest mean first.

    Bad lines are written to `quarantine_path`. If it is not set, the first bad line fails the job.
    """
    validate_k(k)
    lines = validate_and_read_input(spark, input_path, output_path, quarantine_path)
    agg_spec = AggregationSpec(
        parse_lines(lines, VIDEOS), ["category"], count_and_mean("rating")
    )
    [means] = validate_and_quarantine(agg_spec, quarantine_path=quarantine_path)
    ranked_df = top_k(
        means,
        quantize_score("mean_rating"),
        k,
        ["category"],
        ascending_output=True,
        number="line_no",
    )
    output_df = write_ranking(
        ranked_df, output_path, format_key_value_line(["category"], ["mean_rating"])
    )
    return output_df.select("category", "mean_rating", "line_no")


def top_video_categories_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the five top-rated categories in the archived video folder, with their output line numbers."""
    return replay(spark, tables_dir, "video_lines", write_top_categories).rows
