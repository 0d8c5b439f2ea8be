"""Jobs that build reports from a directory of movie and rating files.

Malformed lines go to `quarantine_path`; if it is not set, the first malformed line fails the job.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, explode_outer, isnotnull

from tabulon.functions import ColumnOrName
from tabulon.operators.aggregates import count_and_mean, count_by
from tabulon.operators.ranking import validate_k, top_k
from tabulon.operators.rows import explode_tags, filter_by_tag
from tabulon.plans.movies.inputs import DEFAULT_GENRE, get_movie_titles
from tabulon.plans.text_job import validate_and_read_input, replay, write_ranking
from tabulon.sources.layouts import MOVIE_FILES, MOVIES, RATINGS
from tabulon.sources.lines import filter_required_files, route_by_filename
from tabulon.sources.paths import is_file
from tabulon.sources.readers import read_key_value
from tabulon.sources.records import parse_lines
from tabulon.sources.screening import AggregationSpec, validate_and_quarantine
from tabulon.sources.writers import (
    format_key_value_line,
    write_delimited,
    write_key_value,
)


def count_genres(movies: DataFrame, genres_col: ColumnOrName = "genres") -> DataFrame:
    """Count the occurrences of each genre in the genre arrays, including duplicates."""
    return count_by(explode_tags(movies, genres_col, "genre"), ["genre"])


def _count_genre_lines(
    lines: DataFrame, input_path: str, movie_files: str, quarantine_path: str | None
) -> DataFrame:
    if not is_file(lines.sparkSession, input_path):
        lines = filter_required_files(lines, movie_files)
    exploded = parse_lines(lines, MOVIES).withColumn("genre", explode_outer("genres"))
    [counts] = validate_and_quarantine(
        AggregationSpec(exploded, ["genre"], [count("*").alias("n")]),
        quarantine_path=quarantine_path,
    )
    return counts.filter(isnotnull("genre"))


def write_genre_counts(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    movie_files: str = MOVIE_FILES,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Count genre tags and overwrite the output with sorted `genre TAB count` lines.

    The input is a single movie file or a directory, filtered to files whose names contain `movie_files`. An empty
    string matches every file. A directory with only non-matching files is rejected.
    """
    lines = validate_and_read_input(spark, input_path, output_path, quarantine_path)
    counts = _count_genre_lines(lines, input_path, movie_files, quarantine_path)
    write_key_value(counts, output_path, ["genre"], ["n"], mode="overwrite")
    return counts


def write_plain_genre_counts(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    movie_files: str = MOVIE_FILES,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Count genre tags and write unsorted `genre count` lines to a directory that must not already exist."""
    lines = validate_and_read_input(
        spark, input_path, output_path, quarantine_path, replace=False
    )
    counts = _count_genre_lines(lines, input_path, movie_files, quarantine_path)
    write_delimited(counts, output_path, " ")
    return counts


def write_top_movies(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    k: int = 10,
    *,
    genre: str = DEFAULT_GENRE,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Overwrite the output with a genre's top k movies by mean rating, as `title TAB mean` lines in ascending order.

    IDs are compared as strings, and ties are broken by the smaller ID. Any movie with at least one rating is eligible.
    """
    validate_k(k)
    lines = validate_and_read_input(spark, input_path, output_path, quarantine_path)
    movie_lines, rating_lines = route_by_filename(lines, MOVIE_FILES)
    rating_agg = AggregationSpec(
        parse_lines(rating_lines, RATINGS), ["movie_id"], count_and_mean("rating")
    )
    movies, means = validate_and_quarantine(
        parse_lines(movie_lines, MOVIES), rating_agg, quarantine_path=quarantine_path
    )

    rated_movies = get_movie_titles(filter_by_tag(movies, "genres", genre)).join(
        means, "movie_id"
    )
    top_movies = top_k(
        rated_movies,
        "mean_rating",
        k,
        ["movie_id"],
        ascending_output=True,
        number="line_no",
    )
    ranking = write_ranking(
        top_movies, output_path, format_key_value_line(["title"], ["mean_rating"])
    )
    return ranking.select("movie_id", "title", "mean_rating", "line_no")


def genre_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the sorted genre report on the archived `film_lines` input and read back its output."""
    run = replay(spark, tables_dir, "film_lines", write_genre_counts, MOVIE_FILES)
    return read_key_value(
        spark, run.output_path, "genre string", "n long", line_column="out_line"
    )


def genre_counts_plain_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the space-delimited genre report on the archived `film_lines` input and read back its output."""
    run = replay(spark, tables_dir, "film_lines", write_plain_genre_counts, MOVIE_FILES)
    return read_key_value(
        spark,
        run.output_path,
        "genre string",
        "n long",
        between=" ",
        line_column="out_line",
    )


def top_fantasy_movies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the ten top-rated Fantasy movies in the archived `film_lines` input, with their output line numbers."""
    return replay(spark, tables_dir, "film_lines", write_top_movies).rows
